WITH judged AS (
    SELECT arrival_day, r.sink_table AS sink, coalesce(strlen(body), 0) AS size,
           CASE WHEN delivery > 0 THEN 'redelivered'
                WHEN body IS NULL THEN 'null_body'
                WHEN p.source_table IS NULL OR data IS NULL THEN 'not_envelope'
                WHEN r.rule_no IS NULL THEN 'no_rule'
                WHEN NOT r.usable THEN 'unusable_rule'
                WHEN coalesce(data[r.key_column], '') = '' THEN 'no_pk'
                ELSE 'written' END AS outcome
    FROM (SELECT *, unnest(range(deliveries)) AS delivery FROM parsed) p LEFT JOIN snapshot_rules r USING (source_table)
)
SELECT arrival_day, outcome, if(outcome IN ('no_pk', 'written'), sink, '') AS sink_table,
       count(*) AS n_rows, CAST(sum(size) AS BIGINT) AS body_bytes
FROM judged GROUP BY ALL
