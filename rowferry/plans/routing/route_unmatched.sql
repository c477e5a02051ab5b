WITH dropped AS (
    SELECT source_table, if(r.rule_no IS NULL, 'no_rule', 'unusable_rule') AS reason,
           count(*) AS envelopes, min(arrived_at) AS first_at, max(arrived_at) AS last_at
    FROM envelopes LEFT JOIN snapshot_rules r USING (source_table)
    WHERE r.usable IS NOT TRUE GROUP BY ALL
)
SELECT *, (
    SELECT min(r.source_table) FROM snapshot_rules r
    WHERE r.usable
      AND translate(trim(r.source_table, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        = translate(trim(d.source_table, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
) AS near_match
FROM dropped d
