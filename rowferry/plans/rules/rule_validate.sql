SELECT rule_no, source_table,
       CASE WHEN source_table IS NULL THEN 'no_source'
            WHEN rule_no NOT IN (SELECT rule_no FROM snapshot_rules) THEN 'superseded'
            WHEN NOT regexp_full_match(coalesce(sink_table, ''), '[A-Za-z_][A-Za-z0-9_]*') THEN 'bad_sink'
            WHEN coalesce(len(names), 0) = 0 THEN 'no_columns'
            WHEN list_contains(names, '') THEN 'empty_name'
            WHEN list_unique(names) < len(names) THEN 'repeated_name'
            WHEN NOT list_contains(names, key_column) THEN 'key_not_listed'
            ELSE 'ok' END AS verdict,
       (SELECT count(*) FROM envelopes e WHERE e.source_table = r.source_table) AS envelopes
FROM listed_rules r
