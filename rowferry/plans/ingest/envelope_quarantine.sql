SELECT p.shard, p.log_offset, p.arrived_at,
       CASE WHEN regexp_full_match(body, '[ \t\r\n]*') THEN 'blank'
            WHEN doc IS NULL THEN 'malformed'
            WHEN p.source_table IS NULL THEN 'no_table'
            WHEN data IS NULL THEN 'no_data'
            WHEN r.usable AND NOT list_has_any(r.names, map_keys(data)) THEN 'empty_payload'
            WHEN r.usable AND coalesce(data[r.key_column], '') = '' THEN 'no_pk' END AS reason,
       body
FROM parsed p LEFT JOIN snapshot_rules r USING (source_table)
WHERE body IS NOT NULL AND reason IS NOT NULL
