SELECT shard, log_offset, source_db, source_table, data['id'] AS row_id, col,
       old[col] AS old_val, data[col] AS new_val, event_time AS changed_at
FROM (SELECT *, unnest(map_keys(old)) AS col FROM envelopes WHERE change_type = 'update')
WHERE map_contains(data, col) AND old[col] IS DISTINCT FROM data[col]
