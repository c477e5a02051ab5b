WITH changes AS (
    SELECT *, data['id'] AS row_id, CAST(json_array(source_db, source_table, data['id']) AS VARCHAR) AS source_row
    FROM envelopes WHERE data['id'] != ''
),
claims AS (
    SELECT shard, log_offset, source_db, source_table, row_id, source_row, arrival,
           unnest(map_keys(old)) AS col, unnest(map_values(old)) AS claimed_val
    FROM changes WHERE change_type = 'update' AND NOT map_contains(old, 'id')
),
sent AS (SELECT source_row, arrival, unnest(map_keys(data)) AS col, unnest(map_values(data)) AS seen_val FROM changes)
SELECT shard, log_offset, source_db, source_table, row_id, c.col, claimed_val, seen_val
FROM claims c ASOF JOIN sent s ON s.source_row = c.source_row AND s.col = c.col AND c.arrival > s.arrival
WHERE claimed_val IS DISTINCT FROM seen_val
