WITH recovered AS (
    SELECT r.sink_table, data[r.key_column] AS pk, unnest(r.names) AS col, data, shard, log_offset, arrival
    FROM envelopes e JOIN final_rules r ON r.source_table = e.source_table AND r.usable
    WHERE data[r.key_column] != '' AND arrival NOT IN (SELECT arrival FROM live_routed)
),
last_recovered AS (
    SELECT * FROM recovered WHERE map_contains(data, col)
    QUALIFY arrival = max(arrival) OVER (PARTITION BY sink_table, pk, col)
)
SELECT sink_table, pk, col, nullif(data[col], '') AS val, shard, log_offset
FROM last_recovered r
WHERE NOT EXISTS (
    SELECT 1 FROM live_cells l
    WHERE l.sink_table = r.sink_table AND l.pk = r.pk AND l.col = r.col AND l.arrival > r.arrival
)
