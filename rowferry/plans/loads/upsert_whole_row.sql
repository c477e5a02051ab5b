SELECT sink_table, pk, col, val, shard, log_offset
FROM cells
QUALIFY arrival = max(arrival) OVER (PARTITION BY sink_table, pk) AND val IS NOT NULL
