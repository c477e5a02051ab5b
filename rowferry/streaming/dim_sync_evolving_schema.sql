SELECT sink_table, pk, col, val
FROM (SELECT * FROM live_cells UNION ALL BY NAME SELECT *, 0 AS arrival FROM dim_store)
QUALIFY arrival = max(arrival) OVER (PARTITION BY sink_table, pk, col) AND val IS NOT NULL
