SELECT sink_table, pk, col, val
FROM cells
WHERE source_db = 'shop' AND change_type IN ('insert', 'update', 'bootstrap-insert')
QUALIFY arrival = max(arrival) OVER (PARTITION BY sink_table, pk, col) AND val IS NOT NULL
