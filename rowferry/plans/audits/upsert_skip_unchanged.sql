SELECT shard, log_offset, sink_table, pk, string_agg(col, ',' ORDER BY col) AS changed_columns
FROM (SELECT *, lag(val) OVER (PARTITION BY sink_table, pk, col ORDER BY arrival) AS prior_val FROM cell_history)
WHERE arrival > 0 AND val IS DISTINCT FROM prior_val
GROUP BY ALL
