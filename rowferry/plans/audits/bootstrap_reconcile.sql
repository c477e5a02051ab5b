SELECT shard, log_offset, sink_table, pk, col,
       lag(val) OVER (PARTITION BY sink_table, pk, col ORDER BY arrival) AS stored_val, val AS source_val,
       min(arrival) OVER (PARTITION BY sink_table, pk) < arrival AS row_known
FROM cell_history
QUALIFY change_type = 'bootstrap-insert' AND stored_val IS DISTINCT FROM val
