SELECT sink_table, pk, col, val, coalesce(arrived_at, written_at) AS written_at, shard, log_offset FROM current_cells
