SELECT sink_table, pk, col, val FROM last_cells WHERE val IS NOT NULL
