SELECT sink_table, pk, col, val
FROM current_cells LEFT JOIN deletions USING (sink_table, pk)
WHERE val IS NOT NULL AND (deleted IS NULL OR arrival > deleted)
