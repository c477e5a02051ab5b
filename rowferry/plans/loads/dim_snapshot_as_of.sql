WITH restored AS (
    SELECT * FROM cell_history WHERE arrival = 0 OR arrived_at <= TIMESTAMPTZ '2024-03-11 00:00:00+00'
    QUALIFY arrival = max(arrival) OVER (PARTITION BY sink_table, pk, col)
)
SELECT sink_table, pk, col, r.val, r.val IS NOT DISTINCT FROM c.val AS still_current
FROM restored r JOIN current_cells c USING (sink_table, pk, col)
WHERE r.val IS NOT NULL
