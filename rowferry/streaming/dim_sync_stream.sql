WITH sink_tables AS (
    SELECT * FROM puts WHERE usable QUALIFY change_no = min(change_no) OVER (PARTITION BY sink_table)
),
accepted AS (
    SELECT c.* FROM live_cells c JOIN sink_tables t USING (sink_table)
    QUALIFY bool_and(c.key_column = t.key_column AND list_contains(t.names, c.col)) OVER (PARTITION BY c.arrival)
)
SELECT sink_table, pk, col, val FROM accepted
QUALIFY arrival = max(arrival) OVER (PARTITION BY sink_table, pk, col) AND val IS NOT NULL
