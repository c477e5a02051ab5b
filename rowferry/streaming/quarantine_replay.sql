WITH sink_tables AS (
    SELECT * FROM puts WHERE usable QUALIFY change_no = min(change_no) OVER (PARTITION BY sink_table)
),
winners AS (
    SELECT c.*, bool_or(NOT list_contains(t.names, c.col)) OVER (PARTITION BY c.arrival) AS was_refused
    FROM live_cells c JOIN sink_tables t USING (sink_table, key_column)
    QUALIFY arrival = max(arrival) OVER (PARTITION BY sink_table, pk, col)
)
SELECT sink_table, pk, col, val, shard, log_offset FROM winners JOIN records USING (arrival) WHERE was_refused
