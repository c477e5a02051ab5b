WITH positions AS (
    SELECT shard, last(next_offset ORDER BY committed_at, commit_id) AS next_offset
    FROM offset_commits WHERE group_name = 'dim_loader' GROUP BY shard
),
sink_tables AS (
    SELECT sink_table, list(col) AS names, max(col) FILTER (is_key) AS key_column FROM sink_catalog GROUP BY ALL
    UNION ALL
    SELECT sink_table, names, key_column FROM puts WHERE usable AND sink_table NOT IN (SELECT sink_table FROM sink_catalog)
    QUALIFY change_no = min(change_no) OVER (PARTITION BY sink_table)
),
accepted AS (
    SELECT c.* FROM live_cells c JOIN sink_tables t USING (sink_table)
    JOIN records USING (arrival) LEFT JOIN positions USING (shard)
    WHERE next_offset IS NULL OR log_offset >= next_offset
    QUALIFY bool_and(c.key_column = t.key_column AND list_contains(t.names, c.col)) OVER (PARTITION BY c.arrival)
),
history AS (
    SELECT sink_table, pk, col, val, arrival FROM accepted
    UNION ALL
    SELECT sink_table, pk, col, val, 0 FROM dim_store SEMI JOIN sink_catalog USING (sink_table, col)
),
held AS (
    SELECT sink_table, pk, col, val FROM history JOIN sink_tables USING (sink_table) WHERE col IS DISTINCT FROM key_column
    QUALIFY arrival = max(arrival) OVER (PARTITION BY sink_table, pk, col) AND val IS NOT NULL
    UNION
    SELECT sink_table, pk, key_column, pk FROM history JOIN sink_tables USING (sink_table) WHERE key_column IS NOT NULL
)
SELECT * FROM held
UNION ALL
SELECT sink_table, '', '', '' FROM sink_tables ANTI JOIN held USING (sink_table)
