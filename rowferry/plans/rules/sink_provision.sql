WITH creating AS (
    SELECT * FROM puts WHERE usable AND sink_table NOT IN (SELECT sink_table FROM sink_catalog)
    QUALIFY change_no = min(change_no) OVER (PARTITION BY sink_table)
)
SELECT sink_table, col, CAST(list_position(names, col) AS INTEGER) AS col_no, col = key_column AS is_key,
       seq AS created_seq
FROM (SELECT *, unnest(names) AS col FROM creating)
UNION ALL
SELECT sink_table, col, col_no, is_key, NULL FROM sink_catalog
