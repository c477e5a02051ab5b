WITH changed AS (
    SELECT sink_table, pk, string_agg(col, ',' ORDER BY col) AS changed_columns
    FROM last_cells l LEFT JOIN dim_store s USING (sink_table, pk, col)
    WHERE l.val IS DISTINCT FROM s.val GROUP BY ALL
)
SELECT sink_table, pk, writes, coalesce(changed_columns, '') AS changed_columns,
       CASE WHEN NOT EXISTS (SELECT 1 FROM dim_store s WHERE s.sink_table = w.sink_table AND s.pk = w.pk)
            THEN 'inserted'
            WHEN changed_columns IS NOT NULL THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM (SELECT sink_table, pk, count(*) AS writes FROM writes GROUP BY ALL) w LEFT JOIN changed USING (sink_table, pk)
