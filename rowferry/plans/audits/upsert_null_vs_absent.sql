SELECT sink_table, col, count(val) AS rows_set, count(*) - count(val) AS rows_cleared,
       max(sink_rows) - count(*) AS rows_never_sent, count(val) FILTER (arrival < row_arrival) AS rows_carried
FROM (
    SELECT *, max(arrival) OVER (PARTITION BY sink_table, pk) AS row_arrival,
           count(DISTINCT pk) OVER (PARTITION BY sink_table) AS sink_rows
    FROM last_cells
)
GROUP BY sink_table, col
