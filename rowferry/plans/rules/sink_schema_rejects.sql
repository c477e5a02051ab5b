SELECT sink_table, col, if(sink_table IN (SELECT sink_table FROM sink_catalog), 'no_column', 'no_table') AS reason,
       count(*) AS writes, count(DISTINCT pk) AS dim_rows, min(arrived_at) AS first_at
FROM cells ANTI JOIN sink_catalog USING (sink_table, col)
GROUP BY sink_table, col
