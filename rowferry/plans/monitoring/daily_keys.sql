SELECT sink_table, arrival_day, count(*) AS writes, list(DISTINCT pk) AS keys FROM writes GROUP BY ALL
