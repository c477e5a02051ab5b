WITH origins AS (
    SELECT *, CAST(json_array(source_db, source_table) AS VARCHAR) AS origin,
           lag(origin) OVER (PARTITION BY sink_table, pk ORDER BY arrival) AS previous
    FROM writes
)
SELECT sink_table, pk, count(DISTINCT origin) AS origins, count(*) AS writes,
       count(*) FILTER (origin != previous) AS takeovers,
       arg_max_null(source_db, arrival) AS last_db, arg_max(source_table, arrival) AS last_table
FROM origins GROUP BY ALL HAVING count(DISTINCT origin) > 1
