WITH versions AS (
    SELECT version_day, sink_table, pk, col, arg_max_null(val, arrival) AS val,
           bool_or(arrival_day = version_day) AS written
    FROM (SELECT DISTINCT arrival_day AS version_day FROM writes)
    JOIN cell_history ON coalesce(arrival_day, '-infinity') <= version_day
    GROUP BY ALL
)
SELECT version_day, sink_table, count(DISTINCT pk) AS dim_rows, count(val) AS filled_cells,
       count(DISTINCT pk) FILTER (written) AS rows_written
FROM versions GROUP BY ALL
