WITH images AS (
    SELECT w.sink_table, w.pk, w.arrival, w.arrived_at,
           CAST(to_json(map_from_entries(list((w.col, c.val) ORDER BY w.col))) AS VARCHAR) AS row_json
    FROM (
        SELECT sink_table, pk, arrival, arrived_at, col
        FROM writes JOIN (SELECT DISTINCT sink_table, pk, col FROM cells) USING (sink_table, pk)
    ) w
    ASOF JOIN cells c ON c.sink_table = w.sink_table AND c.pk = w.pk AND c.col = w.col AND w.arrival >= c.arrival
    WHERE c.val IS NOT NULL
    GROUP BY ALL
),
versions AS (
    SELECT * FROM images
    QUALIFY row_json IS DISTINCT FROM lag(row_json) OVER (PARTITION BY sink_table, pk ORDER BY arrival)
)
SELECT sink_table, pk, row_number() OVER per_row AS version_no, arrived_at AS valid_from,
       lead(arrived_at) OVER per_row AS valid_to, row_json
FROM versions
WINDOW per_row AS (PARTITION BY sink_table, pk ORDER BY arrival)
