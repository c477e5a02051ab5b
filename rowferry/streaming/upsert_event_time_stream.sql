SELECT sink_table, pk, col, val, coalesce(event_time, arrived_at) AS changed_at
FROM cells
QUALIFY row_number() OVER (PARTITION BY sink_table, pk, col ORDER BY changed_at DESC, arrival DESC) = 1
    AND val IS NOT NULL
