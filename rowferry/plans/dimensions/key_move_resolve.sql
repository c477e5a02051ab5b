WITH RECURSIVE moves AS (
    SELECT sink_table, old[key_column] AS old_pk, arg_max(pk, arrival) AS next_pk, max(arrival) AS moved
    FROM writes WHERE change_type = 'update' AND old[key_column] != '' AND old[key_column] != pk
    GROUP BY ALL
),
links AS (
    SELECT * FROM moves m
    WHERE NOT EXISTS (
        SELECT 1 FROM writes w WHERE w.sink_table = m.sink_table AND w.pk = m.old_pk AND w.arrival > m.moved
    )
),
walks AS (
    SELECT sink_table, old_pk, next_pk, next_pk AS final_pk, 1 AS hops FROM links
    UNION ALL
    SELECT w.sink_table, w.old_pk, w.next_pk, l.next_pk, w.hops + 1
    FROM walks w JOIN links l ON l.sink_table = w.sink_table AND l.old_pk = w.final_pk
)
SELECT * FROM walks QUALIFY hops = max(hops) OVER (PARTITION BY sink_table, old_pk)
