WITH sent AS (
    SELECT source_table, col, count(*) AS seen, count(*) FILTER (coalesce(val, '') = '') AS n_nulls,
           min(arrived_at) AS first_at, max(arrived_at) AS last_at
    FROM (
        SELECT source_table, arrived_at, unnest(map_keys(data)) AS col, unnest(map_values(data)) AS val FROM envelopes
    )
    GROUP BY ALL
),
listed AS (SELECT source_table, unnest(names) AS col, true AS is_listed FROM snapshot_rules WHERE usable)
SELECT source_table, col,
       CASE WHEN seen IS NULL THEN 'never_seen'
            WHEN is_listed THEN 'kept'
            WHEN source_table IN (SELECT source_table FROM listed) THEN 'dropped'
            ELSE 'unrouted' END AS status,
       coalesce(seen, 0) AS seen, coalesce(n_nulls, 0) AS "nulls", first_at, last_at
FROM sent FULL JOIN listed USING (source_table, col)
