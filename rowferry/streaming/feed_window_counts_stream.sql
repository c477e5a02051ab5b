SELECT source_table, to_timestamp(CAST(ts AS BIGINT) // 3600 * 3600) AS hour_start, count(*) AS envelopes,
       count(*) FILTER (change_type = 'insert') AS inserts, count(*) FILTER (change_type = 'update') AS updates,
       count(*) FILTER (change_type = 'delete') AS deletes,
       count(*) FILTER (arrived_at > event_time + INTERVAL 60 SECONDS) AS late
FROM envelopes WHERE event_time IS NOT NULL GROUP BY ALL
