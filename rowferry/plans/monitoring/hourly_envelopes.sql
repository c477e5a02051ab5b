SELECT source_table, arrival_day, hour(arrived_at AT TIME ZONE 'UTC') AS hour, count(*) AS envelopes
FROM envelopes GROUP BY ALL
