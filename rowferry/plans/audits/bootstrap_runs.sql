WITH markers AS (
    SELECT *, lead(arrival) OVER per_table AS next_arrival, lead(arrived_at) OVER per_table AS ended_at,
           lead(change_type) OVER per_table AS next_type
    FROM envelopes WHERE change_type IN ('bootstrap-start', 'bootstrap-complete')
    WINDOW per_table AS (PARTITION BY source_db, source_table ORDER BY arrival)
)
SELECT shard, log_offset, source_db, source_table, arrived_at AS started_at,
       CASE next_type WHEN 'bootstrap-complete' THEN 'complete' WHEN 'bootstrap-start' THEN 'restarted'
            ELSE 'open' END AS status,
       ended_at,
       (SELECT count(*) FROM envelopes e
        WHERE e.change_type = 'bootstrap-insert' AND e.source_table = m.source_table
          AND e.source_db IS NOT DISTINCT FROM m.source_db
          AND e.arrival > m.arrival AND (m.next_arrival IS NULL OR e.arrival < m.next_arrival)) AS rows_sent
FROM markers m WHERE change_type = 'bootstrap-start'
