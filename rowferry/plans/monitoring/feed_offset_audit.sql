WITH offsets AS (
    SELECT shard, log_offset, count(*) - 1 AS repeats,
           log_offset - row_number() OVER (PARTITION BY shard ORDER BY log_offset) AS run
    FROM change_feed GROUP BY shard, log_offset
)
SELECT shard, min(log_offset) AS first_offset, max(log_offset) AS last_offset, CAST(sum(repeats) AS BIGINT) AS repeats,
       lead(first_offset) OVER (PARTITION BY shard ORDER BY first_offset) - last_offset - 1 AS missing_after
FROM offsets GROUP BY shard, run
