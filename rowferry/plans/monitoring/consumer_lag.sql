WITH positions AS (
    SELECT group_name, shard, last(next_offset ORDER BY committed_at, commit_id) AS next_offset,
           count(*) FILTER (next_offset < previous) AS rewinds
    FROM (
        SELECT *, lag(next_offset) OVER (PARTITION BY group_name, shard ORDER BY committed_at, commit_id) AS previous
        FROM offset_commits
    )
    GROUP BY group_name, shard
),
readings AS (
    SELECT shard, log_offset, arrived_at, unnest((SELECT list(DISTINCT group_name) FROM offset_commits)) AS group_name
    FROM records
)
SELECT group_name, shard, next_offset, max(log_offset) AS last_offset,
       count(*) FILTER (next_offset IS NULL OR log_offset >= next_offset) AS pending,
       min(arrived_at) FILTER (next_offset IS NULL OR log_offset >= next_offset) AS oldest_pending_at,
       coalesce(max(rewinds), 0) AS rewinds
FROM readings LEFT JOIN positions USING (group_name, shard)
GROUP BY group_name, shard, next_offset
