WITH positions AS (
    SELECT shard, last(next_offset ORDER BY committed_at, commit_id) AS next_offset
    FROM offset_commits WHERE group_name = 'dim_loader' GROUP BY shard
)
SELECT shard, log_offset, arrived_at, source_table, change_type
FROM parsed LEFT JOIN positions USING (shard)
WHERE body IS NOT NULL AND (next_offset IS NULL OR log_offset >= next_offset)
