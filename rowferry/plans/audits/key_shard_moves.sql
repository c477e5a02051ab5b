WITH paired AS (
    SELECT *, lag(shard) OVER (PARTITION BY msg_key ORDER BY arrived_at, shard, log_offset) AS previous
    FROM (SELECT DISTINCT msg_key, arrived_at, shard, log_offset FROM change_feed WHERE msg_key IS NOT NULL)
)
SELECT msg_key, count(DISTINCT shard) AS shards, count(*) AS records, count(*) FILTER (shard != previous) AS moves,
       last(shard ORDER BY arrived_at, shard, log_offset) AS last_shard
FROM paired GROUP BY msg_key HAVING shards > 1
