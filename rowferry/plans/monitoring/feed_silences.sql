WITH feed AS (SELECT min(arrived_at) AS began, max(arrived_at) AS reached FROM change_feed),
pauses AS (
    SELECT shard, lag(arrived_at, 1, began) OVER (PARTITION BY shard ORDER BY arrived_at) AS silent_from,
           arrived_at AS silent_until, false AS ongoing
    FROM change_feed, feed
    UNION ALL
    SELECT shard, max(arrived_at), reached, true FROM change_feed, feed GROUP BY shard, reached
)
SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS seconds
FROM pauses WHERE silent_until > silent_from + INTERVAL 30 MINUTES
