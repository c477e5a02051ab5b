WITH newest AS (
    SELECT * FROM cells WHERE event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sink_table, pk, col ORDER BY event_time DESC, arrival DESC) = 1
)
SELECT sink_table, pk, col, k.val AS kept_val, n.val AS newest_val,
       CAST(epoch(n.event_time) - epoch(k.event_time) AS BIGINT) AS seconds_behind, k.shard = n.shard AS same_shard
FROM last_cells k JOIN newest n USING (sink_table, pk, col)
WHERE k.event_time < n.event_time AND k.val IS DISTINCT FROM n.val
