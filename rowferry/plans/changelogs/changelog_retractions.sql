WITH paired AS (
    SELECT *, lag(msg_value) OVER (PARTITION BY topic, msg_key ORDER BY arrival) AS previous FROM keyed_records
)
SELECT topic, shard, log_offset, msg_key, if(previous IS NULL, 'insert', 'update_after') AS row_kind, msg_value AS image
FROM paired WHERE msg_value IS NOT NULL
UNION ALL
SELECT topic, shard, log_offset, msg_key, if(msg_value IS NULL, 'delete', 'update_before'), previous
FROM paired WHERE previous IS NOT NULL
