SELECT topic, msg_key, msg_value, shard, log_offset, arrived_at,
       (SELECT count(*) - 1 FROM keyed_records r WHERE r.topic = l.topic AND r.msg_key = l.msg_key) AS superseded
FROM last_keyed l
WHERE msg_value IS NOT NULL
   OR arrived_at + INTERVAL 24 HOURS >= (SELECT max(k.arrived_at) FROM keyed_changelog k WHERE k.topic = l.topic)
