SELECT topic, msg_key, msg_value, arrived_at FROM last_keyed WHERE msg_value IS NOT NULL
