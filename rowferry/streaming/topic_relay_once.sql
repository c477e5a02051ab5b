SELECT shard, log_offset, if(source_table IS NULL OR data IS NULL, 'dirty_data', 'clean_data') AS topic,
       CAST(NULL AS BLOB) AS msg_key, encode(body) AS msg_value
FROM parsed WHERE body IS NOT NULL
