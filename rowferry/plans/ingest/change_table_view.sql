SELECT shard, log_offset, source_db, source_table, change_type, ts,
       CAST(cardinality(data) AS INTEGER) AS data_size, CAST(cardinality(old) AS INTEGER) AS old_size,
       data['id'] AS data_id
FROM parsed WHERE doc IS NOT NULL
