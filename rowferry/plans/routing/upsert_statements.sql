SELECT shard, log_offset, sink_table,
       'upsert into dim_realtime.' || sink_table || '(' || string_agg(col, ',' ORDER BY place) || ') values('
       || string_agg('''' || replace(coalesce(data[col], ''), '''', '''''') || '''', ',' ORDER BY place)
       || ')' AS statement
FROM (SELECT *, unnest(names) AS col, generate_subscripts(names, 1) AS place FROM writes)
WHERE map_contains(data, col)
GROUP BY shard, log_offset, sink_table
