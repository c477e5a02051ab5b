SELECT shard, log_offset, sink_table, col, data[col] AS val
FROM (SELECT *, unnest(names) AS col FROM routed)
WHERE map_contains(data, col)
