SELECT shard, log_offset, sink_table, rule_seq, pk,
       coalesce(array_to_string(list_sort(list_intersect(names, map_keys(data))), ','), '') AS kept_columns
FROM live_routed
