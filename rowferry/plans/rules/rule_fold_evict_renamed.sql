SELECT source_table, sink_table, sink_columns, key_column, coalesce(sink_extend, '') AS sink_extend, seq
FROM final_rules r
WHERE NOT EXISTS (SELECT 1 FROM puts later WHERE later.former_source = r.source_table AND later.change_no > r.change_no)
