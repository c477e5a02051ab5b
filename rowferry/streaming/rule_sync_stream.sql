SELECT source_table, source_type, sink_table, sink_type, sink_columns, sink_pk, sink_extend, seq FROM final_rules
