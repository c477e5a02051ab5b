SELECT rule_no, sink_table,
       concat('create table if not exists dim_realtime.', sink_table, '(',
              array_to_string([n || ' varchar' || if(n = key_column, ' primary key', '') FOR n IN names], ','),
              ')', sink_extend) AS ddl,
       usable
FROM listed_rules WHERE sink_table IS NOT NULL AND sink_columns IS NOT NULL
