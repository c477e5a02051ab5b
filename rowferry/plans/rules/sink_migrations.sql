WITH gaps AS (
    SELECT sink_table, if(sink_table IN (SELECT sink_table FROM sink_catalog), col, NULL) AS added_column,
           count(*) AS waiting_cells, min(arrived_at) AS first_at
    FROM cells ANTI JOIN sink_catalog USING (sink_table, col) GROUP BY ALL
),
listed AS (
    SELECT sink_table, col, min((rule_no, list_position(names, col))) AS place
    FROM (SELECT *, unnest(names) AS col FROM snapshot_rules WHERE usable) GROUP BY ALL
),
first_rules AS (
    SELECT * FROM snapshot_rules WHERE usable QUALIFY rule_no = min(rule_no) OVER (PARTITION BY sink_table)
),
definitions AS (
    SELECT sink_table, sink_extend,
           string_agg(col || ' varchar' || if(col = key_column, ' primary key', ''), ',' ORDER BY place) AS defs
    FROM listed JOIN first_rules USING (sink_table) GROUP BY ALL
)
SELECT sink_table,
       if(added_column IS NULL,
          concat('create table if not exists dim_realtime.', sink_table, '(', defs, ')', sink_extend),
          concat('alter table dim_realtime.', sink_table, ' add if not exists ', added_column, ' varchar')
       ) AS statement,
       waiting_cells, first_at
FROM gaps JOIN definitions USING (sink_table)
