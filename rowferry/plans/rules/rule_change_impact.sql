WITH both_ways AS (
    SELECT e.source_table, o.sink_table AS old_sink, n.sink_table AS new_sink,
           if(data[o.key_column] != '', list_intersect(o.names, map_keys(data)), []) AS old_cells,
           if(data[n.key_column] != '', list_intersect(n.names, map_keys(data)), []) AS new_cells
    FROM envelopes e
    LEFT JOIN snapshot_rules o ON o.source_table = e.source_table AND o.usable
    LEFT JOIN final_rules n ON n.source_table = e.source_table AND n.usable
)
SELECT source_table, old_sink, new_sink,
       count(*) FILTER (len(old_cells) > 0) AS old_writes, count(*) FILTER (len(new_cells) > 0) AS new_writes,
       CAST(sum(len([c FOR c IN new_cells IF NOT list_contains(old_cells, c)])) AS BIGINT) AS cells_gained,
       CAST(sum(len([c FOR c IN old_cells IF NOT list_contains(new_cells, c)])) AS BIGINT) AS cells_lost
FROM both_ways GROUP BY ALL HAVING old_writes + new_writes > 0
