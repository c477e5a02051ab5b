SELECT sink_table AS topic, CAST(json_object('pk', pk) AS VARCHAR) AS msg_key,
       CAST(to_json(map_from_entries(
           list((col, val) ORDER BY col) FILTER (val IS NOT NULL AND (deleted IS NULL OR arrival > deleted))
       )) AS VARCHAR) AS msg_value
FROM last_cells LEFT JOIN deletions USING (sink_table, pk)
GROUP BY sink_table, pk
