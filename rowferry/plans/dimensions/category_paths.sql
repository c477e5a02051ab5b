WITH RECURSIVE categories AS (
    SELECT pk, max(val) FILTER (col = 'parent_id') AS parent_id
    FROM current_cells WHERE sink_table = 'dim_category' GROUP BY pk
),
descent AS (
    SELECT pk, if(parent_id IS NULL, 'rooted', 'orphan') AS status, if(parent_id IS NULL, [pk], NULL) AS path
    FROM categories WHERE parent_id IS NULL OR parent_id NOT IN (SELECT pk FROM categories)
    UNION ALL
    SELECT c.pk, d.status, if(d.status = 'rooted', list_append(d.path, c.pk), NULL)
    FROM descent d JOIN categories c ON c.parent_id = d.pk
)
SELECT pk AS category_id, coalesce(status, 'cycle') AS status, path[1] AS root_id,
       CAST(len(path) - 1 AS INTEGER) AS depth, array_to_string(path, '/') AS id_path
FROM categories LEFT JOIN descent USING (pk)
