WITH dim_rows AS (SELECT sink_table, pk, map_from_entries(list((col, val))) AS v FROM current_cells GROUP BY ALL)
SELECT s.pk AS sku_id, s.v['title'] AS title,
       CASE WHEN regexp_full_match(s.v['price'], '-?[0-9]{1,12}(\.[0-9]{1,2})?')
            THEN CAST(s.v['price'] AS DECIMAL(14, 2)) END AS price,
       CASE WHEN regexp_full_match(s.v['stock'], '-?[0-9]{1,18}') THEN CAST(s.v['stock'] AS BIGINT) END AS stock,
       CASE s.v['on_sale'] WHEN 'true' THEN true WHEN 'false' THEN false END AS on_sale,
       p.v['title'] AS product_title, b.v['name'] AS brand_name, c.v['name'] AS category_name
FROM dim_rows s
LEFT JOIN dim_rows p ON p.sink_table = 'dim_product' AND p.pk = s.v['product_id']
LEFT JOIN dim_rows b ON b.sink_table = 'dim_brand' AND b.pk = s.v['brand_id']
LEFT JOIN dim_rows c ON c.sink_table = 'dim_category' AND c.pk = s.v['category_id']
WHERE s.sink_table = 'dim_sku'
