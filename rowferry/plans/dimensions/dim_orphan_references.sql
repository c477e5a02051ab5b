WITH foreign_keys(sink_table, col, target_table) AS (
    VALUES ('dim_sku', 'product_id', 'dim_product'), ('dim_sku', 'brand_id', 'dim_brand'),
           ('dim_sku', 'category_id', 'dim_category'), ('dim_product', 'brand_id', 'dim_brand'),
           ('dim_category', 'parent_id', 'dim_category'), ('dim_member', 'area_id', 'dim_area')
)
SELECT sink_table, col, val AS missing_pk, target_table, count(*) AS dim_rows, min(pk) AS first_pk
FROM current_cells c JOIN foreign_keys k USING (sink_table, col)
WHERE val IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM current_cells t WHERE t.sink_table = k.target_table AND t.pk = c.val)
GROUP BY ALL
