SELECT l.shard, l.log_offset, line_id, sku_id, member_id,
       title.val AS sku_title, price.val AS sku_price, level.val AS member_level
FROM order_lines l
LEFT JOIN current_cells title ON title.sink_table = 'dim_sku' AND title.col = 'title' AND title.pk = sku_id
LEFT JOIN current_cells price ON price.sink_table = 'dim_sku' AND price.col = 'price' AND price.pk = sku_id
LEFT JOIN current_cells level ON level.sink_table = 'dim_member' AND level.col = 'level' AND level.pk = member_id
