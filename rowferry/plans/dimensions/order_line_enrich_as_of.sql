SELECT l.shard, l.log_offset, l.line_id, l.sku_id, price.val AS sku_price, name.val AS brand_name,
       level.val AS member_level
FROM order_lines l
ASOF LEFT JOIN (SELECT * FROM cell_history WHERE sink_table = 'dim_sku' AND col = 'price') price
  ON price.pk = l.sku_id AND l.arrival > price.arrival
ASOF LEFT JOIN (SELECT * FROM cell_history WHERE sink_table = 'dim_sku' AND col = 'brand_id') brand
  ON brand.pk = l.sku_id AND l.arrival > brand.arrival
ASOF LEFT JOIN (SELECT * FROM cell_history WHERE sink_table = 'dim_brand' AND col = 'name') name
  ON name.pk = brand.val AND l.arrival > name.arrival
ASOF LEFT JOIN (SELECT * FROM cell_history WHERE sink_table = 'dim_member' AND col = 'level') level
  ON level.pk = l.member_id AND l.arrival > level.arrival
