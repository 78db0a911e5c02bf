, acts AS (
  SELECT a->>'$.order_detail_id' AS line_id, a->>'$.activity_id' AS activity_id,
         a->>'$.activity_rule_id' AS activity_rule_id
  FROM binlog_shop WHERE tbl = 'order_detail_activity' AND op = 'c'
),
cous AS (
  SELECT a->>'$.order_detail_id' AS line_id, a->>'$.coupon_id' AS coupon_id
  FROM binlog_shop WHERE tbl = 'order_detail_coupon' AND op = 'c'
)
SELECT l.id, l.order_id, o.user_id, l.sku_id, l.sku_name, o.province_id, x.activity_id, x.activity_rule_id,
       c.coupon_id, strftime(make_timestamp(l.create_time * 1000), '%Y-%m-%d') AS date_id, l.create_time,
       l.sku_num, l.split_original_amount, l.split_activity_amount, l.split_coupon_amount,
       l.split_total_amount, l.ts_ms
FROM lines l JOIN orders_c o ON l.order_id = o.oid
LEFT JOIN acts x ON x.line_id = l.id
LEFT JOIN cous c ON c.line_id = l.id
WHERE l.id IS NOT NULL
