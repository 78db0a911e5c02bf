, acts AS (
  SELECT a->>'$.order_detail_id' AS line_id FROM binlog_shop WHERE tbl = 'order_detail_activity' AND op = 'c'
),
cous AS (
  SELECT a->>'$.order_detail_id' AS line_id FROM binlog_shop WHERE tbl = 'order_detail_coupon' AND op = 'c'
),
facts AS (
  SELECT l.* FROM lines l JOIN orders_c o ON l.order_id = o.oid
  LEFT JOIN acts x ON x.line_id = l.id LEFT JOIN cous c ON c.line_id = l.id
  WHERE l.id IS NOT NULL
)
SELECT id, count(*) AS versions, 2 * count(*) - 1 AS emitted_rows,
       CAST(any_value(COALESCE(split_original_amount, 0)) AS DECIMAL(16,2)) AS net_split_original_amount,
       CAST(any_value(COALESCE(split_activity_amount, 0)) AS DECIMAL(16,2)) AS net_split_activity_amount,
       CAST(any_value(COALESCE(split_coupon_amount, 0)) AS DECIMAL(16,2)) AS net_split_coupon_amount,
       CAST(any_value(COALESCE(split_total_amount, 0)) AS DECIMAL(16,2)) AS net_split_total_amount
FROM facts GROUP BY id
