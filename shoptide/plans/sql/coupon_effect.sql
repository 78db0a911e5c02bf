, cous AS (
  SELECT DISTINCT a->>'$.order_detail_id' AS line_id, a->>'$.coupon_id' AS coupon_id
  FROM binlog_shop WHERE tbl = 'order_detail_coupon' AND op = 'c' AND a->>'$.coupon_id' IS NOT NULL
)
SELECT x.coupon_id, count(DISTINCT l.id) AS line_count, count(DISTINCT l.order_id) AS order_count,
       CAST(sum(COALESCE(l.split_coupon_amount, 0)) AS DECIMAL(16,2)) AS coupon_amount,
       CAST(sum(COALESCE(l.split_total_amount, 0)) AS DECIMAL(16,2)) AS total_amount
FROM line_facts l JOIN cous x ON x.line_id = l.id GROUP BY x.coupon_id
