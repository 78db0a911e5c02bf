, seen AS (
  SELECT *, max(src_ts_ms) OVER (ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
  FROM binlog_shop
),
on_time AS (SELECT * FROM seen WHERE NOT COALESCE(src_ts_ms < mx - 10000, false)),
s_lines AS (
  SELECT a->>'$.id' AS id, a->>'$.order_id' AS order_id, a->>'$.sku_id' AS sku_id, a->>'$.sku_name' AS sku_name,
         CAST(a->>'$.create_time' AS BIGINT) AS create_time, CAST(a->>'$.sku_num' AS INT) AS sku_num,
         CAST(CAST(a->>'$.sku_num' AS INT) * CAST(CAST(a->>'$.order_price' AS DOUBLE) AS DECIMAL(16,2)) AS DECIMAL(16,2)) AS split_original_amount,
         CAST(CAST(a->>'$.split_activity_amount' AS DOUBLE) AS DECIMAL(16,2)) AS split_activity_amount,
         CAST(CAST(a->>'$.split_coupon_amount' AS DOUBLE) AS DECIMAL(16,2)) AS split_coupon_amount,
         CAST(CAST(a->>'$.split_total_amount' AS DOUBLE) AS DECIMAL(16,2)) AS split_total_amount,
         src_ts_ms AS ts_ms, mx, log_offset AS line_offset
  FROM on_time WHERE tbl = 'order_detail' AND op = 'c'
),
s_orders AS (
  SELECT a->>'$.id' AS oid, a->>'$.user_id' AS user_id, a->>'$.province_id' AS province_id, src_ts_ms AS o_ts,
         log_offset AS order_offset
  FROM on_time WHERE tbl = 'order_info' AND op = 'c'
),
s_acts AS (
  SELECT a->>'$.order_detail_id' AS line_id, a->>'$.activity_id' AS activity_id,
         a->>'$.activity_rule_id' AS activity_rule_id, src_ts_ms AS a_ts, log_offset AS act_offset
  FROM on_time WHERE tbl = 'order_detail_activity' AND op = 'c'
),
s_cous AS (
  SELECT a->>'$.order_detail_id' AS line_id, a->>'$.coupon_id' AS coupon_id, src_ts_ms AS c_ts, log_offset AS cou_offset
  FROM on_time WHERE tbl = 'order_detail_coupon' AND op = 'c'
),
s_facts AS (
  SELECT l.id, l.order_id, o.user_id, l.sku_id, l.sku_name, o.province_id, x.activity_id, x.activity_rule_id,
         c.coupon_id, strftime(make_timestamp(l.create_time * 1000), '%Y-%m-%d') AS date_id, l.create_time,
         l.sku_num, l.split_original_amount, l.split_activity_amount, l.split_coupon_amount,
         l.split_total_amount, l.ts_ms, l.mx, line_offset, order_offset, act_offset, cou_offset
  FROM s_lines l JOIN s_orders o ON l.order_id = o.oid AND abs(l.ts_ms - o.o_ts) <= 10000
  LEFT JOIN s_acts x ON x.line_id = l.id AND abs(l.ts_ms - x.a_ts) <= 10000
  LEFT JOIN s_cous c ON c.line_id = l.id AND abs(l.ts_ms - c.c_ts) <= 10000
  WHERE l.id IS NOT NULL
)
