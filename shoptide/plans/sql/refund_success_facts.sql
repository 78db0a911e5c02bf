, pays AS (
  SELECT a->>'$.id' AS id, a->>'$.order_id' AS order_id, a->>'$.sku_id' AS sku_id,
         a->>'$.payment_type' AS payment_type_code, CAST(a->>'$.callback_time' AS BIGINT) AS callback_time,
         CAST(CAST(a->>'$.total_amount' AS DOUBLE) AS DECIMAL(16,2)) AS refund_amount, src_ts_ms AS ts_ms,
         (src_ts_ms, file, pos, log_offset) AS k
  FROM binlog_shop WHERE tbl = 'refund_payment' AND op = 'u' AND b->>'$.refund_status' IS NOT NULL
    AND a->>'$.refund_status' = '1602'
),
refunds AS (
  SELECT a->>'$.order_id' AS order_id, a->>'$.sku_id' AS sku_id, CAST(a->>'$.refund_num' AS INT) AS refund_num
  FROM binlog_shop WHERE tbl = 'order_refund_info' AND op = 'c'
),
ups AS (
  SELECT DISTINCT a->>'$.id' AS oid, a->>'$.user_id' AS user_id, a->>'$.province_id' AS province_id
  FROM binlog_shop WHERE tbl = 'order_info' AND op = 'u' AND b->>'$.order_status' IS NOT NULL
    AND a->>'$.order_status' = '1006'
)
SELECT p.id, u.user_id, p.order_id, p.sku_id, u.province_id, p.payment_type_code, d.dic_name AS payment_type_name,
       strftime(make_timestamp(p.callback_time * 1000), '%Y-%m-%d') AS date_id, p.callback_time, r.refund_num,
       p.refund_amount, p.ts_ms
FROM pays p JOIN refunds r ON r.order_id = p.order_id AND r.sku_id = p.sku_id
JOIN ups u ON u.oid = p.order_id
JOIN dictionary d ON d.dic_code = p.payment_type_code
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY p.k DESC) = 1
