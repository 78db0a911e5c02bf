, refund_facts AS (
  SELECT r.a->>'$.id' AS id, r.a->>'$.user_id' AS user_id, r.a->>'$.sku_id' AS sku_id, u.province_id,
         strftime(make_timestamp(CAST(r.a->>'$.create_time' AS BIGINT) * 1000), '%Y-%m-%d') AS date_id,
         CAST(r.a->>'$.refund_num' AS INT) AS refund_num,
         CAST(CAST(r.a->>'$.refund_amount' AS DOUBLE) AS DECIMAL(16,2)) AS refund_amount
  FROM binlog_shop r
  JOIN (SELECT a->>'$.id' AS oid, arg_max(a->>'$.province_id', (src_ts_ms, file, pos, log_offset)) AS province_id
        FROM binlog_shop WHERE tbl = 'order_info' AND op = 'u' AND b->>'$.order_status' IS NOT NULL
          AND a->>'$.order_status' = '1005' GROUP BY 1) u ON r.a->>'$.order_id' = u.oid
  JOIN dictionary t ON t.dic_code = r.a->>'$.refund_type'
  JOIN dictionary s ON s.dic_code = r.a->>'$.refund_reason_type'
  WHERE r.tbl = 'order_refund_info' AND r.op = 'c'
  QUALIFY row_number() OVER (PARTITION BY r.a->>'$.id' ORDER BY (r.src_ts_ms, r.file, r.pos, r.log_offset) DESC) = 1
),
success_facts AS (
  SELECT p.a->>'$.id' AS id, u.province_id, p.a->>'$.order_id' AS order_id, p.a->>'$.sku_id' AS sku_id,
         CAST(p.a->>'$.callback_time' AS BIGINT) AS callback_time,
         strftime(make_timestamp(CAST(p.a->>'$.callback_time' AS BIGINT) * 1000), '%Y-%m-%d') AS date_id,
         CAST(CAST(p.a->>'$.total_amount' AS DOUBLE) AS DECIMAL(16,2)) AS refund_amount
  FROM binlog_shop p
  JOIN (SELECT DISTINCT a->>'$.order_id' AS order_id, a->>'$.sku_id' AS sku_id FROM binlog_shop
        WHERE tbl = 'order_refund_info' AND op = 'c') r ON r.order_id = p.a->>'$.order_id' AND r.sku_id = p.a->>'$.sku_id'
  JOIN (SELECT a->>'$.id' AS oid, arg_max(a->>'$.province_id', (src_ts_ms, file, pos, log_offset)) AS province_id
        FROM binlog_shop WHERE tbl = 'order_info' AND op = 'u' AND b->>'$.order_status' IS NOT NULL
          AND a->>'$.order_status' = '1006' GROUP BY 1) u ON u.oid = p.a->>'$.order_id'
  JOIN dictionary d ON d.dic_code = p.a->>'$.payment_type'
  WHERE p.tbl = 'refund_payment' AND p.op = 'u' AND p.b->>'$.refund_status' IS NOT NULL
    AND p.a->>'$.refund_status' = '1602'
  QUALIFY row_number() OVER (PARTITION BY p.a->>'$.id' ORDER BY (p.src_ts_ms, p.file, p.pos, p.log_offset) DESC) = 1
)
