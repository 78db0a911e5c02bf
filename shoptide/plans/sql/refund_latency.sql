, req AS (
  SELECT r.a->>'$.id' AS refund_id, r.a->>'$.order_id' AS order_id, r.a->>'$.sku_id' AS sku_id,
         r.a->>'$.user_id' AS user_id, f.province_id, CAST(r.a->>'$.create_time' AS BIGINT) AS requested_ts,
         f.refund_amount
  FROM binlog_shop r JOIN refund_facts f ON f.id = r.a->>'$.id'
  WHERE r.tbl = 'order_refund_info' AND r.op = 'c'
  QUALIFY row_number() OVER (PARTITION BY r.a->>'$.id' ORDER BY (r.src_ts_ms, r.file, r.pos, r.log_offset) DESC) = 1
),
paid AS (
  SELECT s.id AS payment_id, p.a->>'$.order_id' AS order_id, p.a->>'$.sku_id' AS sku_id,
         CAST(p.a->>'$.callback_time' AS BIGINT) AS paid_ts
  FROM success_facts s JOIN binlog_shop p ON p.a->>'$.id' = s.id AND p.tbl = 'refund_payment' AND p.op = 'u'
    AND p.a->>'$.refund_status' = '1602' AND p.b->>'$.refund_status' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY (p.src_ts_ms, p.file, p.pos, p.log_offset) DESC) = 1
)
SELECT req.refund_id, paid.payment_id, req.order_id, req.sku_id, req.user_id, req.province_id, requested_ts, paid_ts,
       (paid_ts - requested_ts) / 3600000.0 AS latency_hours, req.refund_amount
FROM req JOIN paid ON paid.order_id = req.order_id AND paid.sku_id = req.sku_id
