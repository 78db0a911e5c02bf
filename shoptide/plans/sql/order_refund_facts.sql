, refunds AS (
  SELECT a->>'$.id' AS id, a->>'$.user_id' AS user_id, a->>'$.order_id' AS order_id, a->>'$.sku_id' AS sku_id,
         CAST(a->>'$.create_time' AS BIGINT) AS create_time, a->>'$.refund_type' AS refund_type_code,
         a->>'$.refund_reason_type' AS refund_reason_type_code, a->>'$.refund_reason_txt' AS refund_reason_txt,
         CAST(a->>'$.refund_num' AS INT) AS refund_num,
         CAST(CAST(a->>'$.refund_amount' AS DOUBLE) AS DECIMAL(16,2)) AS refund_amount, src_ts_ms AS ts,
         (src_ts_ms, file, pos, log_offset) AS k
  FROM binlog_shop WHERE tbl = 'order_refund_info' AND op = 'c'
),
ups AS (
  SELECT DISTINCT a->>'$.id' AS oid, a->>'$.province_id' AS province_id
  FROM binlog_shop WHERE tbl = 'order_info' AND op = 'u' AND b->>'$.order_status' IS NOT NULL
    AND a->>'$.order_status' = '1005'
)
SELECT r.id, r.user_id, r.order_id, r.sku_id, u.province_id,
       strftime(make_timestamp(r.create_time * 1000), '%Y-%m-%d') AS date_id, r.create_time,
       r.refund_type_code, t.dic_name AS refund_type_name, r.refund_reason_type_code,
       s.dic_name AS refund_reason_type_name, r.refund_reason_txt, r.refund_num, r.refund_amount, r.ts
FROM refunds r JOIN ups u ON r.order_id = u.oid
JOIN dictionary t ON t.dic_code = r.refund_type_code
JOIN dictionary s ON s.dic_code = r.refund_reason_type_code
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY r.k DESC) = 1
