, latest AS (
  SELECT COALESCE(a, b)->>'$.id' AS id, op, a->>'$.user_id' AS user_id, a->>'$.sku_id' AS sku_id,
         CAST(a->>'$.sku_num' AS INT) AS sku_num, src_ts_ms AS updated_ts
  FROM binlog_shop WHERE tbl = 'cart_info'
  QUALIFY row_number() OVER (PARTITION BY COALESCE(a, b)->>'$.id'
                             ORDER BY src_ts_ms DESC, file DESC, pos DESC, log_offset DESC) = 1
)
SELECT id, user_id, sku_id, sku_num, updated_ts FROM latest WHERE op <> 'd'
