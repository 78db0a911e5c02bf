, adds AS (
  SELECT a->>'$.id' AS id, a->>'$.user_id' AS user_id, a->>'$.sku_id' AS sku_id,
         CASE WHEN op = 'c' THEN CAST(a->>'$.sku_num' AS INT)
              WHEN op = 'u' AND b IS NOT NULL AND CAST(a->>'$.sku_num' AS INT) > CAST(b->>'$.sku_num' AS INT)
              THEN CAST(a->>'$.sku_num' AS INT) - CAST(b->>'$.sku_num' AS INT) END AS sku_num,
         src_ts_ms AS ts, file, pos, log_offset
  FROM binlog_shop WHERE tbl = 'cart_info'
)
SELECT id, user_id, sku_id, sku_num, ts FROM adds WHERE sku_num IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, file DESC, pos DESC, log_offset DESC) = 1
