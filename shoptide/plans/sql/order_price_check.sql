, details AS (
  SELECT a->>'$.id' AS id, a->>'$.order_id' AS order_id, a->>'$.sku_id' AS sku_id, CAST(a->>'$.sku_num' AS INT) AS sku_num,
         CAST(CAST(a->>'$.order_price' AS DOUBLE) AS DECIMAL(16,2)) AS order_price, (src_ts_ms, file, pos, log_offset) AS k
  FROM binlog_shop WHERE tbl = 'order_detail' AND op = 'c' AND a->>'$.id' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY k DESC) = 1
),
prices AS (
  SELECT CASE WHEN op = 'd' THEN b->>'$.id' ELSE a->>'$.id' END AS sku_id, (src_ts_ms, file, pos, log_offset) AS k,
         CASE WHEN op <> 'd' THEN CAST(CAST(a->>'$.price' AS DOUBLE) AS DECIMAL(16,2)) END AS price
  FROM shop WHERE tbl = 'sku_info' AND (op = 'd' OR a->>'$.price' IS NOT NULL)
),
priced AS (
  SELECT d.*, p.price AS list_price
  FROM details d LEFT JOIN prices p ON p.sku_id = d.sku_id AND p.k < d.k
  QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY p.k DESC NULLS LAST) = 1
)
SELECT id, order_id, sku_id, sku_num, order_price, list_price,
       CAST(sku_num * (order_price - list_price) AS DECIMAL(16,2)) AS overcharge
FROM priced
