, headers AS (
  SELECT a->>'$.id' AS oid, CAST(CAST(a->>'$.total_amount' AS DOUBLE) AS DECIMAL(16,2)) AS amount
  FROM binlog_shop WHERE tbl = 'order_info' AND op = 'c' AND a->>'$.id' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY oid ORDER BY src_ts_ms DESC, file DESC, pos DESC, log_offset DESC) = 1
),
details AS (
  SELECT a->>'$.id' AS id, a->>'$.order_id' AS order_id,
         CAST(CAST(a->>'$.split_total_amount' AS DOUBLE) AS DECIMAL(16,2)) AS amount
  FROM binlog_shop WHERE tbl = 'order_detail' AND op = 'c' AND a->>'$.id' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY src_ts_ms DESC, file DESC, pos DESC, log_offset DESC) = 1
),
ids AS (SELECT oid AS order_id FROM headers UNION SELECT order_id FROM details),
amounts AS (
  SELECT i.order_id, (SELECT count(*) FROM headers h WHERE h.oid = i.order_id) AS headers,
         (SELECT count(*) FROM details d WHERE d.order_id IS NOT DISTINCT FROM i.order_id) AS line_count,
         COALESCE((SELECT sum(h.amount) FROM headers h WHERE h.oid = i.order_id), 0) AS header_amount,
         COALESCE((SELECT sum(d.amount) FROM details d WHERE d.order_id IS NOT DISTINCT FROM i.order_id), 0) AS lines_amount
  FROM ids i
)
SELECT order_id, CASE WHEN headers = 0 THEN 'no_order' WHEN line_count = 0 THEN 'no_lines'
                      WHEN header_amount <> lines_amount THEN 'differs' ELSE 'ok' END AS status,
       line_count, CAST(header_amount AS DECIMAL(16,2)), CAST(lines_amount AS DECIMAL(16,2)),
       CAST(header_amount - lines_amount AS DECIMAL(16,2)) AS difference
FROM amounts
