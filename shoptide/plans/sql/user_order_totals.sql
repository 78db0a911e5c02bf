, refunds AS (
  SELECT DISTINCT ON (r.a->>'$.id') r.a->>'$.user_id' AS user_id,
         CAST(CAST(r.a->>'$.refund_amount' AS DOUBLE) AS DECIMAL(16,2)) AS refund_amount
  FROM binlog_shop r
  JOIN (SELECT DISTINCT a->>'$.id' AS oid FROM binlog_shop WHERE tbl = 'order_info' AND op = 'u'
        AND b->>'$.order_status' IS NOT NULL AND a->>'$.order_status' = '1005') u ON r.a->>'$.order_id' = u.oid
  JOIN dictionary t ON t.dic_code = r.a->>'$.refund_type'
  JOIN dictionary s ON s.dic_code = r.a->>'$.refund_reason_type'
  WHERE r.tbl = 'order_refund_info' AND r.op = 'c'
),
spent AS (
  SELECT user_id, count(DISTINCT order_id) AS order_count, count(*) AS line_count,
         sum(COALESCE(split_total_amount, 0)) AS spent_amount FROM line_facts GROUP BY user_id
),
ref AS (SELECT user_id, count(*) AS refund_requests, sum(COALESCE(refund_amount, 0)) AS refund_amount FROM refunds GROUP BY user_id)
SELECT COALESCE(s.user_id, r.user_id) AS user_id, COALESCE(order_count, 0) AS order_count,
       COALESCE(line_count, 0) AS line_count, CAST(COALESCE(spent_amount, 0) AS DECIMAL(16,2)) AS spent_amount,
       COALESCE(refund_requests, 0) AS refund_requests, CAST(COALESCE(r.refund_amount, 0) AS DECIMAL(16,2)) AS refund_amount
FROM spent s FULL JOIN ref r ON s.user_id = r.user_id
