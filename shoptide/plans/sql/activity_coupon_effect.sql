, acts AS (
  SELECT DISTINCT a->>'$.order_detail_id' AS line_id, a->>'$.activity_id' AS activity_id
  FROM binlog_shop WHERE tbl = 'order_detail_activity' AND op = 'c' AND a->>'$.activity_id' IS NOT NULL
)
SELECT x.activity_id, count(DISTINCT l.id) AS line_count, count(DISTINCT l.order_id) AS order_count,
       CAST(sum(COALESCE(l.split_activity_amount, 0)) AS DECIMAL(16,2)) AS activity_amount,
       CAST(sum(COALESCE(l.split_total_amount, 0)) AS DECIMAL(16,2)) AS total_amount
FROM line_facts l JOIN acts x ON x.line_id = l.id GROUP BY x.activity_id
