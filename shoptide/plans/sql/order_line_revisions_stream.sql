, versions AS (
  SELECT f.*, arrival FROM (SELECT *, greatest(line_offset, order_offset, act_offset, cou_offset) AS arrival FROM s_facts) f
  JOIN seen m ON m.log_offset = f.arrival
  WHERE NOT COALESCE(f.ts_ms - f.ts_ms % 5000 + 5000 <= m.mx - 5000, false)
),
placed AS (
  SELECT *, row_number() OVER w AS n, count(*) OVER (PARTITION BY id) AS last_n FROM versions
  WINDOW w AS (PARTITION BY id ORDER BY arrival, line_offset, order_offset, act_offset NULLS FIRST, cou_offset NULLS FIRST)
),
emitted AS (
  SELECT *, 2 * n - 1 AS seq, 1 AS sign FROM placed
  UNION ALL SELECT *, 2 * n, -1 FROM placed WHERE n < last_n
)
SELECT id, seq, order_id, sku_id, province_id, activity_id, coupon_id, ts_ms,
       CAST(sign * COALESCE(split_original_amount, 0) AS DECIMAL(16,2)), CAST(sign * COALESCE(split_activity_amount, 0) AS DECIMAL(16,2)),
       CAST(sign * COALESCE(split_coupon_amount, 0) AS DECIMAL(16,2)), CAST(sign * COALESCE(split_total_amount, 0) AS DECIMAL(16,2))
FROM emitted
