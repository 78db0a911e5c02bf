, asked AS (
  SELECT a->>'$.order_id' AS order_id, a->>'$.sku_id' AS sku_id, CAST(a->>'$.create_time' AS BIGINT) AS create_time
  FROM binlog_shop WHERE tbl = 'order_refund_info' AND op = 'c'
),
waits AS (
  SELECT p.id, p.date_id, p.province_id, (p.callback_time - max(r.create_time)) / 3600000 AS hours
  FROM success_facts p JOIN asked r ON r.order_id = p.order_id AND r.sku_id = p.sku_id AND r.create_time <= p.callback_time
  GROUP BY p.id, p.date_id, p.province_id, p.callback_time
)
SELECT date_id, province_id, count(*) AS refund_count, quantile_disc(hours, 0.5) AS p50_hours,
       quantile_disc(hours, 0.9) AS p90_hours, quantile_disc(hours, 0.99) AS p99_hours
FROM waits GROUP BY ALL
