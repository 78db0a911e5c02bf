, o AS (SELECT sku_id, COALESCE(sum(sku_num), 0) AS ordered_units FROM line_facts GROUP BY 1),
r AS (SELECT sku_id, count(*) AS refund_requests, COALESCE(sum(refund_num), 0) AS refunded_units FROM refund_facts GROUP BY 1)
SELECT COALESCE(o.sku_id, r.sku_id) AS sku_id, COALESCE(ordered_units, 0) AS ordered_units,
       COALESCE(refund_requests, 0) AS refund_requests, COALESCE(refunded_units, 0) AS refunded_units,
       CASE WHEN COALESCE(ordered_units, 0) <> 0 THEN COALESCE(refunded_units, 0) / ordered_units END AS refund_rate
FROM o FULL JOIN r ON o.sku_id IS NOT DISTINCT FROM r.sku_id
