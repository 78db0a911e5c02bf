, basket AS (SELECT DISTINCT order_id, sku_id FROM line_facts WHERE sku_id IS NOT NULL),
total AS (SELECT count(DISTINCT order_id) AS orders FROM basket),
per_sku AS (SELECT sku_id, count(*) AS n FROM basket GROUP BY sku_id)
SELECT x.sku_id AS sku_a, y.sku_id AS sku_b, count(*) AS pair_orders, a.n AS a_orders, b.n AS b_orders,
       CAST(count(*) AS DOUBLE) * any_value(t.orders) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM basket x JOIN basket y ON x.order_id = y.order_id AND x.sku_id < y.sku_id
JOIN per_sku a ON a.sku_id = x.sku_id JOIN per_sku b ON b.sku_id = y.sku_id, total t
GROUP BY x.sku_id, y.sku_id, a.n, b.n
