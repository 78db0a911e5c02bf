, t AS (SELECT sink_table AS tbl, row_key AS id, col, val FROM live_cells),
sku AS (SELECT id AS sku_id, max(val) FILTER (WHERE col = 'tm_id') AS tm_id FROM t WHERE tbl = 'dim_sku_info' GROUP BY id),
tm AS (SELECT id, max(val) FILTER (WHERE col = 'tm_name') AS tm_name FROM t WHERE tbl = 'dim_base_trademark' GROUP BY id)
SELECT date_id, sku.tm_id, max(tm.tm_name) AS tm_name, count(DISTINCT order_id) AS order_count, count(*) AS line_count,
       COALESCE(sum(sku_num), 0) AS units, CAST(sum(COALESCE(split_total_amount, 0)) AS DECIMAL(16,2)) AS total_amount
FROM line_facts l LEFT JOIN sku ON sku.sku_id = l.sku_id LEFT JOIN tm ON tm.id = sku.tm_id
GROUP BY date_id, sku.tm_id
