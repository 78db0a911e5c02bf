, t AS (SELECT sink_table AS tbl, row_key AS id, col, val FROM live_cells),
sku AS (SELECT id AS sku_id, max(val) FILTER (WHERE col = 'category3_id') AS c3 FROM t WHERE tbl = 'dim_sku_info' GROUP BY id),
c3 AS (SELECT id, max(val) FILTER (WHERE col = 'category2_id') AS up FROM t WHERE tbl = 'dim_base_category3' GROUP BY id),
c2 AS (SELECT id, max(val) FILTER (WHERE col = 'category1_id') AS up FROM t WHERE tbl = 'dim_base_category2' GROUP BY id),
c1 AS (SELECT id, max(val) FILTER (WHERE col = 'name') AS name FROM t WHERE tbl = 'dim_base_category1' GROUP BY id),
keyed AS (
  SELECT l.*, c2.up AS category1_id, c1.name AS category1_name
  FROM line_facts l LEFT JOIN sku ON sku.sku_id = l.sku_id LEFT JOIN c3 ON c3.id = sku.c3
  LEFT JOIN c2 ON c2.id = c3.up LEFT JOIN c1 ON c1.id = c2.up
)
SELECT date_id, category1_id, max(category1_name) AS category1_name, count(DISTINCT order_id) AS order_count,
       count(*) AS line_count, COALESCE(sum(sku_num), 0) AS units,
       CAST(sum(COALESCE(split_total_amount, 0)) AS DECIMAL(16,2)) AS total_amount
FROM keyed GROUP BY date_id, category1_id
