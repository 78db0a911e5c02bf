, t AS (
  SELECT sink_table AS tbl, row_key AS id, col, val FROM live_cells
),
sku AS (
  SELECT id AS sku_id, max(val) FILTER (WHERE col = 'sku_name') AS sku_name, max(val) FILTER (WHERE col = 'spu_id') AS spu_id,
         max(val) FILTER (WHERE col = 'tm_id') AS tm_id, max(val) FILTER (WHERE col = 'category3_id') AS category3_id
  FROM t WHERE tbl = 'dim_sku_info' GROUP BY id
),
spu AS (SELECT id, max(val) FILTER (WHERE col = 'spu_name') AS spu_name FROM t WHERE tbl = 'dim_spu_info' GROUP BY id),
tm AS (SELECT id, max(val) FILTER (WHERE col = 'tm_name') AS tm_name FROM t WHERE tbl = 'dim_base_trademark' GROUP BY id),
c3 AS (SELECT id, max(val) FILTER (WHERE col = 'name') AS name, max(val) FILTER (WHERE col = 'category2_id') AS up
       FROM t WHERE tbl = 'dim_base_category3' GROUP BY id),
c2 AS (SELECT id, max(val) FILTER (WHERE col = 'name') AS name, max(val) FILTER (WHERE col = 'category1_id') AS up
       FROM t WHERE tbl = 'dim_base_category2' GROUP BY id),
c1 AS (SELECT id, max(val) FILTER (WHERE col = 'name') AS name FROM t WHERE tbl = 'dim_base_category1' GROUP BY id)
SELECT sku.sku_id, sku.sku_name, sku.spu_id, spu.spu_name, sku.tm_id, tm.tm_name, sku.category3_id,
       c3.name AS category3_name, c3.up AS category2_id, c2.name AS category2_name, c2.up AS category1_id,
       c1.name AS category1_name
FROM sku LEFT JOIN spu ON spu.id = sku.spu_id LEFT JOIN tm ON tm.id = sku.tm_id
LEFT JOIN c3 ON c3.id = sku.category3_id LEFT JOIN c2 ON c2.id = c3.up LEFT JOIN c1 ON c1.id = c2.up
