WITH landed AS (
  SELECT 'binlog' AS topic, log_offset, any_value(received_at) AS received_at, any_value(value) AS value
  FROM binlog_rows GROUP BY log_offset
  UNION ALL
  SELECT 'snapshot', log_offset, any_value(received_at), any_value(value) FROM snapshot_rows GROUP BY log_offset
),
parsed AS (SELECT topic, log_offset, received_at, value::JSON AS j FROM landed),
changes AS (
  SELECT topic, log_offset, received_at,
         j->>'$.source.db' AS db, j->>'$.source.table' AS tbl, j->>'$.op' AS op,
         CAST(j->>'$.ts_ms' AS BIGINT) AS ts_ms, CAST(j->>'$.source.ts_ms' AS BIGINT) AS src_ts_ms,
         j->>'$.source.file' AS file, CAST(j->>'$.source.pos' AS BIGINT) AS pos,
         j->>'$.source.server_id' AS server_id,
         CASE WHEN json_type(j->'$.before') = 'OBJECT' THEN j->'$.before' END AS b,
         CASE WHEN json_type(j->'$.after') = 'OBJECT' THEN j->'$.after' END AS a
  FROM parsed
),
shop AS (SELECT * FROM changes WHERE db = 'retail_shop'),
binlog_shop AS (SELECT * FROM shop WHERE topic = 'binlog'),
dic_changes AS (
  SELECT COALESCE(a, b)->>'$.dic_code' AS dic_code, op, a->>'$.dic_name' AS dic_name,
         src_ts_ms, file, pos, log_offset
  FROM shop WHERE tbl = 'base_dic'
),
dic_last_delete AS (
  SELECT dic_code, max((src_ts_ms, file, pos, log_offset)) AS d FROM dic_changes WHERE op = 'd' GROUP BY dic_code
),
dictionary AS (
  SELECT c.dic_code, arg_max(c.dic_name, (c.src_ts_ms, c.file, c.pos, c.log_offset)) AS dic_name
  FROM dic_changes c LEFT JOIN dic_last_delete x USING (dic_code)
  WHERE c.op <> 'd' AND (x.d IS NULL OR (c.src_ts_ms, c.file, c.pos, c.log_offset) > x.d)
    AND c.dic_name IS NOT NULL AND c.dic_name <> ''
  GROUP BY c.dic_code
),
lines AS (
  SELECT a->>'$.id' AS id, a->>'$.order_id' AS order_id, a->>'$.sku_id' AS sku_id, a->>'$.sku_name' AS sku_name,
         CAST(a->>'$.create_time' AS BIGINT) AS create_time, CAST(a->>'$.sku_num' AS INT) AS sku_num,
         CAST(CAST(a->>'$.sku_num' AS INT) * CAST(CAST(a->>'$.order_price' AS DOUBLE) AS DECIMAL(16,2)) AS DECIMAL(16,2)) AS split_original_amount,
         CAST(CAST(a->>'$.split_activity_amount' AS DOUBLE) AS DECIMAL(16,2)) AS split_activity_amount,
         CAST(CAST(a->>'$.split_coupon_amount' AS DOUBLE) AS DECIMAL(16,2)) AS split_coupon_amount,
         CAST(CAST(a->>'$.split_total_amount' AS DOUBLE) AS DECIMAL(16,2)) AS split_total_amount,
         src_ts_ms AS ts_ms
  FROM binlog_shop WHERE tbl = 'order_detail' AND op = 'c'
),
orders_c AS (
  SELECT a->>'$.id' AS oid, a->>'$.user_id' AS user_id, a->>'$.province_id' AS province_id
  FROM binlog_shop WHERE tbl = 'order_info' AND op = 'c'
),
line_facts AS (
  SELECT DISTINCT ON (l.id) l.id, l.order_id, o.user_id, l.sku_id, l.sku_name, o.province_id,
         strftime(make_timestamp(l.create_time * 1000), '%Y-%m-%d') AS date_id,
         l.create_time, l.sku_num, l.split_original_amount, l.split_activity_amount, l.split_coupon_amount,
         l.split_total_amount, l.ts_ms
  FROM lines l JOIN orders_c o ON l.order_id = o.oid
  WHERE l.id IS NOT NULL
),
rule_messages AS (
  SELECT log_offset, any_value(value)::JSON AS j FROM rule_changes GROUP BY log_offset
),
rule_events AS (
  SELECT log_offset, CAST(j->>'$.ts_ms' AS BIGINT) AS ts_ms, j->>'$.op' AS op,
         CASE WHEN j->>'$.op' = 'd' THEN j->>'$.before.source_table' ELSE j->>'$.after.source_table' END AS source_table,
         j->>'$.after.sink_table' AS sink_table, j->>'$.after.sink_family' AS sink_family,
         j->>'$.after.sink_columns' AS sink_columns, j->>'$.after.sink_row_key' AS sink_row_key
  FROM rule_messages WHERE j->>'$.source.db' = 'retail_config' AND j->>'$.source.table' = 'table_process'
),
cur_rules AS (
  SELECT * FROM rule_events
  QUALIFY row_number() OVER (PARTITION BY source_table ORDER BY log_offset DESC) = 1 AND op <> 'd'
),
routed AS (
  SELECT s.*, r.sink_table, r.sink_columns,
         json_extract_string(CASE WHEN s.op = 'd' THEN s.b ELSE s.a END, '$.' || r.sink_row_key) AS row_key
  FROM shop s JOIN cur_rules r ON r.source_table = s.tbl
),
cell_changes AS (
  SELECT sink_table, row_key, k AS col, (src_ts_ms, file, pos, log_offset) AS o,
         CASE WHEN json_type(json_extract(a, '/' || k)) = 'DOUBLE'
              THEN regexp_replace(regexp_replace(CAST(CAST(json_extract_string(a, '/' || k) AS DECIMAL(38,10)) AS VARCHAR), '0+$', ''), '\.$', '')
              ELSE json_extract_string(a, '/' || k) END AS val
  FROM routed, unnest(json_keys(a)) AS t(k)
  WHERE op <> 'd'
),
row_deletes AS (
  SELECT sink_table, row_key, max((src_ts_ms, file, pos, log_offset)) AS d FROM routed WHERE op = 'd' GROUP BY ALL
),
live_cells AS (
  SELECT c.sink_table, c.row_key, c.col, arg_max(c.val, c.o) AS val
  FROM cell_changes c LEFT JOIN row_deletes x USING (sink_table, row_key)
  WHERE c.val IS NOT NULL AND c.val <> '' AND (x.d IS NULL OR c.o > x.d)
  GROUP BY ALL
)
