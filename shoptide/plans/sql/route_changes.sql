, rules AS (
  SELECT log_offset, any_value(value)::JSON AS j FROM rule_changes GROUP BY log_offset
),
ev AS (
  SELECT log_offset, j->>'$.op' AS op,
         CASE WHEN j->>'$.op' = 'd' THEN j->>'$.before.source_table' ELSE j->>'$.after.source_table' END AS source_table,
         j->>'$.after.sink_table' AS sink_table, j->>'$.after.sink_row_key' AS sink_row_key
  FROM rules WHERE j->>'$.source.db' = 'retail_config' AND j->>'$.source.table' = 'table_process'
),
cur AS (
  SELECT * FROM ev QUALIFY row_number() OVER (PARTITION BY source_table ORDER BY log_offset DESC) = 1 AND op <> 'd'
)
SELECT s.log_offset, s.tbl, s.op, CASE WHEN r.source_table IS NULL THEN 'fact' ELSE 'dim' END AS route,
       r.sink_table,
       CASE WHEN r.source_table IS NOT NULL THEN
         json_extract_string(CASE WHEN s.op = 'd' THEN s.b ELSE s.a END, '$.' || r.sink_row_key) END AS row_key
FROM shop s LEFT JOIN cur r ON r.source_table = s.tbl
