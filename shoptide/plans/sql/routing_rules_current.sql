, rules AS (
  SELECT log_offset, any_value(value)::JSON AS j FROM rule_changes GROUP BY log_offset
),
ev AS (
  SELECT log_offset, j->>'$.op' AS op,
         CASE WHEN j->>'$.op' = 'd' THEN j->>'$.before.source_table' ELSE j->>'$.after.source_table' END AS source_table,
         j->>'$.after.sink_table' AS sink_table, j->>'$.after.sink_family' AS sink_family,
         j->>'$.after.sink_columns' AS sink_columns, j->>'$.after.sink_row_key' AS sink_row_key
  FROM rules WHERE j->>'$.source.db' = 'retail_config' AND j->>'$.source.table' = 'table_process'
)
SELECT source_table, sink_table, sink_family, sink_columns, sink_row_key FROM ev
QUALIFY row_number() OVER (PARTITION BY source_table ORDER BY log_offset DESC) = 1 AND op <> 'd'
