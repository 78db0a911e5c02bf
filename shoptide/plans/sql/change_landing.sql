, rules_landed AS (
  SELECT 'rules' AS route, log_offset, j->>'$.source.db' AS db, j->>'$.source.table' AS tbl, j->>'$.op' AS op,
         CAST(j->>'$.ts_ms' AS BIGINT) AS ts_ms, CAST(j->>'$.source.ts_ms' AS BIGINT) AS source_ts_ms,
         COALESCE(CASE WHEN json_type(j->'$.after') = 'OBJECT' THEN j->'$.after' END, j->'$.before')->>'$.source_table' AS row_id
  FROM rule_messages WHERE j->>'$.source.db' = 'retail_config' AND j->>'$.source.table' = 'table_process'
)
SELECT 'changes' AS route, log_offset, db, tbl, op, ts_ms, src_ts_ms AS source_ts_ms,
       COALESCE(a, b)->>(CASE WHEN tbl = 'base_dic' THEN '$.dic_code' ELSE '$.id' END) AS row_id
FROM shop
UNION ALL SELECT * FROM rules_landed
