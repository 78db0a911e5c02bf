, intervals AS (
  SELECT source_table, ts_ms AS valid_from,
         lead(ts_ms) OVER (PARTITION BY source_table ORDER BY ts_ms, log_offset) AS valid_to,
         CASE WHEN op <> 'd' THEN sink_table END AS rule_sink
  FROM rule_events
)
SELECT s.log_offset, s.tbl, CASE WHEN i.rule_sink IS NOT NULL THEN 'dim' ELSE 'fact' END AS route, i.rule_sink AS sink_table
FROM shop s LEFT JOIN intervals i ON i.source_table = s.tbl AND s.ts_ms >= i.valid_from
  AND (i.valid_to IS NULL OR s.ts_ms < i.valid_to)
