SELECT log_offset, a->>'$.id' AS order_id, b->>'$.order_status' AS old_status, a->>'$.order_status' AS new_status,
       src_ts_ms AS source_ts_ms
FROM binlog_shop WHERE tbl = 'order_info' AND op = 'u' AND b->>'$.order_status' IS NOT NULL
  AND a->>'$.order_status' = '1005'
