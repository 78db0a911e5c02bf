, o AS (
  SELECT COALESCE(a, b)->>'$.id' AS id, COALESCE(a, b)->>'$.user_id' AS user_id,
         COALESCE(a, b)->>'$.province_id' AS province_id, COALESCE(a, b)->>'$.order_status' AS img_status,
         a->>'$.order_status' AS new_status, op, src_ts_ms, (src_ts_ms, file, pos, log_offset) AS k
  FROM binlog_shop WHERE tbl = 'order_info'
)
SELECT id, arg_max(user_id, k) AS user_id, arg_max(province_id, k) AS province_id,
       min(src_ts_ms) FILTER (WHERE op = 'c') AS created_ts,
       min(src_ts_ms) FILTER (WHERE new_status = '1002') AS paid_ts,
       min(src_ts_ms) FILTER (WHERE new_status = '1003') AS cancelled_ts,
       min(src_ts_ms) FILTER (WHERE new_status = '1004') AS completed_ts,
       min(src_ts_ms) FILTER (WHERE new_status = '1005') AS refund_requested_ts,
       min(src_ts_ms) FILTER (WHERE new_status = '1006') AS refund_completed_ts,
       arg_max(img_status, k) AS final_status
FROM o GROUP BY id
