SELECT log_offset, op, ts_ms AS tm_ms, COALESCE(a, b)->>'$.id' AS id, COALESCE(a, b)->>'$.user_id' AS user_id,
       COALESCE(a, b)->>'$.consignee' AS consignee, COALESCE(a, b)->>'$.order_status' AS order_status,
       COALESCE(a, b)->>'$.province_id' AS province_id,
       CAST(CAST(COALESCE(a, b)->>'$.total_amount' AS DOUBLE) AS DECIMAL(16,2)) AS total_amount,
       CAST(COALESCE(a, b)->>'$.create_time' AS BIGINT) AS create_time,
       CAST(COALESCE(a, b)->>'$.operate_time' AS BIGINT) AS operate_time
FROM binlog_shop WHERE tbl = 'order_info'
