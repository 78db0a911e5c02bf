SELECT log_offset, ts_ms, db, tbl, server_id, op, a->>'$.id' AS id, a->>'$.user_id' AS user_id,
       a->>'$.sku_id' AS sku_id, a->>'$.spu_id' AS spu_id, a->>'$.order_id' AS order_id,
       a->>'$.appraise' AS appraise, a->>'$.comment_txt' AS comment_txt, a->>'$.nick_name' AS nick_name,
       CAST(a->>'$.create_time' AS BIGINT) AS create_time, strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d') AS ds
FROM binlog_shop WHERE tbl = 'comment_info' AND a IS NOT NULL
