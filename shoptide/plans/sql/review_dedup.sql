, rv AS (
  SELECT log_offset, ts_ms, db, tbl, server_id, op, a->>'$.id' AS id, a->>'$.user_id' AS user_id,
         a->>'$.sku_id' AS sku_id, a->>'$.spu_id' AS spu_id, a->>'$.order_id' AS order_id,
         a->>'$.appraise' AS appraise, a->>'$.comment_txt' AS comment_txt, a->>'$.nick_name' AS nick_name,
         CAST(a->>'$.create_time' AS BIGINT) AS create_time, strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d') AS ds
  FROM binlog_shop WHERE tbl = 'comment_info' AND a IS NOT NULL
),
oi AS (
  SELECT log_offset AS info_offset, op AS info_op, ts_ms AS info_tm_ms, COALESCE(a, b)->>'$.id' AS info_id,
         COALESCE(a, b)->>'$.user_id' AS info_user_id, COALESCE(a, b)->>'$.consignee' AS info_consignee,
         COALESCE(a, b)->>'$.order_status' AS info_order_status, COALESCE(a, b)->>'$.province_id' AS info_province_id,
         CAST(CAST(COALESCE(a, b)->>'$.total_amount' AS DOUBLE) AS DECIMAL(16,2)) AS info_total_amount
  FROM binlog_shop WHERE tbl = 'order_info'
),
joined AS (
  SELECT rv.*, d.dic_name, oi.*
  FROM rv JOIN oi ON oi.info_id = rv.order_id AND oi.info_tm_ms BETWEEN rv.ts_ms - 60000 AND rv.ts_ms + 60000
  LEFT JOIN dictionary d ON d.dic_code = rv.appraise
)
SELECT ts_ms, db, tbl, server_id, op, id, user_id, sku_id, spu_id, order_id, appraise, dic_name, comment_txt,
       nick_name, create_time, ds, info_op, info_tm_ms, info_id, info_user_id, info_consignee, info_order_status,
       info_province_id, info_total_amount
FROM joined
QUALIFY row_number() OVER (PARTITION BY order_id, ts_ms ORDER BY info_tm_ms, CAST(id AS DECIMAL(38,0)), id, info_offset) = 1
