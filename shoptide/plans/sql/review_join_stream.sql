, seen AS (
  SELECT *, max(ts_ms) OVER (ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
  FROM binlog_shop
),
on_time AS (SELECT * FROM seen WHERE NOT COALESCE(ts_ms < mx - 5000, false)),
rv AS (
  SELECT log_offset, ts_ms, db, tbl, server_id, op, a->>'$.id' AS id, a->>'$.user_id' AS user_id,
         a->>'$.sku_id' AS sku_id, a->>'$.spu_id' AS spu_id, a->>'$.order_id' AS order_id,
         a->>'$.appraise' AS appraise, a->>'$.comment_txt' AS comment_txt, a->>'$.nick_name' AS nick_name,
         CAST(a->>'$.create_time' AS BIGINT) AS create_time, strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d') AS ds
  FROM on_time WHERE tbl = 'comment_info' AND a IS NOT NULL
),
oi AS (
  SELECT op AS info_op, ts_ms AS info_tm_ms, COALESCE(a, b)->>'$.id' AS info_id,
         COALESCE(a, b)->>'$.user_id' AS info_user_id, COALESCE(a, b)->>'$.consignee' AS info_consignee,
         COALESCE(a, b)->>'$.order_status' AS info_order_status, COALESCE(a, b)->>'$.province_id' AS info_province_id,
         CAST(CAST(COALESCE(a, b)->>'$.total_amount' AS DOUBLE) AS DECIMAL(16,2)) AS info_total_amount
  FROM on_time WHERE tbl = 'order_info'
)
SELECT rv.ts_ms, rv.db, rv.tbl, rv.server_id, rv.op, rv.id, rv.user_id, rv.sku_id, rv.spu_id, rv.order_id,
       rv.appraise, d.dic_name, rv.comment_txt, rv.nick_name, rv.create_time, rv.ds, oi.info_op, oi.info_tm_ms,
       oi.info_id, oi.info_user_id, oi.info_consignee, oi.info_order_status, oi.info_province_id, oi.info_total_amount
FROM rv JOIN oi ON oi.info_id = rv.order_id AND oi.info_tm_ms BETWEEN rv.ts_ms - 60000 AND rv.ts_ms + 60000
LEFT JOIN dictionary d ON d.dic_code = rv.appraise
