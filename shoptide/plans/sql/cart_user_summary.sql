, adds AS (
  SELECT a->>'$.user_id' AS user_id, src_ts_ms AS ts, log_offset
  FROM binlog_shop
  WHERE tbl = 'cart_info' AND (op = 'c' OR (op = 'u' AND b IS NOT NULL
        AND CAST(a->>'$.sku_num' AS INT) > CAST(b->>'$.sku_num' AS INT)))
),
firsts AS (
  SELECT ts FROM adds
  QUALIFY row_number() OVER (PARTITION BY user_id, ts // 86400000 ORDER BY ts, log_offset) = 1
)
SELECT strftime(make_timestamp((ts - ts % 10000) * 1000), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp((ts - ts % 10000 + 10000) * 1000), '%Y-%m-%d %H:%M:%S') AS edt,
       strftime(make_timestamp((ts - ts % 10000) * 1000), '%Y-%m-%d') AS cur_date,
       count(*) AS cart_add_uu_ct
FROM firsts GROUP BY ALL
