, carts AS (
  SELECT DISTINCT strftime(make_timestamp(src_ts_ms * 1000), '%Y-%m-%d') AS dt, a->>'$.user_id' AS user_id
  FROM binlog_shop
  WHERE tbl = 'cart_info' AND (op = 'c' OR (op = 'u' AND b IS NOT NULL
        AND CAST(a->>'$.sku_num' AS INT) > CAST(b->>'$.sku_num' AS INT)))
),
buyers AS (SELECT DISTINCT date_id AS dt, user_id FROM line_facts)
SELECT c.dt, count(DISTINCT c.user_id) AS cart_users, count(DISTINCT b.user_id) AS ordering_users,
       count(DISTINCT c.user_id) - count(DISTINCT b.user_id) AS abandoned_users
FROM carts c LEFT JOIN buyers b ON b.dt = c.dt AND b.user_id = c.user_id
GROUP BY c.dt
