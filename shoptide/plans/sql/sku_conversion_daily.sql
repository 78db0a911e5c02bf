, v AS (
  SELECT strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS dt, item AS sku_id, count(*) AS detail_views,
         count(DISTINCT mid) AS viewers
  FROM pages WHERE page_id = 'good_detail' AND item_type = 'sku_id' AND item IS NOT NULL GROUP BY ALL
),
c AS (
  SELECT strftime(make_timestamp(src_ts_ms * 1000), '%Y-%m-%d') AS dt, a->>'$.sku_id' AS sku_id, count(*) AS cart_adds,
         sum(CASE WHEN op = 'c' THEN CAST(a->>'$.sku_num' AS INT)
                  ELSE CAST(a->>'$.sku_num' AS INT) - CAST(b->>'$.sku_num' AS INT) END) AS cart_units
  FROM binlog_shop
  WHERE tbl = 'cart_info' AND (op = 'c' OR (op = 'u' AND b IS NOT NULL
        AND CAST(a->>'$.sku_num' AS INT) > CAST(b->>'$.sku_num' AS INT)))
  GROUP BY ALL
),
o AS (SELECT date_id AS dt, sku_id, count(*) AS ordered_lines, COALESCE(sum(sku_num), 0) AS ordered_units FROM line_facts GROUP BY ALL),
k AS (SELECT dt, sku_id FROM v UNION SELECT dt, sku_id FROM c UNION SELECT dt, sku_id FROM o)
SELECT k.dt, k.sku_id, COALESCE(detail_views, 0) AS detail_views, COALESCE(viewers, 0) AS viewers,
       COALESCE(cart_adds, 0) AS cart_adds, COALESCE(cart_units, 0) AS cart_units,
       COALESCE(ordered_lines, 0) AS ordered_lines, COALESCE(ordered_units, 0) AS ordered_units,
       CASE WHEN COALESCE(detail_views, 0) > 0 THEN COALESCE(ordered_lines, 0) / detail_views END AS view_to_order
FROM k LEFT JOIN v ON v.dt IS NOT DISTINCT FROM k.dt AND v.sku_id IS NOT DISTINCT FROM k.sku_id
LEFT JOIN c ON c.dt IS NOT DISTINCT FROM k.dt AND c.sku_id IS NOT DISTINCT FROM k.sku_id
LEFT JOIN o ON o.dt IS NOT DISTINCT FROM k.dt AND o.sku_id IS NOT DISTINCT FROM k.sku_id
