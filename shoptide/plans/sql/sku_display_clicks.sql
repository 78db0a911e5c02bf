, once AS (SELECT min(log_offset) AS log_offset FROM app_log WHERE value IS NOT NULL GROUP BY value),
visits AS (
  SELECT p.*, g.j->'$.displays' AS displays, NULLIF(g.j->>'$.common.sid', '') AS sid
  FROM pages p JOIN good g USING (log_offset) JOIN once USING (log_offset)
),
followed AS (
  SELECT *, CASE WHEN sid IS NOT NULL THEN lead(CASE WHEN page_id = 'good_detail' AND item_type = 'sku_id' THEN item END)
                 OVER (PARTITION BY mid, sid ORDER BY ts, log_offset) END AS opened
  FROM visits
),
shown AS (
  SELECT strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS dt, opened, d->>'$.item' AS sku_id,
         CAST(d->>'$.pos_id' AS INT) AS pos_id, d->>'$.item_type' AS item_type
  FROM (SELECT ts, opened, unnest(CAST(displays AS JSON[])) AS d FROM followed WHERE json_type(displays) = 'ARRAY')
)
SELECT dt, sku_id, pos_id, count(*) AS impressions, count(*) FILTER (opened = sku_id) AS clicks,
       count(*) FILTER (opened = sku_id) / count(*) AS click_rate
FROM shown WHERE item_type = 'sku_id' AND sku_id IS NOT NULL GROUP BY ALL
