SELECT mid, strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS dt, count(*) AS page_views,
       sum(CASE WHEN COALESCE(last_page_id, '') = '' THEN 1 ELSE 0 END) AS session_starts,
       sum(COALESCE(during_time, 0)) AS dwell_ms, min(ts) AS first_ts, max(ts) AS last_ts
FROM pages GROUP BY ALL
