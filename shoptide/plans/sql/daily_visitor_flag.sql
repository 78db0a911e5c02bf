SELECT log_offset, mid, strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS dt,
       CAST(CASE WHEN row_number() OVER (PARTITION BY mid, ts // 86400000 ORDER BY ts, log_offset) = 1 THEN 1 ELSE 0 END AS INT) AS uv
FROM pages
