, flagged AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY mid, ts // 86400000 ORDER BY ts, log_offset) = 1 THEN 1 ELSE 0 END AS uv
  FROM pages
)
SELECT strftime(make_timestamp((ts - ts % 3600000) * 1000), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp((ts - ts % 3600000 + 3600000) * 1000), '%Y-%m-%d %H:%M:%S') AS edt,
       strftime(make_timestamp((ts - ts % 3600000) * 1000), '%Y-%m-%d') AS cur_date,
       ch, count(*) AS pv_ct, sum(uv) AS uv_ct,
       sum(CASE WHEN COALESCE(last_page_id, '') = '' THEN 1 ELSE 0 END) AS sv_ct,
       sum(COALESCE(during_time, 0)) AS dur_sum
FROM flagged GROUP BY ALL
