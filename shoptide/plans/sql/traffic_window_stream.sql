, arrival_anchor AS (
  SELECT mid, arg_min(CASE WHEN is_new = '1' THEN ts // 86400000 ELSE ts // 86400000 - 1 END, log_offset) AS anchor
  FROM good GROUP BY mid
),
arrived AS (
  SELECT p.* REPLACE (CASE WHEN g.is_new = '1' AND g.ts // 86400000 <> x.anchor THEN '0' ELSE g.is_new END AS is_new)
  FROM pages p JOIN good g USING (log_offset) JOIN arrival_anchor x ON x.mid = p.mid
),
seen AS (
  SELECT *, max(ts) OVER (ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM arrived
),
flagged AS (
  SELECT *, COALESCE(ts - ts % 10000 + 10000 <= mx - 5000, false) AS late,
         row_number() OVER (PARTITION BY mid, ts // 86400000 ORDER BY log_offset) = 1 AS first_of_day
  FROM seen
)
SELECT strftime(make_timestamp((ts - ts % 10000) * 1000), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp((ts - ts % 10000 + 10000) * 1000), '%Y-%m-%d %H:%M:%S') AS edt,
       strftime(make_timestamp((ts - ts % 10000) * 1000), '%Y-%m-%d') AS cur_date,
       ar, ch, vc, is_new, count(*) AS pv_ct, sum(CASE WHEN first_of_day THEN 1 ELSE 0 END) AS uv_ct,
       sum(CASE WHEN COALESCE(last_page_id, '') = '' THEN 1 ELSE 0 END) AS sv_ct,
       sum(COALESCE(during_time, 0)) AS dur_sum
FROM flagged WHERE NOT late GROUP BY ALL
