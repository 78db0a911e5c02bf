, arrival_anchor AS (
  SELECT mid, arg_min(CASE WHEN is_new = '1' THEN ts // 86400000 ELSE ts // 86400000 - 1 END, log_offset) AS anchor
  FROM good GROUP BY mid
),
flags AS (
  SELECT g.*, CASE WHEN g.is_new = '1' AND g.ts // 86400000 <> x.anchor THEN '0' ELSE g.is_new END AS flag
  FROM good g JOIN arrival_anchor x USING (mid)
)
SELECT unnest(CASE WHEN has_page THEN ['clean_log', 'page_log'] ELSE ['clean_log'] END) AS output, log_offset, mid, ts, flag
FROM flags
UNION ALL
SELECT 'bad_log', log_offset, NULL, NULL, NULL FROM app_log WHERE log_offset NOT IN (SELECT log_offset FROM good)
