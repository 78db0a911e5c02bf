, arrival_anchor AS (
  SELECT mid, arg_min(CASE WHEN is_new = '1' THEN ts // 86400000 ELSE ts // 86400000 - 1 END, log_offset) AS anchor
  FROM good GROUP BY mid
)
SELECT g.log_offset, g.mid, CASE WHEN g.is_new = '1' AND g.ts // 86400000 <> x.anchor THEN '0' ELSE g.is_new END AS is_new
FROM good g JOIN arrival_anchor x USING (mid)
