WITH log_lines AS (
  SELECT log_offset, received_at, value,
         CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
  FROM app_log
),
typed AS (
  SELECT log_offset, received_at, j,
         COALESCE(json_type(j->'$.common.mid') = 'VARCHAR' AND length(j->>'$.common.mid') > 0
                  AND json_type(j->'$.ts') IN ('UBIGINT', 'BIGINT'), false) AS good
  FROM log_lines
),
good AS (
  SELECT log_offset, received_at, j, j->>'$.common.mid' AS mid, CAST(j->>'$.ts' AS BIGINT) AS ts,
         j->>'$.common.is_new' AS is_new, COALESCE(json_type(j->'$.page') = 'OBJECT', false) AS has_page
  FROM typed WHERE good
),
anchors AS (
  SELECT mid, arg_min(CASE WHEN is_new = '1' THEN ts // 86400000 ELSE ts // 86400000 - 1 END, (ts, log_offset)) AS anchor
  FROM good GROUP BY mid
),
repaired AS (
  SELECT g.*, CASE WHEN g.is_new = '1' AND g.ts // 86400000 <> x.anchor THEN '0' ELSE g.is_new END AS is_new_r
  FROM good g JOIN anchors x USING (mid)
),
pages AS (
  SELECT log_offset, mid, j->>'$.common.uid' AS uid, j->>'$.common.ar' AS ar, j->>'$.common.ch' AS ch,
         j->>'$.common.vc' AS vc, is_new_r AS is_new, j->>'$.page.page_id' AS page_id,
         j->>'$.page.last_page_id' AS last_page_id, CAST(j->>'$.page.during_time' AS BIGINT) AS during_time,
         j->>'$.page.item' AS item, j->>'$.page.item_type' AS item_type, ts
  FROM repaired WHERE has_page
)
