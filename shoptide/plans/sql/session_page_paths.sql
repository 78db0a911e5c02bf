, once AS (SELECT min(log_offset) AS log_offset FROM app_log WHERE value IS NOT NULL GROUP BY value),
visits AS (SELECT p.*, g.j->>'$.common.sid' AS sid FROM pages p JOIN good g USING (log_offset) JOIN once USING (log_offset))
SELECT mid, sid, list(page_id ORDER BY ts, log_offset) AS path, CAST(count(*) AS INT) AS path_length,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM visits WHERE sid <> '' GROUP BY mid, sid
