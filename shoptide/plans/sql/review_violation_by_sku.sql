, rv AS (
  SELECT log_offset, ts_ms, a->>'$.id' AS id, a->>'$.sku_id' AS sku_id, a->>'$.order_id' AS order_id,
         a->>'$.comment_txt' AS msg
  FROM binlog_shop WHERE tbl = 'comment_info' AND a IS NOT NULL
),
oi AS (SELECT log_offset AS info_offset, ts_ms AS info_tm_ms, COALESCE(a, b)->>'$.id' AS info_id FROM binlog_shop WHERE tbl = 'order_info'),
deduped AS (
  SELECT rv.* FROM rv JOIN oi ON oi.info_id = rv.order_id AND oi.info_tm_ms BETWEEN rv.ts_ms - 60000 AND rv.ts_ms + 60000
  QUALIFY row_number() OVER (PARTITION BY rv.order_id, rv.ts_ms ORDER BY oi.info_tm_ms, CAST(rv.id AS DECIMAL(38,0)), rv.id, oi.info_offset) = 1
),
terms AS (SELECT DISTINCT lexicon, trim(term) AS term FROM lexicons WHERE trim(term) <> ''),
pattern AS (
  SELECT '(' || string_agg(regexp_escape(t), '|' ORDER BY length(t) DESC, t) || ')' AS p
  FROM (SELECT DISTINCT lower(term) AS t FROM terms WHERE lexicon = 'sensitive')
),
graded AS (
  SELECT d.sku_id,
         CASE WHEN d.msg IS NOT NULL AND EXISTS (SELECT 1 FROM terms WHERE lexicon = 'blocked'
                   AND term = string_split(regexp_replace(d.msg, ',+$', ''), ',')[-1]) THEN 'P0'
              WHEN d.msg IS NOT NULL AND len(regexp_extract_all(lower(d.msg), (SELECT p FROM pattern), 1)) > 0 THEN 'P1'
              ELSE '' END AS grade
  FROM deduped d
)
SELECT sku_id, count(*) AS reviews, count(*) FILTER (WHERE grade = 'P0') AS p0_count,
       count(*) FILTER (WHERE grade = 'P1') AS p1_count,
       (count(*) FILTER (WHERE grade = 'P0') + count(*) FILTER (WHERE grade = 'P1')) / count(*) AS violation_share
FROM graded GROUP BY sku_id
