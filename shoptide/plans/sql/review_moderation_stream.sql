, seen AS (
  SELECT *, max(ts_ms) OVER (ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
  FROM binlog_shop
),
on_time AS (SELECT * FROM seen WHERE NOT COALESCE(ts_ms < mx - 5000, false)),
pairs AS (
  SELECT r.a->>'$.order_id' AS order_id, r.ts_ms, r.a->>'$.user_id' AS user_id, COALESCE(o.a, o.b)->>'$.consignee' AS consignee,
         r.a->>'$.comment_txt' AS msg, r.a->>'$.id' AS id, o.ts_ms AS changed, o.log_offset AS info_offset
  FROM on_time r JOIN on_time o ON r.tbl = 'comment_info' AND r.a IS NOT NULL AND o.tbl = 'order_info'
    AND COALESCE(o.a, o.b)->>'$.id' = r.a->>'$.order_id' AND o.ts_ms BETWEEN r.ts_ms - 60000 AND r.ts_ms + 60000
),
reviews AS (
  SELECT * FROM pairs
  QUALIFY row_number() OVER (PARTITION BY order_id, ts_ms ORDER BY changed, CAST(id AS DECIMAL(38,0)), id, info_offset) = 1
),
terms AS (SELECT DISTINCT lexicon, trim(term) AS term FROM lexicons WHERE trim(term) <> ''),
pattern AS (
  SELECT '(' || string_agg(regexp_escape(t), '|' ORDER BY length(t) DESC, t) || ')' AS p
  FROM (SELECT DISTINCT lower(term) AS t FROM terms WHERE lexicon = 'sensitive')
),
found AS (
  SELECT *, string_split(regexp_replace(msg, ',+$', ''), ',')[-1] AS ending,
         COALESCE(regexp_extract_all(lower(msg), (SELECT p FROM pattern), 1), []) AS words
  FROM reviews
),
graded AS (
  SELECT *, CASE WHEN ending IN (SELECT term FROM terms WHERE lexicon = 'blocked') THEN 'P0'
                 WHEN len(words) > 0 THEN 'P1' ELSE '' END AS grade
  FROM found
)
SELECT order_id, ts_ms, user_id, consignee, strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d') AS ds, msg,
       CASE grade WHEN 'P0' THEN 1 ELSE 0 END AS is_violation, grade AS violation_grade,
       CASE grade WHEN 'P0' THEN ending WHEN 'P1' THEN array_to_string(words, ', ') ELSE '' END AS violation_msg
FROM graded
