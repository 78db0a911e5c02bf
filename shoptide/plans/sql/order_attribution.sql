, created AS (
  SELECT a->>'$.id' AS order_id, a->>'$.user_id' AS user_id, CAST(a->>'$.create_time' AS BIGINT) AS create_time,
         CAST(CAST(a->>'$.total_amount' AS DOUBLE) AS DECIMAL(16,2)) AS total_amount
  FROM binlog_shop WHERE tbl = 'order_info' AND op = 'c' AND a->>'$.id' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY a->>'$.id' ORDER BY (src_ts_ms, file, pos, log_offset) DESC) = 1
),
visits AS (
  SELECT o.order_id, arg_max({'mid': p.mid, 'sid': g.j->>'$.common.sid', 'ch': p.ch, 'ts': p.ts}, (p.ts, p.log_offset)) AS v
  FROM created o JOIN pages p ON p.uid = o.user_id AND p.uid <> '' AND p.ts <= o.create_time JOIN good g USING (log_offset)
  GROUP BY o.order_id
)
SELECT order_id, user_id, create_time, total_amount, v.mid AS mid, v.sid AS sid, v.ch AS ch, v.ts AS visit_ts
FROM created LEFT JOIN visits USING (order_id)
