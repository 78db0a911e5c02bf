, prov AS (
  SELECT a->>'$.id' AS province_id, arg_max(a->>'$.name', (src_ts_ms, file, pos, log_offset)) AS province_name
  FROM shop WHERE tbl = 'base_province' AND op <> 'd' AND a->>'$.name' <> ''
  GROUP BY 1
),
agg AS (
  SELECT ts_ms - ts_ms % 10000 AS w, province_id, count(DISTINCT order_id) AS order_count,
         CAST(sum(COALESCE(split_total_amount, 0)) AS DECIMAL(16,2)) AS total_amount
  FROM line_facts GROUP BY ALL
)
SELECT strftime(make_timestamp(w * 1000), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp((w + 10000) * 1000), '%Y-%m-%d %H:%M:%S') AS edt,
       strftime(make_timestamp(w * 1000), '%Y-%m-%d') AS cur_date,
       agg.province_id, prov.province_name, order_count, total_amount
FROM agg LEFT JOIN prov USING (province_id)
