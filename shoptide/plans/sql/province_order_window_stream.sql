, one AS (SELECT DISTINCT ON (id) * FROM s_facts),
counted AS (SELECT * FROM one WHERE NOT COALESCE(ts_ms - ts_ms % 10000 + 10000 <= mx - 10000, false)),
prov AS (
  SELECT row_key AS province_id, max(val) FILTER (WHERE col = 'name') AS province_name
  FROM live_cells WHERE sink_table = 'dim_base_province' GROUP BY 1
),
agg AS (
  SELECT ts_ms - ts_ms % 10000 AS w, province_id, count(DISTINCT order_id) AS order_count,
         CAST(sum(COALESCE(split_total_amount, 0)) AS DECIMAL(16,2)) AS total_amount
  FROM counted GROUP BY ALL
)
SELECT strftime(make_timestamp(w * 1000), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp((w + 10000) * 1000), '%Y-%m-%d %H:%M:%S') AS edt,
       strftime(make_timestamp(w * 1000), '%Y-%m-%d') AS cur_date,
       agg.province_id, prov.province_name, order_count, total_amount
FROM agg LEFT JOIN prov USING (province_id)
