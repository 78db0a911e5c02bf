, latest AS (
  SELECT op, a->>'$.sku_id' AS sku_id, a->>'$.appraise' AS appraise FROM binlog_shop WHERE tbl = 'comment_info'
  QUALIFY row_number() OVER (PARTITION BY COALESCE(a, b)->>'$.id' ORDER BY src_ts_ms DESC, file DESC, pos DESC, log_offset DESC) = 1
)
SELECT l.sku_id, l.appraise, d.dic_name, count(*) AS reviews
FROM latest l LEFT JOIN dictionary d ON d.dic_code = l.appraise WHERE l.op <> 'd' GROUP BY ALL
