, latest AS (
  SELECT * FROM routed
  QUALIFY row_number() OVER (PARTITION BY sink_table, row_key ORDER BY src_ts_ms DESC, file DESC, pos DESC, log_offset DESC) = 1
),
listed AS (
  SELECT DISTINCT sink_table, row_key, a, trim(c) AS col
  FROM latest, unnest(string_split(sink_columns, ',')) AS t(c) WHERE op <> 'd' AND trim(c) <> ''
)
SELECT sink_table, row_key, col,
       CASE WHEN json_type(json_extract(a, '/' || col)) = 'DOUBLE'
            THEN regexp_replace(regexp_replace(CAST(CAST(json_extract_string(a, '/' || col) AS DECIMAL(38,10)) AS VARCHAR), '0+$', ''), '\.$', '')
            ELSE NULLIF(json_extract_string(a, '/' || col), '') END AS val
FROM listed
