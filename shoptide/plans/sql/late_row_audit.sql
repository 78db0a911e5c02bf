, logs AS (SELECT 'app_log' AS topic, log_offset, received_at, ts AS et FROM good),
msgs AS (
  SELECT 'binlog_rows' AS topic, log_offset, any_value(received_at) AS received_at,
         CAST(any_value(value)::JSON->>'$.source.ts_ms' AS BIGINT) AS et
  FROM binlog_rows GROUP BY log_offset
),
rows_ AS (SELECT * FROM logs UNION ALL SELECT * FROM msgs),
lagged AS (
  SELECT topic, received_at,
         greatest(COALESCE(max(et) OVER (PARTITION BY topic ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - et, 0), 0) AS lag
  FROM rows_
)
SELECT topic, strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:00') AS hour, count(*) AS rows,
       count(*) FILTER (WHERE lag > 5000) AS late_rows, max(lag) AS max_lag_ms
FROM lagged GROUP BY ALL
