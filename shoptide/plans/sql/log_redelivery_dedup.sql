SELECT min(log_offset) AS first_offset, arg_min(received_at, log_offset) AS received_at, count(*) AS copies, value
FROM app_log WHERE value IS NOT NULL GROUP BY value
