, times AS (SELECT DISTINCT sink_table, row_key, src_ts_ms AS t FROM routed),
cells_then AS (
  SELECT t.sink_table, t.row_key, t.t, c.col, arg_max(c.val, c.o) AS val
  FROM times t JOIN cell_changes c ON c.sink_table = t.sink_table AND c.row_key = t.row_key AND c.o[1] <= t.t
  LEFT JOIN (SELECT x.sink_table, x.row_key, x.t, max((r.src_ts_ms, r.file, r.pos, r.log_offset)) AS d
             FROM times x JOIN routed r ON r.op = 'd' AND r.sink_table = x.sink_table AND r.row_key = x.row_key AND r.src_ts_ms <= x.t
             GROUP BY ALL) d ON d.sink_table = t.sink_table AND d.row_key = t.row_key AND d.t = t.t
  WHERE c.val IS NOT NULL AND c.val <> '' AND (d.d IS NULL OR c.o > d.d)
  GROUP BY ALL
),
states AS (
  SELECT t.sink_table, t.row_key, t.t, list((col, val) ORDER BY col) FILTER (col IS NOT NULL) AS state
  FROM times t LEFT JOIN cells_then c ON c.sink_table = t.sink_table AND c.row_key = t.row_key AND c.t = t.t
  GROUP BY ALL
),
changed AS (
  SELECT *, lag(state) OVER (PARTITION BY sink_table, row_key ORDER BY t) AS before FROM states
),
versions AS (
  SELECT sink_table, row_key, t AS valid_from, lead(t) OVER (PARTITION BY sink_table, row_key ORDER BY t) AS valid_to
  FROM changed WHERE state IS DISTINCT FROM before
)
SELECT v.sink_table, v.row_key, v.valid_from, c.col, c.val, v.valid_to
FROM versions v JOIN cells_then c ON c.sink_table = v.sink_table AND c.row_key = v.row_key AND c.t = v.valid_from
