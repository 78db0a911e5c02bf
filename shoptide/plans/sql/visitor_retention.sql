, active AS (SELECT DISTINCT mid, ts // 86400000 AS day FROM pages),
cohorts AS (SELECT DISTINCT mid, ts // 86400000 AS cohort FROM pages WHERE is_new = '1'),
sizes AS (SELECT cohort, count(*) AS n FROM cohorts GROUP BY cohort)
SELECT strftime(make_timestamp(cohort * 86400000000), '%Y-%m-%d') AS cohort_dt, CAST(day - cohort AS INT) AS day_offset,
       n AS cohort_devices, count(*) AS active_devices, count(*) / n AS retention
FROM cohorts JOIN active USING (mid) JOIN sizes USING (cohort) GROUP BY cohort, day, n
