, g AS (SELECT date_id, province_id, sum(COALESCE(split_total_amount, 0)) AS v FROM line_facts GROUP BY ALL),
r AS (SELECT date_id, province_id, sum(COALESCE(refund_amount, 0)) AS v FROM refund_facts GROUP BY ALL),
p AS (SELECT date_id, province_id, sum(COALESCE(refund_amount, 0)) AS v FROM success_facts GROUP BY ALL),
k AS (SELECT date_id, province_id FROM g UNION SELECT date_id, province_id FROM r UNION SELECT date_id, province_id FROM p)
SELECT k.date_id, k.province_id, CAST(COALESCE(g.v, 0) AS DECIMAL(16,2)) AS gross_amount,
       CAST(COALESCE(r.v, 0) AS DECIMAL(16,2)) AS requested_amount, CAST(COALESCE(p.v, 0) AS DECIMAL(16,2)) AS paid_amount,
       CAST(COALESCE(g.v, 0) - COALESCE(p.v, 0) AS DECIMAL(16,2)) AS net_amount
FROM k LEFT JOIN g ON g.date_id IS NOT DISTINCT FROM k.date_id AND g.province_id IS NOT DISTINCT FROM k.province_id
LEFT JOIN r ON r.date_id IS NOT DISTINCT FROM k.date_id AND r.province_id IS NOT DISTINCT FROM k.province_id
LEFT JOIN p ON p.date_id IS NOT DISTINCT FROM k.date_id AND p.province_id IS NOT DISTINCT FROM k.province_id
