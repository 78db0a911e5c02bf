SELECT strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS dt, ar, count(*) AS page_views,
       count(DISTINCT mid) AS devices, count(DISTINCT mid) FILTER (WHERE is_new = '1') AS new_devices,
       count(DISTINCT mid) - count(DISTINCT mid) FILTER (WHERE is_new = '1') AS returning_devices
FROM pages GROUP BY ALL
