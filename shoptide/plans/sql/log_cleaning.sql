SELECT t.log_offset, CASE WHEN t.good THEN 'good' ELSE 'bad' END AS status, r.mid, r.ts, r.is_new_r AS is_new,
       r.has_page
FROM typed t LEFT JOIN repaired r USING (log_offset)
