SELECT log_offset, mid, uid, ar, ch, vc, j->>'$.common.sid' AS sid, is_new, page_id, last_page_id, during_time, item,
       item_type, ts, make_timestamp(ts * 1000) AS et
FROM pages JOIN (SELECT log_offset, j FROM good) USING (log_offset)
