SELECT id, order_id, user_id, sku_id, sku_name, province_id, activity_id, activity_rule_id, coupon_id, date_id,
       create_time, sku_num, split_original_amount, split_activity_amount, split_coupon_amount, split_total_amount, ts_ms
FROM s_facts
