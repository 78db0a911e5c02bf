"""Job name -> job function, for tests."""

from shoptide.plans import audits, conversions, dimensions, promotions, reviews, sales, search, streams, traffic, visits

JOBS = {
    "change_landing": dimensions.change_landing,
    "routing_rules_current": dimensions.routing_rules_current,
    "route_changes": dimensions.route_changes,
    "dimension_routing": dimensions.dimension_routing,
    "dimension_replace_mode": dimensions.dimension_replace_mode,
    "dimension_routing_stream": dimensions.dimension_routing_stream,
    "dictionary_current": dimensions.dictionary_current,
    "sku_dimension_flat": dimensions.sku_dimension_flat,
    "lexicon_terms": dimensions.lexicon_terms,
    "log_cleaning": traffic.log_cleaning,
    "page_log_scan": traffic.page_log_scan,
    "log_redelivery_dedup": traffic.log_redelivery_dedup,
    "daily_visitor_flag": traffic.daily_visitor_flag,
    "device_daily_activity": traffic.device_daily_activity,
    "new_visitor_daily": traffic.new_visitor_daily,
    "daily_visitors_approx": traffic.daily_visitors_approx,
    "traffic_summary": traffic.traffic_summary,
    "traffic_hourly_by_channel": traffic.traffic_hourly_by_channel,
    "late_row_audit": traffic.late_row_audit,
    "search_tokens": search.search_tokens,
    "search_keyword_summary": search.search_keyword_summary,
    "top_keywords_daily": search.top_keywords_daily,
    "blocked_search_keywords": search.blocked_search_keywords,
    "review_changes": reviews.review_changes,
    "review_order_join": reviews.review_order_join,
    "review_dedup": reviews.review_dedup,
    "review_dedup_bloom": reviews.review_dedup_bloom,
    "review_moderation": reviews.review_moderation,
    "review_violation_by_sku": reviews.review_violation_by_sku,
    "review_rating_by_sku": reviews.review_rating_by_sku,
    "province_order_summary": sales.province_order_summary,
    "sku_order_summary": sales.sku_order_summary,
    "category_daily_sales": sales.category_daily_sales,
    "trademark_daily_sales": sales.trademark_daily_sales,
    "province_daily_net_sales": sales.province_daily_net_sales,
    "sku_refund_rate": sales.sku_refund_rate,
    "user_order_totals": sales.user_order_totals,
    "activity_coupon_effect": sales.activity_coupon_effect,
    "keyword_window_stream": streams.keyword_window_stream,
    "traffic_window_stream": streams.traffic_window_stream,
    "cart_user_window_stream": streams.cart_user_window_stream,
    "order_detail_stream": streams.order_detail_stream,
    "province_order_window_stream": streams.province_order_window_stream,
    "sku_order_window_stream": streams.sku_order_window_stream,
    "review_join_stream": streams.review_join_stream,
    "refund_facts_stream": streams.refund_facts_stream,
    "visitor_repair_stream": streams.visitor_repair_stream,
    "order_line_revisions_stream": streams.order_line_revisions_stream,
    "log_cleaning_stream": streams.log_cleaning_stream,
    "refund_success_stream": streams.refund_success_stream,
    "review_moderation_stream": streams.review_moderation_stream,
    "order_reconciliation": audits.order_reconciliation,
    "order_price_check": audits.order_price_check,
    "dimension_history": dimensions.dimension_history,
    "order_attribution": visits.order_attribution,
    "session_page_paths": visits.session_page_paths,
    "sku_display_clicks": visits.sku_display_clicks,
    "sku_bought_together": promotions.sku_bought_together,
    "refund_latency_daily": promotions.refund_latency_daily,
    "visitor_retention": visits.visitor_retention,
    "local_time_to_epoch": conversions.local_time_to_epoch,
    "coupon_effect": promotions.coupon_effect,
    "refund_latency": promotions.refund_latency,
    "sku_conversion_daily": promotions.sku_conversion_daily,
}
