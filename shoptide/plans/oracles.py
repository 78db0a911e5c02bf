"""Reference SQL for the jobs, written independently against DuckDB.

Each ``sql/<job>.sql`` states what a job returns over the landed tables,
registered as views under their table names.  Jobs over the change topics
share the change-parsing prefix ``shop_changes.sql``; jobs over the app log
share ``app_log_lines.sql``.  The test suite runs both engines and compares.
"""

from __future__ import annotations

from importlib import resources

PREFIXES = {
    "app_log_lines": [
        "log_cleaning", "daily_visitor_flag", "device_daily_activity", "traffic_summary", "new_visitor_daily",
        "traffic_window_stream", "visitor_repair_stream", "late_row_audit", "page_log_scan", "log_redelivery_dedup",
        "traffic_hourly_by_channel", "session_page_paths", "sku_display_clicks", "visitor_retention",
    ],
}
# Jobs over the order-line stream: the change prefix, then the stream's lines.
STREAM_LINES = ["order_detail_stream", "province_order_window_stream", "sku_order_window_stream", "order_line_revisions_stream"]
# Jobs over refund facts: the change prefix, then the two refund fact tables.
REFUND_REPORTS = ["province_daily_net_sales", "sku_refund_rate", "refund_latency", "refund_latency_daily"]
# Jobs over both the change topic and the app log.
BOTH_PREFIXES = ["sku_conversion_daily", "order_attribution"]


def _read(name: str) -> str:
    return resources.files("shoptide.plans").joinpath("sql", f"{name}.sql").read_text()


def log_cleaning_records() -> str:
    """The records of the log-cleaning outputs without their texts, whose spacing is open."""
    return _read("app_log_lines") + "\n" + _read("log_cleaning_stream")


def oracle_sql() -> dict[str, str]:
    """Job name -> complete DuckDB query."""
    out = {}
    for prefix, names in PREFIXES.items():
        head = _read(prefix)
        for name in names:
            out[name] = head + "\n" + _read(name)
    for name in STREAM_LINES:
        out[name] = _read("shop_changes") + "\n" + _read("stream_lines") + "\n" + _read(name)
    for name in REFUND_REPORTS:
        out[name] = _read("shop_changes") + "\n" + _read("refunds_common") + "\n" + _read(name)
    log_ctes = ", " + _read("app_log_lines").strip()[len("WITH"):]
    for name in BOTH_PREFIXES:
        out[name] = _read("shop_changes").rstrip() + "\n" + log_ctes + "\n" + _read(name)
    return out
