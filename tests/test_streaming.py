"""The Structured Streaming jobs on small made-up topics, fed file by file."""

from pyspark.sql import functions as F

from shoptide.operators import dimensions
from shoptide.plans import streams
from shoptide.session import configure
from shoptide.sinks import dimension_store
from shoptide.sources import envelope
from shoptide.streaming import cleaning, jobs, moderation, sources
from tests.helpers import change, page_line, topic

BASE = 1_772_409_600_000
DAY = 86_400_000


def stage(spark, folder, batches):
    """Write each batch of values as one new file, in order."""
    offset = 0
    for values in batches:
        topic(spark, values, offset).coalesce(1).write.mode("append").parquet(folder)
        offset += len(values)


def test_keyword_windows_emit_once_and_drop_closed(spark, tmp_path):
    configure(spark)
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    search = dict(last_page_id="search", item_type="keyword")
    stage(spark, src, [
        [page_line("a", BASE + 1000, item="red shoes", **search)],
        [page_line("b", BASE + 25000, item="red", **search)],
        # Spark moves the watermark between micro-batches: it takes effect
        # one batch after the 25 s row was seen.
        [page_line("e", BASE + 26000, item="blue", **search)],
        # Its window [0, 10 s) has closed under the 25 s watermark.
        [page_line("c", BASE + 2000, item="late", **search)],
        [page_line("d", BASE + 100000, item="closer", **search)],
    ])
    q = jobs.start_keyword_windows(sources.topic_files_stream(spark, src, 1), [], out, ckpt)
    q.awaitTermination()
    rows = spark.read.parquet(out).collect()
    got = sorted((r["stt"], r["keyword"], r["keyword_count"]) for r in rows)
    assert got == [("2026-03-02 00:00:00", "red", 1), ("2026-03-02 00:00:00", "shoes", 1),
                   ("2026-03-02 00:00:20", "blue", 1), ("2026-03-02 00:00:20", "red", 1)]
    assert {str(r["cur_date"]) for r in rows} == {"2026-03-02"}


def test_visitor_repair_stream_matches_arrival_order_rule(spark, tmp_path):
    configure(spark)
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    # Made-up lines; "not json" is deliberately broken.
    batches = [
        [page_line("A", BASE + DAY + 5, is_new="1"), page_line("B", BASE + 1, is_new="0")],
        [page_line("A", BASE + 5, is_new="1"), page_line("B", BASE + 2, is_new="1"), "not json"],
        [page_line("A", BASE + DAY + 9, is_new="1"), page_line("C", BASE + 3, is_new=None)],
    ]
    stage(spark, src, batches)
    q = jobs.start_visitor_repair(sources.topic_files_stream(spark, src, 1), out, ckpt)
    q.awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("log_offset", "mid", "is_new").collect())
    # A's first arrival is on day 2, so its day-1 line is reset; B was not new.
    assert got == [(0, "A", "1"), (1, "B", "0"), (2, "A", "0"), (3, "B", "0"), (5, "A", "1"), (6, "C", None)]


def test_dimension_routing_stream_rereads_rules(spark, tmp_path):
    configure(spark)
    src, store, facts, ckpt = (str(tmp_path / n) for n in ("src", "store", "facts", "ckpt"))
    rules_path = str(tmp_path / "rules")
    rule = change("table_process", "c", None, {"source_table": "t", "sink_table": "dim_t", "sink_family": "info",
                                                "sink_columns": "id,a", "sink_row_key": "id"},
                  db="retail_config", ts=1, pos=1)
    dropped = change("table_process", "d", {"source_table": "t"}, None, db="retail_config", ts=40, pos=2)
    topic(spark, [rule, dropped]).write.parquet(rules_path)

    def read_rules():
        return envelope.parse_changes(spark.read.parquet(rules_path))

    stage(spark, src, [
        [change("t", "c", None, {"id": 1, "a": "x"}, ts=10, pos=10), change("u", "c", None, {"id": 9}, ts=11, pos=11)],
        [change("t", "u", {"id": 1, "a": "x"}, {"id": 1, "a": ""}, ts=20, pos=20),
         change("t", "c", None, {"id": 2, "a": "y"}, ts=21, pos=21)],
        # The first came before its table's rule, the last after that was dropped.
        [change("t", "c", None, {"id": 3}, ts=0, pos=1), change("t", "d", {"id": 2, "a": "y"}, None, ts=30, pos=30),
         change("t", "c", None, {"id": 4}, ts=40, pos=40)],
    ])
    q = jobs.start_dimension_routing(sources.topic_files_stream(spark, src, 1), read_rules, store, facts, ckpt)
    q.awaitTermination()
    last = sorted(int(p.name.split("=")[1]) for p in (tmp_path / "store").iterdir() if p.name.startswith("v="))[-1]
    live = {(r["row_key"], r["col"]): r["val"] for r in dimension_store.live(spark, f"{store}/v={last}").collect()}
    assert live == {("1", "id"): "1", ("1", "a"): "x"}
    assert {(r["tbl"], r["src_ts_ms"]) for r in spark.read.parquet(facts).collect()} == {("u", 11), ("t", 0), ("t", 40)}


def test_dimension_store_replay_and_late_change(spark, tmp_path):
    configure(spark)
    rules = spark.createDataFrame([("t", "dim_t", "info", "id,a", "id")],
                                  "source_table string, sink_table string, sink_family string, sink_columns string, "
                                  "sink_row_key string")

    def routed(values, first):
        return dimensions.route_changes(envelope.parse_changes(topic(spark, values, first)), rules)

    b1 = routed([change("t", "c", None, {"id": 1, "a": "new"}, ts=20, pos=2)], 0)
    b2 = routed([change("t", "c", None, {"id": 1, "a": "old"}, ts=10, pos=1)], 10)
    v1 = dimension_store.merge_into(spark, None, b1, str(tmp_path / "v1"))
    v2 = dimension_store.merge_into(spark, v1, b2, str(tmp_path / "v2"))
    v3 = dimension_store.merge_into(spark, v2, b1, str(tmp_path / "v3"))
    live = {(r["row_key"], r["col"]): r["val"] for r in dimension_store.live(spark, v3).collect()}
    assert live == {("1", "id"): "1", ("1", "a"): "new"}


def test_stream_lateness_rule_keeps_in_order_rows(spark):
    # In offset order and never behind, every row is on time.
    df = spark.createDataFrame([(i, BASE + i * 1000) for i in range(50)], "log_offset long, ts long")
    from shoptide.operators import ordering

    scanned = ordering.running_max_before(df, "log_offset", "ts", "m")
    late = scanned.filter(streams.window_closed(F.col("ts"), 10_000, F.col("m"), 0)).count()
    assert late == 0


def test_review_join_and_dedup_stream(spark, tmp_path):
    configure(spark)
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    s = 1_772_409_600
    def order(t, st):
        return change("order_info", "u", {"id": 5}, {"id": 5, "order_status": st, "consignee": "c"},
                      ts=t * 1000, env_ts=t * 1000)
    review = change("comment_info", "c", None, {"id": 1, "order_id": 5, "appraise": "1201", "comment_txt": "ok"},
                    ts=(s + 1000) * 1000, env_ts=(s + 1000) * 1000)
    stage(spark, src, [
        [order(s + 939, "1002"), order(s + 940, "1003")],
        [review],
        [order(s + 1060, "1004"), order(s + 1061, "1005")],
        [change("cart_info", "c", None, {"id": 9, "sku_num": 1}, ts=(s + 5000) * 1000, env_ts=(s + 5000) * 1000)],
    ])
    dic = spark.createDataFrame([("1201", "good")], "dic_code string, dic_name string")
    q = jobs.start_review_dedup(sources.topic_files_stream(spark, src, 1), dic, out, ckpt)
    q.awaitTermination()
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1
    assert rows[0]["info_tm_ms"] in ((s + 940) * 1000, (s + 1060) * 1000) and rows[0]["dic_name"] == "good"


def test_first_cart_add_window_stream(spark, tmp_path):
    configure(spark)
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")

    def add(user, t, cid):
        return change("cart_info", "c", None, {"id": cid, "user_id": user, "sku_id": 1, "sku_num": 1}, ts=BASE + t)

    stage(spark, src, [[add(1, 1000, 1), add(1, 2000, 2)], [add(2, 3000, 3)], [add(1, 12000, 4)],
                       [add(3, 100_000, 5)]])
    q = jobs.start_cart_user_windows(sources.topic_files_stream(spark, src, 1), out, ckpt)
    q.awaitTermination()
    got = sorted((r["stt"], r["cart_add_uu_ct"]) for r in spark.read.parquet(out).collect())
    assert got == [("2026-03-02 00:00:00", 2)]


def test_late_first_cart_adds(spark, tmp_path):
    configure(spark)

    def add(user, t, cid):
        return change("cart_info", "c", None, {"id": cid, "user_id": user, "sku_id": 1, "sku_num": 1}, ts=BASE + t)

    def counted(name, batches):
        src, out, ckpt = (str(tmp_path / name / n) for n in ("src", "out", "ckpt"))
        stage(spark, src, batches)
        jobs.start_cart_user_windows(sources.topic_files_stream(spark, src, 1), out, ckpt).awaitTermination()
        return {r["stt"][11:]: r["cart_add_uu_ct"] for r in spark.read.parquet(out).collect()}

    # User 2 comes behind the watermark of 4 s, but the window up to 10 s is still open.
    assert counted("open", [[add(1, 9000, 1)], [add(1, 9500, 2)], [add(2, 1000, 3)], [add(1, 99_000, 4)], [add(1, 99_000, 5)]]) == {"00:00:00": 2}
    # User 2's first add is too late; the next one, in time, is not the first of the day.
    assert counted("late", [[add(1, 31_000, 1)], [add(1, 31_500, 2)], [add(2, 1000, 3)], [add(2, 32_000, 4)],
                            [add(1, 99_000, 5)], [add(1, 99_000, 6)]]) == {"00:00:30": 1}


def test_late_first_page_event_leaves_device_uncounted(spark, tmp_path):
    configure(spark)
    src, out, ckpt = (str(tmp_path / n) for n in ("src", "out", "ckpt"))
    stage(spark, src, [[page_line("a", BASE + 31_000)], [page_line("a", BASE + 31_500)], [page_line("b", BASE + 1000)],
                       [page_line("b", BASE + 32_000)], [page_line("a", BASE + 99_000)], [page_line("a", BASE + 99_000)]])
    events = jobs.page_events_stream(sources.topic_files_stream(spark, src, 1))
    jobs.start_traffic_windows(events, out, ckpt).awaitTermination()
    assert [(r["stt"][11:], r["pv_ct"], r["uv_ct"]) for r in spark.read.parquet(out).collect()] == [("00:00:30", 3, 1)]


def test_order_line_stream_joins(spark, tmp_path):
    configure(spark)
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    line = {"order_id": 1, "sku_id": 11, "sku_name": "s", "order_price": 5.0, "sku_num": 2, "create_time": BASE,
            "split_total_amount": 10.0}
    stage(spark, src, [
        [change("order_info", "c", None, {"id": 1, "user_id": 7, "province_id": 3}, ts=BASE)],
        [change("order_detail", "c", None, {**line, "id": 101}, ts=BASE + 1000),
         change("order_detail", "c", None, {**line, "id": 102}, ts=BASE + 1000)],
        [change("order_detail_activity", "c", None, {"id": 1, "order_detail_id": 101, "activity_id": 4},
                ts=BASE + 2000)],
        # Rows of every joined table far enough ahead to move each side's
        # watermark past the bounds; they join each other and are dropped below.
        [change("order_info", "c", None, {"id": 2, "user_id": 8, "province_id": 3}, ts=BASE + 200_000),
         change("order_detail", "c", None, {**line, "id": 201, "order_id": 2}, ts=BASE + 200_000),
         change("order_detail_activity", "c", None, {"id": 2, "order_detail_id": 201, "activity_id": 4},
                ts=BASE + 200_000),
         change("order_detail_coupon", "c", None, {"id": 2, "order_detail_id": 201, "coupon_id": 8},
                ts=BASE + 200_000)],
        [change("order_info", "c", None, {"id": 3, "user_id": 8, "province_id": 3}, ts=BASE + 400_000),
         change("order_detail", "c", None, {**line, "id": 301, "order_id": 3}, ts=BASE + 400_000),
         change("order_detail_activity", "c", None, {"id": 3, "order_detail_id": 301, "activity_id": 4},
                ts=BASE + 400_000),
         change("order_detail_coupon", "c", None, {"id": 3, "order_detail_id": 301, "coupon_id": 8},
                ts=BASE + 400_000)],
    ])
    q = jobs.start_order_line_facts(sources.topic_files_stream(spark, src, 1), out, ckpt)
    q.awaitTermination()
    rows = spark.read.json(out).select("key", "value").collect()
    import json

    facts = sorted((r["key"], json.loads(r["value"]).get("activity_id")) for r in rows if r["key"] in ("101", "102"))
    assert facts == [("101", "4"), ("102", None)]


def test_sku_window_stream_counts_each_line_once(spark, tmp_path):
    configure(spark)
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    line = {"order_id": 1, "sku_id": 11, "sku_name": "s", "order_price": 5.0, "sku_num": 1, "create_time": BASE}

    def far(i, t):
        return [change("order_info", "c", None, {"id": i, "user_id": 8, "province_id": 3}, ts=t),
                change("order_detail", "c", None, {**line, "id": i * 100, "order_id": i, "sku_id": 99,
                                                   "split_total_amount": 1.0}, ts=t),
                change("order_detail_activity", "c", None, {"id": i, "order_detail_id": i * 100, "activity_id": 4},
                       ts=t),
                change("order_detail_coupon", "c", None, {"id": i, "order_detail_id": i * 100, "coupon_id": 8}, ts=t)]

    stage(spark, src, [
        [change("order_info", "c", None, {"id": 1, "user_id": 7, "province_id": 3}, ts=BASE)],
        [change("order_detail", "c", None, {**line, "id": 101, "split_total_amount": 10.0}, ts=BASE + 1000),
         change("order_detail", "c", None, {**line, "id": 102, "split_total_amount": 5.0}, ts=BASE + 1000)],
        [change("order_detail_activity", "c", None, {"id": 1, "order_detail_id": 101, "activity_id": 4}, ts=BASE + 1500),
         change("order_detail_activity", "c", None, {"id": 2, "order_detail_id": 101, "activity_id": 5}, ts=BASE + 1500)],
        far(2, BASE + 200_000), far(3, BASE + 400_000), far(4, BASE + 600_000),
    ])
    skus = spark.createDataFrame([("11", "eleven")], "sku_id string, sku_name string").select(
        "sku_id", "sku_name", *[F.lit(None).cast("string").alias(c) for c in (
            "spu_id", "spu_name", "tm_id", "tm_name", "category1_id", "category1_name", "category2_id",
            "category2_name", "category3_id", "category3_name")])
    q = jobs.start_sku_windows(sources.topic_files_stream(spark, src, 1), skus, out, ckpt)
    q.awaitTermination()
    rows = [r for r in spark.read.parquet(out).collect() if r["sku_id"] == "11"]
    assert [(r["stt"], r["sku_name"], r["total_amount"]) for r in rows] == [
        ("2026-03-02 00:00:00", "eleven", __import__("decimal").Decimal("15.00"))]


def test_change_landing_stream(spark, tmp_path):
    configure(spark)
    src, changes_out, rules_out, ckpt = (str(tmp_path / n) for n in ("src", "changes", "rules", "ckpt"))
    rule = change("table_process", "c", None, {"source_table": "t", "sink_table": "dim_t"}, db="retail_config")
    cart_add = change("cart_info", "c", None, {"id": 1, "sku_num": 2}, ts=5)
    stage(spark, src, [[cart_add, change("heartbeat", "u", {"id": 1}, {"id": 1}, db="ops_audit")], [rule]])
    q = jobs.start_change_landing(sources.topic_files_stream(spark, src, 1), changes_out, rules_out, ckpt)
    q.awaitTermination()
    landed = spark.read.parquet(changes_out).collect()
    assert [(r["tbl"], r["op"]) for r in landed] == [("cart_info", "c")]
    assert spark.read.parquet(rules_out).count() == 1


def test_landing_writes_a_message_once_across_batches(spark, tmp_path):
    configure(spark)
    src, changes_out, rules_out, ckpt = (str(tmp_path / n) for n in ("src", "changes", "rules", "ckpt"))
    first, second = (change("cart_info", "c", None, {"id": i, "sku_num": 2}, ts=5) for i in (1, 2))
    rule = change("table_process", "c", None, {"source_table": "t", "sink_table": "dim_t"}, db="retail_config")
    for values in ([first, rule], [first, rule, second]):  # the second file repeats the offsets 0 and 1
        topic(spark, values).coalesce(1).write.mode("append").parquet(src)
    jobs.start_change_landing(sources.topic_files_stream(spark, src, 1), changes_out, rules_out, ckpt).awaitTermination()
    assert sorted(r["log_offset"] for r in spark.read.parquet(changes_out).collect()) == [0, 2]
    assert [r["log_offset"] for r in spark.read.parquet(rules_out).collect()] == [1]


def test_traffic_window_stream(spark, tmp_path):
    configure(spark)
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    stage(spark, src, [
        [page_line("d", BASE + 1000, None, 100), page_line("d", BASE + 2000, "home", 200)],
        [page_line("d", BASE + 3000, "home", 300), page_line("d", BASE + 10000, "home", 400)],
        [page_line("e", BASE + 100_000, "home", 1)],
    ])
    events = jobs.page_events_stream(sources.topic_files_stream(spark, src, 1))
    q = jobs.start_traffic_windows(events, out, ckpt)
    q.awaitTermination()
    got = sorted((r["stt"], r["pv_ct"], r["uv_ct"], r["sv_ct"], r["dur_sum"]) for r in spark.read.parquet(out).collect())
    assert got == [("2026-03-02 00:00:00", 3, 1, 1, 600), ("2026-03-02 00:00:10", 1, 0, 0, 400)]


def test_province_window_stream_counts_distinct_orders(spark, tmp_path):
    from decimal import Decimal

    configure(spark)
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    line = {"sku_id": 11, "sku_name": "s", "order_price": 5.0, "sku_num": 1, "create_time": BASE}

    def order(i, province, t):
        return change("order_info", "c", None, {"id": i, "user_id": 7, "province_id": province}, ts=t)

    def detail(i, order_id, total, t):
        return change("order_detail", "c", None, {**line, "id": i, "order_id": order_id, "split_total_amount": total},
                      ts=t)

    def far(i, t):
        return [order(i, 9, t), detail(i * 100, i, 1.0, t),
                change("order_detail_activity", "c", None, {"id": i, "order_detail_id": i * 100, "activity_id": 4}, ts=t),
                change("order_detail_coupon", "c", None, {"id": i, "order_detail_id": i * 100, "coupon_id": 8}, ts=t)]

    stage(spark, src, [
        [order(1, 1, BASE), order(2, 1, BASE), order(3, 2, BASE)],
        [detail(101, 1, 10.0, BASE + 1000), detail(102, 1, 20.0, BASE + 1000), detail(103, 2, 30.0, BASE + 1000),
         detail(104, 3, 5.0, BASE + 1000)],
        far(20, BASE + 200_000), far(30, BASE + 400_000), far(40, BASE + 600_000), far(50, BASE + 800_000),
    ])
    provinces = spark.createDataFrame([("1", "One")], "province_id string, province_name string")
    q = jobs.start_province_windows(sources.topic_files_stream(spark, src, 1), provinces, out, ckpt)
    q.awaitTermination()
    rows = {r["province_id"]: r for r in spark.read.parquet(out).collect() if r["stt"] == "2026-03-02 00:00:00"}
    assert (rows["1"]["order_count"], rows["1"]["total_amount"], rows["1"]["province_name"]) == (2, Decimal("60.00"), "One")
    assert (rows["2"]["order_count"], rows["2"]["total_amount"], rows["2"]["province_name"]) == (1, Decimal("5.00"), None)


def test_refund_stream_waits_for_late_order_update(spark, tmp_path):
    from shoptide.operators import orders

    configure(spark)
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    dic = spark.createDataFrame([("1501", "refund only"), ("1301", "quality")], "dic_code string, dic_name string")
    refund = {"user_id": 1, "sku_id": 1, "refund_type": "1501", "refund_num": 1, "refund_amount": 9.5,
              "refund_reason_txt": "x", "create_time": BASE}
    batches = [
        [change("order_refund_info", "c", None, {**refund, "id": 10, "order_id": 1, "refund_reason_type": "1301"},
                ts=BASE, pos=1),
         change("order_refund_info", "c", None, {**refund, "id": 11, "order_id": 2, "refund_reason_type": "1306"},
                ts=BASE, pos=2)],
        [change("cart_info", "c", None, {"id": 5, "sku_num": 1}, ts=BASE + DAY, pos=3)],
        # The order's update arrives days later; the refund is still waiting in state.
        [change("order_info", "u", {"id": 1, "order_status": "1004"}, {"id": 1, "order_status": "1005",
                                                                       "province_id": 2}, ts=BASE + 3 * DAY, pos=4),
         change("order_info", "u", {"id": 2, "order_status": "1004"}, {"id": 2, "order_status": "1005",
                                                                       "province_id": 2}, ts=BASE + 3 * DAY, pos=5)],
    ]
    stage(spark, src, batches)
    q = jobs.start_refund_facts(sources.topic_files_stream(spark, src, 1), dic, table, ckpt)
    q.awaitTermination()
    streamed = sorted(tuple(r) for r in jobs.refund_table_at(spark, table).collect())
    all_values = [v for b in batches for v in b]
    batch = sorted(tuple(r) for r in orders.order_refund_facts(
        envelope.parse_changes(topic(spark, all_values)), dic).collect())
    assert streamed == batch and len(streamed) == 1


def test_watermark_drop_counter(spark, tmp_path):
    configure(spark)
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    search = dict(last_page_id="search", item_type="keyword")
    stage(spark, src, [[page_line("a", BASE + 50_000, item="x", **search)],
                       [page_line("b", BASE + 60_000, item="y", **search)],
                       [page_line("c", BASE + 1000, item="late", **search)]])
    q = jobs.start_keyword_windows(sources.topic_files_stream(spark, src, 1), [], out, ckpt)
    q.awaitTermination()
    assert jobs.dropped_by_watermark(q) >= 1


def _run_twice(spark, tmp_path, batches, start, split):
    """Run a job over all batches at once, and again stopped after ``split``
    batches and resumed from its checkpoint; return both outputs."""
    whole_src, whole_out = str(tmp_path / "w_src"), str(tmp_path / "w_out")
    stage(spark, whole_src, batches)
    start(sources.topic_files_stream(spark, whole_src, 1), whole_out, str(tmp_path / "w_ckpt")).awaitTermination()
    part_src, part_out, part_ckpt = str(tmp_path / "p_src"), str(tmp_path / "p_out"), str(tmp_path / "p_ckpt")
    stage(spark, part_src, batches[:split])
    start(sources.topic_files_stream(spark, part_src, 1), part_out, part_ckpt).awaitTermination()
    offset = sum(len(b) for b in batches[:split])
    for values in batches[split:]:
        topic(spark, values, offset).coalesce(1).write.mode("append").parquet(part_src)
        offset += len(values)
    start(sources.topic_files_stream(spark, part_src, 1), part_out, part_ckpt).awaitTermination()
    return spark.read.parquet(whole_out), spark.read.parquet(part_out)


def test_keyword_windows_resume_without_loss_or_duplicates(spark, tmp_path):
    configure(spark)
    search = dict(last_page_id="search", item_type="keyword")
    batches = [[page_line("a", BASE + i * 7000, item=f"w{i % 3} glow", **search)] for i in range(12)]
    batches.append([page_line("z", BASE + 500_000, item="closer", **search)])

    def start(src, out, ckpt):
        return jobs.start_keyword_windows(src, [], out, ckpt)

    whole, resumed = _run_twice(spark, tmp_path, batches, start, 5)
    cols = ["stt", "keyword", "keyword_count"]
    assert sorted(whole.select(*cols).collect()) == sorted(resumed.select(*cols).collect())
    assert whole.count() > 0


def test_visitor_repair_resume_keeps_flags(spark, tmp_path):
    configure(spark)
    batches = [[page_line("A", BASE + DAY + 5, is_new="1")], [page_line("A", BASE + 5, is_new="1")],
               [page_line("B", BASE + 1, is_new="0")], [page_line("A", BASE + DAY + 9, is_new="1")],
               [page_line("B", BASE + DAY, is_new="1")]]

    def start(src, out, ckpt):
        return jobs.start_visitor_repair(src, out, ckpt)

    whole, resumed = _run_twice(spark, tmp_path, batches, start, 2)
    assert sorted(whole.collect()) == sorted(resumed.collect())
    assert resumed.count() == 5


def test_dimension_tables_written_per_sink(spark, tmp_path):
    from shoptide.operators import dimensions as D

    configure(spark)
    values = [change("t", "c", None, {"id": 1, "a": "x"}, ts=1, pos=1),
              change("t", "c", None, {"id": 2, "a": "y"}, ts=2, pos=2)]
    rules = spark.createDataFrame([("t", "dim_t", "info", "id,a", "id")],
                                  "source_table string, sink_table string, sink_family string, sink_columns string, "
                                  "sink_row_key string")
    cells = D.patch_fold(D.route_changes(envelope.parse_changes(topic(spark, values)), rules))
    dimension_store.write_tables(cells, str(tmp_path / "dims"))
    assert (tmp_path / "dims" / "sink_table=dim_t").is_dir()
    rows = sorted(tuple(r) for r in dimension_store.read_table(spark, str(tmp_path / "dims"), "dim_t", "id", ["a"]).collect())
    assert rows == [("1", "x"), ("2", "y")]


def test_keyed_table_compaction_keeps_latest(spark, tmp_path):
    from shoptide.sinks import keyed

    configure(spark)
    schema = "id string, v int, corder long"
    keyed.write_batch(spark.createDataFrame([("a", 1, 1), ("b", 1, 1)], schema), str(tmp_path / "t"), 0)
    keyed.write_batch(spark.createDataFrame([("a", 2, 5)], schema), str(tmp_path / "t"), 1)
    keyed.write_batch(spark.createDataFrame([("a", 9, 3)], schema), str(tmp_path / "t"), 2)
    before = sorted(tuple(r) for r in keyed.read_latest(spark, str(tmp_path / "t"), ["id"], "corder", ["v"]).collect())
    out = keyed.compact(spark, str(tmp_path / "t"), str(tmp_path / "t2"), ["id"], "corder", ["v"])
    after = sorted(tuple(r) for r in keyed.read_latest(spark, out, ["id"], "corder", ["v"]).collect())
    assert before == after == [("a", 2), ("b", 1)]


def test_store_fallback_merge_equals_keyed_merge(spark, tmp_path, monkeypatch):
    configure(spark)
    rules = spark.createDataFrame([("t", "dim_t", "info", "id,a,b", "id")],
                                  "source_table string, sink_table string, sink_family string, sink_columns string, "
                                  "sink_row_key string")

    def routed(values, first):
        return dimensions.route_changes(envelope.parse_changes(topic(spark, values, first)), rules)

    b1 = routed([change("t", "c", None, {"id": 1, "a": "x", "b": "y"}, ts=1, pos=1),
                 change("t", "c", None, {"id": 2, "a": "p"}, ts=2, pos=2)], 0)
    b2 = routed([change("t", "d", {"id": 1}, None, ts=3, pos=3),
                 change("t", "u", {"id": 2}, {"id": 2, "b": "q"}, ts=4, pos=4)], 10)
    b3 = routed([change("t", "c", None, {"id": 1, "a": "z"}, ts=5, pos=5)], 20)

    def run(tag):
        v = None
        for i, b in enumerate([b1, b2, b3]):
            v = dimension_store.merge_into(spark, v, b, str(tmp_path / f"{tag}{i}"))
        return sorted(tuple(r) for r in dimension_store.live(spark, v).collect())

    keyed_result = run("k")
    monkeypatch.setattr(dimension_store, "MAX_TOUCHED_ROWS", 0)
    assert run("f") == keyed_result == [
        ("dim_t", "1", "a", "z"), ("dim_t", "1", "id", "1"), ("dim_t", "2", "a", "p"), ("dim_t", "2", "b", "q"),
        ("dim_t", "2", "id", "2")]


def order_line(line_id, order_id, ts, amount, offset):
    return change("order_detail", "c", None, {
        "id": line_id, "order_id": order_id, "sku_id": 5, "sku_name": "s", "order_price": amount, "sku_num": 1,
        "create_time": ts, "split_total_amount": amount}, ts=ts, pos=offset)


def new_order(order_id, ts):
    return change("order_info", "c", None, {"id": order_id, "user_id": 3, "province_id": 7}, ts=ts, pos=1)


def line_partner(kind, line_id, ts):
    return change(f"order_detail_{kind}", "c", None, {"id": 1, "order_detail_id": line_id, f"{kind}_id": 8}, ts=ts, pos=3)


def later_order(order_id, ts):
    """An order with a line and partners: the joins wait until each of the four tables has moved on."""
    return [new_order(order_id, ts), order_line(order_id, order_id, ts, 1.0, 9), line_partner("activity", order_id, ts),
            line_partner("coupon", order_id, ts)]


# Made-up orders: line 1 is sent three times, the last one long after its window; line 2 has no partner.
REVISED_LINES = [
    [new_order(1, BASE), order_line(1, 1, BASE + 1000, 10.0, 2), line_partner("activity", 1, BASE + 1000),
     line_partner("coupon", 1, BASE + 1000), order_line(2, 1, BASE + 1000, 5.0, 3)],
    [order_line(1, 1, BASE + 2000, 12.0, 4)],
    later_order(8, BASE + 40_000),
    later_order(9, BASE + 80_000),
    [order_line(1, 1, BASE + 2000, 99.0, 5)],
    later_order(10, BASE + 120_000),
]


def test_line_revisions_take_back_the_version_before_and_resume(spark, tmp_path):
    configure(spark)
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    stage(spark, src, REVISED_LINES[:1])
    jobs.start_order_line_revisions(sources.topic_files_stream(spark, src, 1), out, ckpt).awaitTermination()
    offset = len(REVISED_LINES[0])
    for values in REVISED_LINES[1:]:
        topic(spark, values, offset).coalesce(1).write.mode("append").parquet(src)
        offset += len(values)
    jobs.start_order_line_revisions(sources.topic_files_stream(spark, src, 1), out, ckpt).awaitTermination()
    got = sorted((r["id"], r["seq"], float(r["split_total_amount"])) for r in spark.read.parquet(out).collect())
    assert got == [("1", 1, 10.0), ("1", 2, -10.0), ("1", 3, 12.0), ("10", 1, 1.0), ("2", 1, 5.0), ("8", 1, 1.0), ("9", 1, 1.0)]


def test_log_cleaning_writes_each_line_once_after_a_redone_batch(spark, tmp_path):
    configure(spark)
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    # Made-up lines; "not json" is deliberately broken.
    batches = [
        [page_line("A", BASE + DAY + 5, is_new="1"), page_line("B", BASE + 1, is_new="0"), None],
        [page_line("A", BASE + 5, is_new="1"), page_line("B", BASE + 2, is_new="1"), "not json"],
        [page_line("A", BASE + DAY + 9, is_new="1"), page_line("C", BASE + 3, is_new=None)],
    ]
    stage(spark, src, batches[:2])
    cleaning.start_log_cleaning(sources.topic_files_stream(spark, src, 1), out, ckpt).awaitTermination()
    # As if the job had died after it wrote its last batch and before it noted that.
    (tmp_path / "ckpt" / "commits" / "1").unlink()
    (tmp_path / "ckpt" / "commits" / ".1.crc").unlink(missing_ok=True)
    topic(spark, batches[2], 6).coalesce(1).write.mode("append").parquet(src)
    cleaning.start_log_cleaning(sources.topic_files_stream(spark, src, 1), out, ckpt).awaitTermination()
    rows = cleaning.outputs(spark, out).collect()
    clean = [(0, "A", "1"), (1, "B", "0"), (3, "A", "0"), (4, "B", "0"), (6, "A", "1"), (7, "C", None)]
    for name in (cleaning.CLEAN, cleaning.PAGES):
        assert sorted((r.log_offset, r.mid, r.is_new) for r in rows if r.output == name) == clean
    assert sorted((r.log_offset, r.value) for r in rows if r.output == cleaning.BAD) == [(2, None), (5, "not json")]


def test_log_cleaning_deals_a_large_file_to_several_tasks(spark, tmp_path, monkeypatch):
    configure(spark)
    monkeypatch.setattr(cleaning, "TASK_LINES", 10, raising=False)
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    stage(spark, src, [[page_line(f"D{i % 7}", BASE + i, is_new="0") for i in range(60)]])
    cleaning.start_log_cleaning(sources.topic_files_stream(spark, src), out, ckpt).awaitTermination()
    sizes = [spark.read.parquet(str(p)).count() for p in (tmp_path / "out" / cleaning.CLEAN).rglob("*.parquet")]
    assert sum(sizes) == 60
    assert max(sizes) <= 30


def redo_last_batch(ckpt):
    """As if the job had died after it wrote its last batch and before it noted that."""
    last = max((p for p in (ckpt / "commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    last.unlink()
    (ckpt / "commits" / f".{last.name}.crc").unlink(missing_ok=True)


def test_refund_success_waits_for_its_parts_and_resumes(spark, tmp_path):
    configure(spark)
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    dic = spark.createDataFrame([("1101", "card")], "dic_code string, dic_name string")

    def paid(payment, order, amount, ts):
        return change("refund_payment", "u", {"id": payment, "refund_status": "1601"}, {
            "id": payment, "order_id": order, "sku_id": 7, "payment_type": "1101", "refund_status": "1602",
            "callback_time": BASE, "total_amount": amount}, ts=ts)

    def completed(order, province, ts):
        return change("order_info", "u", {"id": order, "order_status": "1005"},
                      {"id": order, "user_id": 3, "order_status": "1006", "province_id": province}, ts=ts)

    def request(order, num, ts):
        return change("order_refund_info", "c", None, {"id": 50 + order, "order_id": order, "sku_id": 7, "refund_num": num}, ts=ts)

    first = [[paid(1, 1, 9.5, BASE), request(2, 4, BASE)], [request(1, 2, BASE + DAY), paid(2, 2, 5, BASE + DAY)],
             [completed(1, 10, BASE + 3 * DAY)]]
    # Order 1 is completed again, and payment 3 never gets a request.
    later = [completed(2, 11, BASE + 9 * DAY), completed(1, 12, BASE + 9 * DAY), paid(3, 3, 1, BASE + 9 * DAY)]
    stage(spark, src, first)
    jobs.start_refund_successes(sources.topic_files_stream(spark, src, 1), dic, table, ckpt).awaitTermination()

    def held():
        return sorted((r.id, r.order_id, r.province_id, r.refund_num, str(r.refund_amount), r.payment_type_name)
                      for r in jobs.refund_success_table_at(spark, table).collect())

    assert held() == [("1", "1", "10", 2, "9.50", "card")]
    redo_last_batch(tmp_path / "ckpt")
    topic(spark, later, 5).coalesce(1).write.mode("append").parquet(src)
    jobs.start_refund_successes(sources.topic_files_stream(spark, src, 1), dic, table, ckpt).awaitTermination()
    assert held() == [("1", "1", "12", 2, "9.50", "card"), ("2", "2", "11", 4, "5.00", "card")]


def test_reviews_are_published_then_graded_once(spark, tmp_path):
    configure(spark)
    src, pairs, graded = str(tmp_path / "src"), str(tmp_path / "pairs"), str(tmp_path / "graded")

    def order(ms, consignee):
        return change("order_info", "u", {"id": 5}, {"id": 5, "consignee": consignee}, ts=BASE + ms, env_ts=BASE + ms)

    def review(ms, text):
        return change("comment_info", "c", None, {"id": 1, "order_id": 5, "user_id": 3, "comment_txt": text},
                      ts=BASE + ms, env_ts=BASE + ms)

    dic = spark.createDataFrame([], "dic_code string, dic_name string")
    blocked = spark.createDataFrame([("scam",)], "term string")

    def run():
        jobs_of = moderation.start_order_reviews(sources.topic_files_stream(spark, src, 1), dic, pairs, str(tmp_path / "c1"))
        jobs_of.awaitTermination()
        moderation.start_review_moderation(
            moderation.order_review_stream(spark, pairs), blocked, ["fake"], graded, str(tmp_path / "c2")).awaitTermination()

    # Made-up reviews.  The first one meets two changes of its order, the later of which comes first.
    stage(spark, src, [[order(1_000, "late"), review(500, "bad,scam")], [order(0, "early")]])
    run()
    assert spark.read.parquet(pairs).count() == 2
    redo_last_batch(tmp_path / "c1")
    redo_last_batch(tmp_path / "c2")
    far = 3_600_000
    later = [[order(far, "x"), review(far + 1, "a Fake one")], [order(2 * far, "y"), review(2 * far, None)], [review(2 * far + 1, "open")]]
    for i, values in enumerate(later):
        topic(spark, values, 3 + 2 * i).coalesce(1).write.mode("append").parquet(src)
        run()
    got = sorted((r.ts_ms - BASE, r.consignee, r.violation_grade, r.violation_msg) for r in spark.read.parquet(graded).collect())
    assert got == [(500, "early", "P0", "scam"), (far + 1, "x", "P1", "fake")]
    assert spark.read.parquet(pairs).count() == 5
