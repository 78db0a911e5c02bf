"""Worked cases for the operators, on small made-up inputs."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from shoptide.functions import text as T
from shoptide.functions import values as V
from shoptide.functions.time import local_text_to_epoch_ms
from shoptide.operators import dimensions, ordering, orders, reviews
from shoptide.plans import sales, streams
from shoptide.sources import app_log, envelope, lexicons
from shoptide.session import configure
from tests.helpers import change, page_line, topic

DAY = 86_400_000
BASE = 1_772_409_600_000  # 2026-03-02 00:00 UTC, a window and day boundary


def changes_of(spark, values):
    configure(spark)
    return envelope.parse_changes(topic(spark, values))


def test_log_quarantine_splits_good_and_bad(spark):
    # Made-up log lines; all but the first are deliberately broken.
    values = [page_line("m1", BASE), '{"ts":1', "[1]", "", None, '{"common":{"mid":5},"ts":1}',
              '{"common":{"mid":"m"},"ts":"1"}', '{"common":{"mid":""},"ts":1}', '{"common":{"mid":"m"},"ts":1.5}']
    lines = app_log.parse_log_lines(topic(spark, values)).collect()
    good = [r for r in lines if r["good"]]
    assert len(good) == 1 and good[0]["mid"] == "m1" and good[0]["has_page"]
    assert len(lines) == len(values)


def test_status_updates_with_and_without_change(spark):
    o = {"id": 5}
    values = [
        change("order_info", "u", {**o, "order_status": "1002"}, {**o, "order_status": "1005"}, ts=1),
        change("order_info", "u", {**o, "order_status": "1005"}, {**o, "order_status": "1005"}, ts=2),
        change("order_info", "u", {**o, "order_status": None}, {**o, "order_status": "1005"}, ts=3),
    ]
    from shoptide.operators import cdc

    ch = changes_of(spark, values)
    assert cdc.status_updates(ch).count() == 2
    assert cdc.status_updates(ch, changed_only=True).count() == 1


def test_retractions_sum_to_latest_version(spark):
    df = spark.createDataFrame([("L1", 1, Decimal("10.00")), ("L1", 2, Decimal("10.00")), ("L1", 3, Decimal("12.00"))],
                               "id string, v int, split_total_amount decimal(16,2)")
    emitted = orders.retract_versions(df, "id", ["v"], ["split_total_amount"]).orderBy("v", F.col("sign").desc())
    rows = emitted.collect()
    signed = [int(r["split_total_amount"]) for r in rows]
    assert sorted(signed) == sorted([10, -10, 10, -10, 12])
    assert sum(signed) == 12


def test_province_window_totals(spark):
    lines = spark.createDataFrame(
        [("1", "o1", Decimal("10")), ("1", "o1", Decimal("20")), ("1", "o2", Decimal("30")), ("2", "o3", Decimal("5")),
         ("9", "o4", None)],
        "province_id string, order_id string, split_total_amount decimal(16,2)",
    ).withColumn("ts_ms", F.lit(BASE + 500))
    names = spark.createDataFrame([("1", "One"), ("2", "Two")], "province_id string, province_name string")
    out = {r["province_id"]: r for r in sales.province_window_totals(lines, names).collect()}
    assert (out["1"]["total_amount"], out["1"]["order_count"]) == (Decimal("60.00"), 2)
    assert (out["2"]["total_amount"], out["2"]["order_count"]) == (Decimal("5.00"), 1)
    assert out["9"]["province_name"] is None and out["9"]["total_amount"] == Decimal("0.00")


def test_order_detail_fan_out_and_line_sums(spark):
    line = {"order_id": 1, "sku_id": 11, "sku_name": "s", "order_price": 5.0, "sku_num": 2, "create_time": BASE,
            "split_activity_amount": None, "split_coupon_amount": None}
    values = [
        change("order_info", "c", None, {"id": 1, "user_id": 7, "province_id": 3}, ts=BASE),
        change("order_detail", "c", None, {**line, "id": 101, "split_total_amount": 10.0}, ts=BASE),
        change("order_detail", "c", None, {**line, "id": 102, "split_total_amount": 5.0}, ts=BASE),
        change("order_detail", "c", None, {**line, "id": 103, "order_id": 99, "split_total_amount": 7.0}, ts=BASE),
        change("order_detail_activity", "c", None, {"id": 1, "order_detail_id": 101, "activity_id": 1}, ts=BASE),
        change("order_detail_activity", "c", None, {"id": 2, "order_detail_id": 101, "activity_id": 2}, ts=BASE),
    ]
    ch = changes_of(spark, values)
    assert orders.order_detail_facts(ch).count() == 3
    lines = orders.line_facts(ch)
    assert lines.count() == 2
    totals = sales.sku_window_totals(lines, spark.createDataFrame([], "sku_id string, sku_name string, spu_id string, "
                                     "spu_name string, tm_id string, tm_name string, category1_id string, "
                                     "category1_name string, category2_id string, category2_name string, "
                                     "category3_id string, category3_name string")).collect()
    assert totals[0]["total_amount"] == Decimal("15.00")
    assert totals[0]["original_amount"] == Decimal("20.00")


def test_refund_facts_drop_unknown_codes(spark):
    dic = spark.createDataFrame([("1501", "refund only"), ("1301", "quality")], "dic_code string, dic_name string")
    refund = {"user_id": 1, "sku_id": 1, "refund_type": "1501", "refund_num": 1, "refund_amount": 9.5,
              "refund_reason_txt": "x", "create_time": BASE}
    values = [
        change("order_info", "u", {"id": 1, "order_status": "1004"}, {"id": 1, "order_status": "1005", "province_id": 2}, ts=1),
        change("order_info", "u", {"id": 2, "order_status": "1004"}, {"id": 2, "order_status": "1005", "province_id": 2}, ts=2),
        change("order_refund_info", "c", None, {**refund, "id": 10, "order_id": 1, "refund_reason_type": "1301"}, ts=3),
        change("order_refund_info", "c", None, {**refund, "id": 11, "order_id": 2, "refund_reason_type": "1306"}, ts=4),
    ]
    facts = orders.order_refund_facts(changes_of(spark, values), dic).collect()
    assert [(r["id"], r["refund_amount"], r["province_id"]) for r in facts] == [("10", Decimal("9.50"), "2")]


def test_review_join_bounds_and_dedup(spark):
    s = 1000
    values = [change("comment_info", "c", None, {"id": 1, "order_id": 5, "appraise": "1201", "comment_txt": "ok"},
                     ts=s * 1000, env_ts=s * 1000)]
    for t in (939, 940, 1060, 1061):
        values.append(change("order_info", "u", {"id": 5}, {"id": 5, "consignee": "c"}, ts=t * 1000, env_ts=t * 1000))
    ch = changes_of(spark, values)
    dic = spark.createDataFrame([("1201", "good")], "dic_code string, dic_name string")
    joined = reviews.join_reviews_to_orders(reviews.review_changes(ch), reviews.order_row_images(ch), dic)
    assert sorted(r["info_tm_ms"] for r in joined.collect()) == [940_000, 1_060_000]
    deduped = reviews.dedup_reviews(joined).collect()
    assert len(deduped) == 1 and deduped[0]["info_tm_ms"] == 940_000 and deduped[0]["dic_name"] == "good"


def _routed(spark, values, sink_columns="a,b"):
    ch = changes_of(spark, values)
    rules = spark.createDataFrame([("t", "dim_t", "info", sink_columns, "id")],
                                  "source_table string, sink_table string, sink_family string, sink_columns string, "
                                  "sink_row_key string")
    return dimensions.route_changes(ch, rules)


def cells(df):
    return {(r["row_key"], r["col"]): r["val"] for r in df.collect()}


def test_dimension_patch_and_replace(spark):
    values = [change("t", "c", None, {"id": 1, "a": "x", "b": "y"}, ts=1, pos=1),
              change("t", "u", {"id": 1}, {"id": 1, "a": "z", "b": None}, ts=2, pos=2)]
    routed = _routed(spark, values)
    assert cells(dimensions.patch_fold(routed)) == {("1", "id"): "1", ("1", "a"): "z", ("1", "b"): "y"}
    assert cells(dimensions.replace_fold(routed)) == {("1", "a"): "z", ("1", "b"): None}


def test_dimension_delete_then_insert(spark):
    values = [change("t", "c", None, {"id": 1, "a": "x", "b": "y"}, ts=1, pos=1),
              change("t", "u", {"id": 1}, {"id": 1, "a": "z", "b": None}, ts=2, pos=2),
              change("t", "d", {"id": 1, "a": "z", "b": "y"}, None, ts=3, pos=3)]
    assert cells(dimensions.patch_fold(_routed(spark, values))) == {}
    values.append(change("t", "c", None, {"id": 1, "a": "q"}, ts=4, pos=4))
    routed = _routed(spark, values)
    assert cells(dimensions.patch_fold(routed)) == {("1", "id"): "1", ("1", "a"): "q"}
    assert cells(dimensions.replace_fold(routed)) == {("1", "a"): "q", ("1", "b"): None}


def test_plain_number_text(spark):
    values = [change("t", "c", None, {"id": 1, "a": 129.0, "b": 1.23456789E7, "c": "0705", "d": 56.59, "e": 100})]
    ch = changes_of(spark, values)
    row = ch.select(*[V.plain_text(F.col("after")[k]).alias(k) for k in "abcde"]).first()
    assert (row["a"], row["b"], row["c"], row["d"], row["e"]) == ("129", "12345678.9", "0705", "56.59", "100")
    money = ch.select(V.money("after", "b").alias("m")).first()["m"]
    assert money == Decimal("12345678.90")


def test_number_text_keeps_every_digit_without_exponent(spark):
    numbers = {"a": 1.234567890123, "b": 1e-12, "c": 1e30, "d": -0.5, "e": 0.0, "f": 1200.0}
    row = changes_of(spark, [change("t", "c", None, {"id": 1, **numbers})]).select(
        *[V.plain_text(F.col("after")[k]).alias(k) for k in numbers]).first()
    assert tuple(row) == ("1.234567890123", "0.000000000001", "1" + "0" * 30, "-0.5", "0", "1200")


def test_text_after_the_json_object_makes_a_line_bad(spark):
    # Made-up log lines; all but the first are deliberately broken.
    line = page_line("m1", BASE)
    lines = app_log.parse_log_lines(topic(spark, [line, line + " trailing", line + "," + line, f"[{line}]", line + "]"]))
    assert [r["good"] for r in lines.orderBy("log_offset").collect()] == [True, False, False, False, False]


def test_moderation_grades(spark):
    msgs = ["ok,bad", "ok,bad,,", "bad", "ok, bad", "bad,ok", "Junky junk, fine", None, ",,,"]
    df = spark.createDataFrame([(m,) for m in msgs], "msg string")
    blocked = spark.createDataFrame([("bad",)], "term string")
    out = reviews.moderate(df, blocked, ["junk", "junky", "JUNK"]).collect()
    got = [(r["violation_grade"], r["violation_msg"], r["is_violation"]) for r in out]
    assert got == [("P0", "bad", 1), ("P0", "bad", 1), ("P0", "bad", 1), ("", "", 0), ("", "", 0),
                   ("P1", "junky, junk", 0), ("", "", 0), ("", "", 0)]


def test_lexicon_terms_trim_and_dedup(spark):
    lines = spark.createDataFrame([("s", 1, " Junk "), ("s", 2, "Junk"), ("s", 3, "  "), ("s", 4, "junk")],
                                  "lexicon string, line_no int, term string")
    assert sorted(r["term"] for r in lexicons.lexicon_terms(lines).collect()) == ["Junk", "junk"]


def test_running_max_before_matches_brute_force(spark):
    rng = random.Random(7)
    offsets = rng.sample(range(10_000), 300)
    rows = [(o, rng.randrange(1_000)) for o in offsets]
    df = spark.createDataFrame(rows, "pos long, v long")
    got = {r["pos"]: r["m"] for r in ordering.running_max_before(df, "pos", "v", "m", rows_per_block=37).collect()}
    best, want = None, {}
    for pos, v in sorted(rows):
        want[pos] = best
        best = v if best is None else max(best, v)
    assert got == want


def test_window_closed_rule(spark):
    df = spark.createDataFrame([(BASE + 1000, BASE + 16000), (BASE + 1000, BASE + 14999), (BASE, None)],
                               "ts long, m long")
    flags = [r[0] for r in df.select(streams.window_closed(F.col("ts"), 10_000, F.col("m"), 5_000)).collect()]
    assert flags == [True, False, False]


def test_local_time_to_epoch(spark):
    configure(spark)
    df = spark.createDataFrame([("2026-03-02 08:00:00",), ("2026-03-02",), ("bad",)], "t string")
    got = [r[0] for r in df.select(local_text_to_epoch_ms(F.col("t"), "Asia/Shanghai")).collect()]
    assert got == [BASE, BASE - 8 * 3_600_000, None]


def test_lexicon_matcher_agrees_with_pattern(spark):
    from shoptide.operators.matching import find_terms

    msgs = ["Junky junk, fine", "abcabc", None, "xJUNKYjunk", "", "ab ab abc"]
    terms = ["junk", "junky", "abc", "ab", "b"]
    df = spark.createDataFrame([(m,) for m in msgs], "msg string")
    pattern = "(" + "|".join(sorted(terms, key=len, reverse=True)) + ")"
    via_regex = [r[0] for r in df.select(F.when(F.col("msg").isNotNull(), F.regexp_extract_all(
        F.lower("msg"), F.lit(pattern), 1)).otherwise(F.array().cast("array<string>"))).collect()]
    via_automaton = [r["m"] for r in find_terms(df, "msg", terms, "m").collect()]
    assert via_regex == via_automaton
    assert via_automaton[0] == ["junky", "junk"] and via_automaton[5] == ["ab", "ab", "abc"]


def test_enrich_keeps_unknown_keys(spark):
    from shoptide.operators.enrich import enrich, mark_members

    facts = spark.createDataFrame([("1", 5), ("9", 6), (None, 7)], "province_id string, v int")
    dim = spark.createDataFrame([("1", "One")], "id string, name string")
    rows = enrich(facts, dim, "province_id", "id", {"name": "province_name"}).orderBy("v").collect()
    assert [r["province_name"] for r in rows] == ["One", None, None]
    assert enrich(facts, dim, "province_id", "id", {"name": "province_name"}, how="inner").count() == 1
    words = spark.createDataFrame([("bad",), ("",)], "term string")
    vals = spark.createDataFrame([("bad",), ("",), (None,), ("BAD",)], "w string")
    assert [r["m"] for r in mark_members(vals, "w", words, "m").orderBy("w").collect()] == [False, False, False, True]


def test_landing_round_trip(spark, tmp_path):
    from shoptide.sinks import landing

    values = [change("cart_info", "c", None, {"id": 1, "sku_num": 2, "price": 1.23456789E7}, ts=5),
              change("order_info", "u", {"id": 2, "order_status": "1004"}, {"id": 2, "order_status": "1005"}, ts=6)]
    ch = changes_of(spark, values)
    landing.write_changes(ch, str(tmp_path / "landed"))
    back = landing.read_landed(spark, str(tmp_path / "landed"), ["order_info"])
    row = back.select(V.text("after", "order_status").alias("s"), V.text("before", "order_status").alias("o")).first()
    assert (row["s"], row["o"]) == ("1005", "1004")
    cart_row = landing.read_landed(spark, str(tmp_path / "landed"), ["cart_info"]).select(
        V.money("after", "price").alias("p")).first()
    assert cart_row["p"] == Decimal("12345678.90")


def test_facts_publish_as_json_without_nulls(spark, tmp_path):
    import json

    from shoptide.sinks.serving import write_json_lines

    df = spark.createDataFrame([("1", None, Decimal("1.50"))], "id string, coupon_id string, amount decimal(16,2)")
    value = orders.to_json_value(df).first()["value"]
    assert json.loads(value) == {"id": "1", "amount": 1.5}
    write_json_lines(df, str(tmp_path / "topic"))
    back = [json.loads(r["value"]) for r in spark.read.text(str(tmp_path / "topic")).collect()]
    assert back == [{"id": "1", "amount": 1.5}]
