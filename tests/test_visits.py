"""Visit, basket and history reports on small made-up topics, with results worked out by hand."""

import json

import pytest

from shoptide.plans import dimensions, promotions, visits
from tests.helpers import change, topic

BASE = 1_772_409_600_000
DAY = 86_400_000


def line(mid, sid, ts, page_id, item=None, uid=None, is_new="0", displays=None):
    page = {"page_id": page_id} | ({"item": item, "item_type": "sku_id"} if item else {})
    common = {"mid": mid, "sid": sid, "is_new": is_new, "ch": "web"} | ({"uid": uid} if uid else {})
    return json.dumps({"common": common, "page": page, "ts": ts} | ({"displays": displays} if displays else {}))


@pytest.fixture()
def landed(spark, tmp_path):
    def write(**tables):
        for name in ("app_log", "binlog_rows", "snapshot_rows", "rule_changes"):
            topic(spark, tables.get(name, [])).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def test_paths_count_redelivered_lines_once_and_keep_sessions_apart(spark, landed):
    home, late = line("a", "s", BASE + 1, "home"), line("a", "s", BASE + 5, "good_detail")
    folder = landed(app_log=[late, home, line("a", "s", BASE + 9, "good_detail"), home, line("b", "s", BASE, None), line("a", "", BASE, "x")])
    rows = {(r.mid, r.sid): tuple(r)[2:] for r in visits.session_page_paths(spark, folder).collect()}
    assert rows == {("a", "s"): (["home", "good_detail", "good_detail"], 3, BASE + 1, BASE + 9), ("b", "s"): ([None], 1, BASE, BASE)}


def test_a_click_is_the_next_page_of_the_session(spark, landed):
    shown = [{"item": "1", "item_type": "sku_id", "pos_id": 4}, {"item": "1", "item_type": "sku_id", "pos_id": 4},
             {"item": "2", "item_type": "sku_id"}, {"item": "9", "item_type": "promo", "pos_id": 4}]
    folder = landed(app_log=[line("a", "s", BASE, "home", displays=shown), line("a", "s", BASE + 5, "good_detail", item="1"),
                             line("a", None, BASE, "home", displays=shown[2:]), line("a", None, BASE + 5, "good_detail", item="2")])
    rows = {tuple(r)[1:] for r in visits.sku_display_clicks(spark, folder).collect()}
    assert rows == {("1", 4, 2, 2, 1.0), ("2", None, 2, 0, 0.0)}


def test_retention_counts_devices_that_came_back(spark, landed):
    folder = landed(app_log=[line("a", "s", BASE, "p", is_new="1"), line("a", "s", BASE + 2 * DAY, "p"),
                             line("b", "s", BASE + 5, "p", is_new="1"), line("c", "s", BASE, "p")])
    rows = sorted(tuple(r) for r in visits.visitor_retention(spark, folder).collect())
    assert rows == [("2026-03-02", 0, 2, 2, 1.0), ("2026-03-02", 2, 2, 1, 0.5)]


def test_an_order_is_credited_to_the_last_visit_before_it(spark, landed):
    def order(order_id, user, ts):
        return change("order_info", "c", None, {"id": order_id, "user_id": user, "create_time": ts, "total_amount": 5.0}, ts=ts)

    folder = landed(
        app_log=[line("a", "s1", BASE, "p", uid="7"), line("b", "s2", BASE + 100, "p", uid="7"), line("c", "s3", BASE + 100, "p", uid="7"),
                 line("d", "s4", BASE + 3 * DAY, "p", uid="7")],
        binlog_rows=[order(1, 7, BASE + 100), order(2, 7, BASE + 2 * DAY), order(3, 7, BASE - 1), order(4, None, BASE + 100),
                     order(5, 8, BASE + 100), order(6, 7, BASE + 3 * DAY + 1)])
    rows = {r.order_id: (r.mid, r.visit_ts) for r in visits.order_attribution(spark, folder).collect()}
    assert rows == {"1": ("c", BASE + 100), "2": ("c", BASE + 100), "3": (None, None), "4": (None, None), "5": (None, None),
                    "6": ("d", BASE + 3 * DAY)}


def test_lift_of_skus_in_the_same_orders(spark, landed):
    rows = [change("order_info", "c", None, {"id": i}, ts=BASE) for i in range(4)]
    skus = [(0, 1), (0, 2), (0, 2), (1, 1), (1, 2), (2, 1), (3, 3), (3, None)]
    rows += [change("order_detail", "c", None, {"id": i, "order_id": o, "sku_id": s, "sku_num": 1}, ts=BASE) for i, (o, s) in enumerate(skus)]
    found = promotions.sku_bought_together(spark, landed(binlog_rows=rows)).collect()
    assert [tuple(r) for r in found] == [("1", "2", 2, 3, 2, pytest.approx(4 / 3))]


def test_nearest_ranks_are_values_of_the_group(spark):
    rows = [("a", v) for v in (1, 2, 3, 10)] + [(None, 4)] + [("b", v % 100) for v in range(1000)]
    found = promotions.nearest_ranks(spark.createDataFrame(rows, "g string, v int"), ["g"], "v", [50, 90, 99]).collect()
    assert {tuple(r) for r in found} == {("a", 4, 2, 10, 10), (None, 1, 4, 4, 4), ("b", 1000, 49, 89, 98)}


def test_history_has_a_version_for_each_different_state(spark, landed):
    rule = change("table_process", "c", None, {"source_table": "t", "sink_table": "d", "sink_row_key": "id"}, db="retail_config")

    def put(op, ts, pos, **fields):
        row = {"id": 1} | fields
        return change("t", op, row if op == "d" else None, None if op == "d" else row, ts=ts, pos=pos)

    folder = landed(rule_changes=[rule], binlog_rows=[
        put("c", 10, 1, a="x"), put("u", 20, 2, a="x", b=""), put("u", 30, 3, a="z"), put("u", 30, 4, a="y"),
        put("d", 50, 6), put("c", 60, 7, b="n"), put("u", 40, 5, b="m"), put("d", 70, 8), put("c", 70, 9, b="n")])
    rows = {tuple(r)[2:] for r in dimensions.dimension_history(spark, folder).collect()}
    assert rows == {(10, "id", "1", 30), (10, "a", "x", 30), (30, "id", "1", 40), (30, "a", "y", 40),
                    (40, "id", "1", 50), (40, "a", "y", 50), (40, "b", "m", 50), (60, "id", "1", None), (60, "b", "n", None)}
