"""Order amounts and prices on small made-up topics, with results worked out by hand."""

from decimal import Decimal

from shoptide.plans import audits
from tests.helpers import change, topic


def landed(spark, tmp_path, changes, snapshot=()):
    for name, values in {"binlog_rows": changes, "snapshot_rows": list(snapshot)}.items():
        topic(spark, values).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def order(order_id, amount, ts=1):
    return change("order_info", "c", None, {"id": order_id, "total_amount": amount}, ts=ts)


def line(line_id, order_id, paid=None, ts=1, **fields):
    return change("order_detail", "c", None, {"id": line_id, "order_id": order_id, "split_total_amount": paid, **fields}, ts=ts)


def test_orders_and_lines_that_do_not_match_are_found(spark, tmp_path):
    folder = landed(spark, tmp_path, [
        order(1, 30), line(11, 1, 10), line(12, 1, 5), line(12, 1, 20, ts=2),
        order(2, 12345678.9), line(21, 2, 12345678.8),
        order(3, None), order(None, 5), line(41, 4, 7), line(51, None, 1), line(52, None, None), line(None, 1, 99)])
    rows = {r.order_id: (r.status, r.line_count, r.header_amount, r.lines_amount, r.difference)
            for r in audits.order_reconciliation(spark, folder).collect()}
    assert rows == {
        "1": ("ok", 2, 30, 30, 0),
        "2": ("differs", 1, Decimal("12345678.90"), Decimal("12345678.80"), Decimal("0.10")),
        "3": ("no_lines", 0, 0, 0, 0), "4": ("no_order", 1, 0, 7, -7), None: ("no_order", 2, 0, 1, -1)}


def test_lines_meet_the_price_of_their_time(spark, tmp_path):
    hour = 3_600_000

    def sku(op, ts, price=None):
        image = {"id": 7} | ({"price": price} if price else {})
        return change("sku_info", op, image if op == "d" else None, None if op == "d" else image, ts=ts)

    bought = dict(sku_id=7, sku_num=2, order_price=10)
    folder = landed(spark, tmp_path, [
        line(1, 1, ts=5, **bought), sku("u", 20, 9), sku("u", 30), line(2, 1, ts=3 * hour, **bought), sku("d", 4 * hour),
        line(3, 1, ts=4 * hour + 1, **bought), sku("c", 9 * hour, 12), line(4, 1, ts=9 * hour + 1, **bought),
        line(5, 1, ts=9 * hour, sku_id=8, sku_num=1, order_price=1), line(6, 1, ts=9 * hour)], [sku("r", 10, 10)])
    rows = {r.id: (r.list_price, r.overcharge) for r in audits.order_price_check(spark, folder).collect()}
    assert rows == {"1": (None, None), "2": (9, 2), "3": (None, None), "4": (12, -4), "5": (None, None), "6": (None, None)}
