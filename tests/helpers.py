"""Builders for small landed topics.  All records here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

TOPIC_DDL = "log_offset BIGINT, log_partition INT, received_at TIMESTAMP, value STRING"


def change(table, op, before=None, after=None, ts=0, pos=0, env_ts=None, db="retail_shop"):
    """A change envelope as the capture writes it."""
    return json.dumps({
        "before": before, "after": after,
        "source": {"db": db, "table": table, "ts_ms": ts, "file": "mysql-bin.000001", "pos": pos, "row": 0,
                   "server_id": 1, "snapshot": "false"},
        "op": op, "ts_ms": env_ts if env_ts is not None else ts + 250, "transaction": None,
    })


def page_line(mid, ts, last_page_id=None, during=100, is_new="0", item=None, item_type=None, ar="1", ch="web"):
    page = {"page_id": "p", "during_time": during}
    if last_page_id is not None:
        page["last_page_id"] = last_page_id
    if item is not None:
        page["item"] = item
        page["item_type"] = item_type
    return json.dumps({"common": {"mid": mid, "is_new": is_new, "ar": ar, "ch": ch, "vc": "v1"},
                       "page": page, "ts": ts})


def topic(spark, values, first_offset=0):
    """A topic table with the given message values in offset order."""
    t0 = dt.datetime(2026, 3, 2)
    rows = [(first_offset + i, 0, t0 + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_DDL)
