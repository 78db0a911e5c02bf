"""Selections and projections over parsed change rows (see ``sources.envelope``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.functions import values as V
from shoptide.sources.envelope import image


def of_table(changes: DataFrame, table: str, ops: list[str] | None = None) -> DataFrame:
    cond = F.col("tbl") == table
    if ops is not None:
        cond = cond & F.col("op").isin(list(ops))
    return changes.filter(cond)


def status_updates(
    changes: DataFrame,
    table: str = "order_info",
    status_column: str = "order_status",
    code: str = "1005",
    changed_only: bool = False,
) -> DataFrame:
    """Updates whose old status is known and whose new status is ``code``.

    With ``changed_only`` the new status must also differ from the old one;
    without it any later update that keeps the status matches again.
    """
    old = V.text("before", status_column)
    new = V.text("after", status_column)
    cond = (F.col("tbl") == table) & (F.col("op") == "u") & old.isNotNull() & (new == F.lit(code))
    if changed_only:
        cond = cond & (old != new)
    return changes.filter(cond).withColumn("old_status", old).withColumn("new_status", new)


def row_images(changes: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Flatten each change to its row image (after, or before when there is no after).

    ``fields`` maps output names to reader names of ``shoptide.functions.values``
    (``text``, ``integer``, ``long``, ``money``).
    """
    img = image()
    readers = {"text": V.as_text, "integer": V.as_int, "long": V.as_long, "money": V.as_money}
    cols = [readers[kind](V.field(img, name)).alias(name) for name, kind in fields.items()]
    return changes.select("*", *cols)
