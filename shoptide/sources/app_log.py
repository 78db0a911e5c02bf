"""App log lines: validity, typed fields and page events.

A line is *good* when its value is a JSON object whose ``common.mid`` is a
non-empty string and whose ``ts`` is an integer.  Everything else (truncated
JSON, arrays, plain text, empty or null values, lines without a device or a
time) is *bad* and goes to quarantine unchanged.

Lines are parsed once with a declared schema.  ``mid`` and ``ts`` are read as
variants so their JSON type can be checked (a number is not a device id, a
string or a fraction is not a time); every other field is typed directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMMON_TEXT_FIELDS = ["ar", "ba", "ch", "is_new", "md", "os", "sid", "uid", "vc"]
PAGE_TEXT_FIELDS = ["page_id", "last_page_id", "item", "item_type"]
DISPLAYS = "displays ARRAY<STRUCT<item: STRING, item_type: STRING, pos_id: INT>>"
LOG_SCHEMA = (
    "common STRUCT<" + ", ".join(f"{f}: STRING" for f in COMMON_TEXT_FIELDS) + ", mid: VARIANT>, "
    "page STRUCT<page_id: STRING, last_page_id: STRING, during_time: BIGINT, item: STRING, item_type: STRING>, "
    "ts VARIANT"
)
INTEGRAL_KINDS = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def parse_log_lines(topic: DataFrame, displays: bool = False) -> DataFrame:
    """One row per landed line with its validity and typed fields.

    Columns: ``log_offset, received_at, value, good`` (boolean), the common
    fields (``mid`` included), ``ts``, ``has_page`` and the page fields.
    Fields of bad lines are null.  ``displays`` adds the list of what the page showed.
    """
    schema = f"{LOG_SCHEMA}, {DISPLAYS}" if displays else LOG_SCHEMA
    # Read as the first of exactly two elements, an object with text after it does not pass.
    only = F.from_json(F.concat(F.lit("["), "value", F.lit(",null]")), f"ARRAY<STRUCT<{schema}>>")
    # Filters are not pushed below an explode, so each line is parsed once however many fields they test.
    parsed = topic.select("log_offset", "received_at", "value", F.explode(F.array(only)).alias("a")).select(
        "log_offset", "received_at", "value", F.when(F.size("a") == 2, F.get("a", F.lit(0))).alias("j"))
    mid_v, ts_v = F.col("j.common.mid"), F.col("j.ts")
    mid = mid_v.try_cast("string")
    ts_kind = F.schema_of_variant(ts_v)
    good = F.coalesce(
        (F.schema_of_variant(mid_v) == "STRING") & (F.length(mid) > 0)
        & (ts_kind.isin(INTEGRAL_KINDS) | ts_kind.rlike(r"^DECIMAL\(\d+,0\)$")),
        F.lit(False),
    )
    has_page = F.when(good, F.col("j.page").isNotNull())
    cols = [F.col("log_offset"), F.col("received_at"), F.col("value"), good.alias("good")]
    cols += [F.when(good, F.col(f"j.common.{f}")).alias(f) for f in COMMON_TEXT_FIELDS]
    cols += [F.when(good, mid).alias("mid"), F.when(good, ts_v.try_cast("bigint")).alias("ts"), has_page.alias("has_page")]
    cols += [F.when(has_page, F.col(f"j.page.{f}")).alias(f) for f in PAGE_TEXT_FIELDS]
    cols.append(F.when(has_page, F.col("j.page.during_time")).alias("during_time"))
    if displays:
        cols.append(F.when(has_page, F.col("j.displays")).alias("displays"))
    return parsed.select(*cols)
