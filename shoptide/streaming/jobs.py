"""Streaming jobs: keyed fact upserts, windowed serving tables, per-device state
and dimension routing."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shoptide.functions.time import utc_date, utc_datetime
from shoptide.operators import cart, search
from shoptide.operators import dimensions as D
from shoptide.session import configure
from shoptide.sinks import dimension_store, keyed
from shoptide.sources import app_log, envelope

MS_PER_DAY = 86_400_000
# The state store that jobs with timers need.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "3 seconds")


def start_cart_add_facts(source: DataFrame, table_path: str, checkpoint_path: str,
                         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Publish every qualifying cart change to the keyed cart-add table.

    Each micro-batch lands in its own folder, replaced on replay, so a batch
    redone after a failure writes the same rows once.  Readers reduce by id
    with ``cart_add_table_at``.
    """
    configure(source.sparkSession)
    changes = envelope.parse_changes(source, envelope.TEXT).filter(
        (F.col("db") == envelope.SHOP_DB) & (F.col("tbl") == cart.CART_TABLE))
    adds = cart.cart_adds(changes)

    def write(batch: DataFrame, batch_id: int) -> None:
        keyed.write_batch(batch, table_path, batch_id)

    writer = adds.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path)
    return _trigger(writer, available_now, processing_time).start()


def cart_add_table_at(spark: SparkSession, table_path: str) -> DataFrame:
    """The cart-add fact table: the last qualifying write per cart id."""
    rows = spark.read.parquet(table_path)
    return cart.cart_add_table(rows).select(*cart.CART_ADD_COLUMNS)


def keyword_window_counts(source: DataFrame, han_terms: list[str], delay: str = "0 seconds") -> DataFrame:
    """Keyword counts per 10-second event-time window with a watermark of
    ``delay``; a window is emitted once, when the watermark passes its end.

    Every page event moves the watermark, so events without a search take part
    as rows that count nothing."""
    lines = app_log.parse_log_lines(source).filter(F.col("good") & F.col("has_page"))
    tokens = search.tokenize(search.search_phrases(lines), han_terms, ["ts"])
    marks = tokens.select("ts", "keyword", F.lit(1).alias("n")).unionByName(
        lines.select("ts", F.lit(None).cast("string").alias("keyword"), F.lit(0).alias("n")))
    timed = marks.withColumn("et", F.timestamp_millis("ts")).withWatermark("et", delay)
    counts = timed.groupBy(F.window("et", "10 seconds"), "keyword").agg(
        F.sum("n").alias("keyword_count")).filter(F.col("keyword_count") > 0)
    start = F.unix_millis(F.col("window.start"))
    return counts.select(
        utc_datetime(start).alias("stt"), utc_datetime(start + F.lit(10_000)).alias("edt"),
        utc_date(start).alias("cur_date"), "keyword", "keyword_count",
    )


def start_keyword_windows(source: DataFrame, han_terms: list[str], out_path: str, checkpoint_path: str,
                          delay: str = "0 seconds", available_now: bool = True,
                          processing_time: str | None = None) -> StreamingQuery:
    """Append closed keyword windows to the serving table, partitioned by ``cur_date``."""
    configure(source.sparkSession)
    counts = keyword_window_counts(source, han_terms, delay)
    writer = (counts.writeStream.outputMode("append").format("parquet")
              .partitionBy("cur_date").option("path", out_path)
              .option("checkpointLocation", checkpoint_path))
    return _trigger(writer, available_now, processing_time).start()


REPAIR_SCHEMA = "log_offset BIGINT, mid STRING, is_new STRING"


def _repair_device(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per device: fix the anchor day from its first line, then reset false
    new-visitor flags.  The state is one number per device and never expires."""
    anchor = state.get[0] if state.exists else None
    frames = [b for b in batches]
    rows = pd.concat(frames).sort_values("log_offset") if frames else pd.DataFrame(columns=["log_offset", "ts", "is_new"])
    days = rows["ts"] // MS_PER_DAY
    out_flags = []
    for day, flag in zip(days.tolist(), rows["is_new"].tolist()):
        if anchor is None:
            anchor = day if flag == "1" else day - 1
        out_flags.append("0" if flag == "1" and day != anchor else flag)
    if anchor is not None:
        state.update((int(anchor),))
    yield pd.DataFrame({"log_offset": rows["log_offset"].tolist(), "mid": [key[0]] * len(rows),
                        "is_new": out_flags})


def repaired_flags(source: DataFrame) -> DataFrame:
    """New-visitor flags repaired in arrival order, keyed by device state."""
    good = app_log.parse_log_lines(source).filter("good").select("log_offset", "mid", "ts", "is_new")
    return good.groupBy("mid").applyInPandasWithState(
        _repair_device, REPAIR_SCHEMA, "anchor_day BIGINT", "append", GroupStateTimeout.NoTimeout)


def start_visitor_repair(source: DataFrame, out_path: str, checkpoint_path: str,
                         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    configure(source.sparkSession)
    writer = (repaired_flags(source).writeStream.outputMode("append").format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint_path))
    return _trigger(writer, available_now, processing_time).start()


def start_dimension_routing(source: DataFrame, read_rules: Callable[[], DataFrame], store_root: str,
                            facts_path: str, checkpoint_path: str, available_now: bool = True,
                            processing_time: str | None = None) -> StreamingQuery:
    """Route each shop change by the rule that its table had when the change arrived.

    ``read_rules`` gives all rule changes so far and is called for every batch, so
    a batch that is redone after a failure is routed as before.  Dimension changes are merged into
    the store as version ``v=<batch id>``; other changes are appended to the
    fact-change table.  A replayed batch rewrites the same version and fact
    folder.
    """
    spark = configure(source.sparkSession)
    # Reading the rules once up front fails fast when the rules table is missing.
    read_rules().limit(1).collect()
    changes = envelope.parse_changes(source).filter(F.col("db") == envelope.SHOP_DB)

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        routed = D.route_as_of_arrival(batch, read_rules())
        previous = f"{store_root}/v={batch_id - 1}" if batch_id > 0 else None
        dimension_store.merge_into(spark, previous, routed, f"{store_root}/v={batch_id}")
        facts = routed.filter(F.col("route") == "fact")
        keyed.write_batch(facts, facts_path, batch_id)

    writer = changes.writeStream.foreachBatch(route_batch).option("checkpointLocation", checkpoint_path)
    return _trigger(writer, available_now, processing_time).start()


def _shop_stream(source: DataFrame, tables: list[str]) -> DataFrame:
    """Shop changes of fact tables from a raw stream, row images as text."""
    return envelope.parse_changes(source, envelope.TEXT).filter(
        (F.col("db") == envelope.SHOP_DB) & F.col("tbl").isin(tables))


def review_pairs(source: DataFrame, dictionary: DataFrame, delay: str = "5 seconds",
                 bound_seconds: int = 60) -> DataFrame:
    """Reviews joined to their order's changes within ``bound_seconds`` on envelope time.

    Both sides carry a watermark of ``delay``, so the join state is dropped
    once no partner can still arrive.  The dictionary is a static lookup.
    """
    from shoptide.operators import reviews

    ch = _shop_stream(source, ["comment_info", "order_info"])
    rv = reviews.review_changes(ch).withColumn("r_et", F.timestamp_millis("ts_ms")).withWatermark("r_et", delay)
    od = reviews.order_row_images(ch.filter(F.col("tbl") == "order_info")).select(
        F.col("log_offset").alias("info_offset"), F.col("op").alias("info_op"), F.col("tm_ms").alias("info_tm_ms"),
        F.col("id").alias("info_id"), F.col("user_id").alias("info_user_id"),
        F.col("consignee").alias("info_consignee"), F.col("order_status").alias("info_order_status"),
        F.col("province_id").alias("info_province_id"), F.col("total_amount").alias("info_total_amount"),
    ).withColumn("o_et", F.timestamp_millis("info_tm_ms")).withWatermark("o_et", delay)
    bound = F.expr(f"INTERVAL {int(bound_seconds)} SECONDS")
    cond = ((rv["order_id"] == od["info_id"]) & (od["o_et"] >= rv["r_et"] - bound)
            & (od["o_et"] <= rv["r_et"] + bound))
    pairs = rv.join(od, cond, "inner").drop("o_et")
    dic = dictionary.select(F.col("dic_code").alias("appraise"), "dic_name")
    return pairs.join(dic, "appraise", "left")


def review_pairs_deduped(source: DataFrame, dictionary: DataFrame, delay: str = "5 seconds",
                         bound_seconds: int = 60) -> DataFrame:
    """One joined row per (order_id, ts_ms): the first that is found within the watermark."""
    from shoptide.operators import reviews

    pairs = review_pairs(source, dictionary, delay, bound_seconds)
    return pairs.dropDuplicatesWithinWatermark(["order_id", "ts_ms"]).select(*reviews.JOINED_COLUMNS)


def start_review_dedup(source: DataFrame, dictionary: DataFrame, out_path: str, checkpoint_path: str,
                       delay: str = "5 seconds", available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Publish deduplicated review-order rows (Parquet, append)."""
    configure(source.sparkSession)
    writer = (review_pairs_deduped(source, dictionary, delay).writeStream.outputMode("append").format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint_path))
    return _trigger(writer, available_now, processing_time).start()


def _new_days(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per user or device: the first row, by offset, of each day not seen before."""
    seen = list(state.get[0]) if state.exists else []
    found = None
    for batch in batches:
        rows = batch.assign(_day=batch["ts"] // MS_PER_DAY)
        rows = rows if found is None else pd.concat([found, rows])
        found = rows.sort_values("log_offset").drop_duplicates("_day")
    if found is None:
        return
    oldest = max(seen) - 1 if seen else found["_day"].min()
    new = found[(found["_day"] >= oldest) & ~found["_day"].isin(seen)]
    days = {*seen, *new["_day"].tolist()}
    state.update(([int(d) for d in sorted(days) if d >= max(days) - 1],))
    yield new.drop(columns="_day")


def daily_firsts(events: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``ts`` and ``columns`` of the first event, by offset, of each ``key`` and UTC day.

    Late events take part, so set the watermark on the result and not before.  The
    state of a key is the last two days it was seen on: an event of an earlier day is
    late under any watermark delay below a day, and is not returned.
    """
    rows = events.filter(F.col("ts").isNotNull()).select(
        F.col(key).alias("_key"), "log_offset", F.col("ts").cast("long").alias("ts"), *columns)
    return rows.groupBy("_key").applyInPandasWithState(
        _new_days, rows.schema, "days ARRAY<BIGINT>", "append", GroupStateTimeout.NoTimeout).select("ts", *columns)


def first_cart_add_windows(source: DataFrame, delay: str = "5 seconds") -> DataFrame:
    """Users' first cart add of each UTC day counted per 10-second window.

    A user whose first add comes after its window has closed is not counted that
    day.  All adds move the watermark; a window is emitted once, when it closes.
    """
    adds = cart.cart_adds(_shop_stream(source, [cart.CART_TABLE]))
    marks = adds.select(F.col("ts").cast("long").alias("ts"), F.lit(0).alias("first")).unionByName(
        daily_firsts(adds, "user_id", []).withColumn("first", F.lit(1)))
    timed = marks.withColumn("et", F.timestamp_millis("ts")).withWatermark("et", delay)
    counts = timed.groupBy(F.window("et", "10 seconds")).agg(
        F.sum("first").alias("cart_add_uu_ct")).filter(F.col("cart_add_uu_ct") > 0)
    start = F.unix_millis(F.col("window.start"))
    return counts.select(
        utc_datetime(start).alias("stt"), utc_datetime(start + F.lit(10_000)).alias("edt"),
        utc_date(start).alias("cur_date"), "cart_add_uu_ct",
    )


def start_cart_user_windows(source: DataFrame, out_path: str, checkpoint_path: str, delay: str = "5 seconds",
                            available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    configure(source.sparkSession)
    writer = (first_cart_add_windows(source, delay).writeStream.outputMode("append").format("parquet")
              .partitionBy("cur_date").option("path", out_path).option("checkpointLocation", checkpoint_path))
    return _trigger(writer, available_now, processing_time).start()


def order_line_facts(source: DataFrame, bound_seconds: int = 10, delay: str = "10 seconds",
                     keep_event_time: bool = False) -> DataFrame:
    """Order-line facts from time-bounded stream joins.

    Lines join their order (inner), then activity and coupon rows (left
    outer) whose database change time is within ``bound_seconds``.  A line
    without partners is emitted once its bound has passed the watermark; the
    watermarks keep every join's state finite.
    """
    from shoptide.operators import orders

    ch = _shop_stream(source, ["order_detail", "order_info", "order_detail_activity", "order_detail_coupon"])
    ch = ch.filter(F.col("op") == "c")
    bound = F.expr(f"INTERVAL {int(bound_seconds)} SECONDS")
    lines = orders.order_lines(ch).withColumn("l_et", F.timestamp_millis("ts_ms")).withWatermark("l_et", delay)
    ords = orders.new_orders(ch).withColumn("o_et", F.timestamp_millis("order_ts_ms")).withWatermark("o_et", delay)
    acts = orders.line_activities(ch).withColumn("a_et", F.timestamp_millis("act_ts_ms")).withWatermark("a_et", delay)
    cous = orders.line_coupons(ch).withColumn("c_et", F.timestamp_millis("cou_ts_ms")).withWatermark("c_et", delay)

    def within(a, b):
        return (b >= a - bound) & (b <= a + bound)

    keyed = lines.filter(F.col("id").isNotNull() & F.col("order_id").isNotNull())
    lo = keyed.join(ords, (keyed["order_id"] == ords["oid"]) & within(keyed["l_et"], ords["o_et"]), "inner").drop("o_et")
    la = lo.join(acts, (lo["id"] == acts["act_line_id"]) & within(lo["l_et"], acts["a_et"]), "leftOuter").drop("a_et")
    full = la.join(cous, (la["id"] == cous["cou_line_id"]) & within(la["l_et"], cous["c_et"]), "leftOuter")
    extra = [F.col("l_et").alias("et"), *orders.OFFSET_COLUMNS] if keep_event_time else []
    return full.select(*orders.fact_columns(), *extra)


def start_order_line_facts(source: DataFrame, out_path: str, checkpoint_path: str, bound_seconds: int = 10,
                           delay: str = "10 seconds", available_now: bool = True,
                           processing_time: str | None = None) -> StreamingQuery:
    """Publish order-line facts as JSON objects keyed by column name (nulls omitted)."""
    configure(source.sparkSession)
    facts = order_line_facts(source, bound_seconds, delay)
    values = facts.select(F.col("id").alias("key"), F.to_json(F.struct(*facts.columns)).alias("value"))
    writer = (values.writeStream.outputMode("append").format("json")
              .option("path", out_path).option("checkpointLocation", checkpoint_path))
    return _trigger(writer, available_now, processing_time).start()


class LineRevisions(StatefulProcessor):
    """Keeps each line's last version while its window is open, to take it back when a new one comes.

    Spark drops what comes behind the watermark, so no version reaches a line that was forgotten.
    """

    def __init__(self, columns: list[str], schema: T.StructType, window_ms: int):
        self.columns, self.schema, self.window_ms = columns, schema, window_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", self.schema)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        from shoptide.operators.orders import AMOUNT_COLUMNS, OFFSET_COLUMNS

        versions = pd.concat(rows)
        offsets = versions[OFFSET_COLUMNS].fillna(-1)
        versions = versions.loc[:, self.columns].assign(_arrival=offsets.max(axis=1), **offsets).sort_values(
            ["_arrival", *OFFSET_COLUMNS])
        last = self.last.get() if self.last.exists() else None
        revisions = []
        for version in versions[self.columns].astype(object).where(lambda v: v.notna(), None).itertuples(index=False):
            seq = 1
            if last is not None:
                before = dict(zip(["seq", *self.columns], last))
                seq = before["seq"] + 2
                revisions.append(before | {c: -before[c] for c in AMOUNT_COLUMNS} | {"seq": seq - 1})
            last = (seq, *version)
            revisions.append({"seq": seq, **version._asdict()})
            self.handle.registerTimer((version.ts_ms // self.window_ms + 1) * self.window_ms)
        self.last.update(last)
        yield pd.DataFrame(revisions)[["seq", *self.columns]]

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if not list(t for t in self.handle.listTimers() if t > expiredTimerInfo.getExpiryTimeInMs()):
            self.last.clear()
        return iter([])

    def close(self) -> None:
        pass


def order_line_revisions(source: DataFrame, window_ms: int = 5_000) -> DataFrame:
    """Order lines as signed revisions, so that running sums stay right when a line comes again.

    A line's last version stays in state until the watermark that reaches this point,
    behind the joins, passes the end of its window; versions after that are left out.
    """
    from shoptide.operators.orders import AMOUNT_COLUMNS, REVISION_COLUMNS

    lines = order_line_facts(source, keep_event_time=True).fillna(0, AMOUNT_COLUMNS)
    columns = [c for c in REVISION_COLUMNS if c != "seq"]
    schema = T.StructType([T.StructField("seq", T.LongType()), *(lines.schema[c] for c in columns)])
    return lines.groupBy("id").transformWithStateInPandas(
        LineRevisions(columns, schema, window_ms), schema, "Append", "EventTime").select(*REVISION_COLUMNS)


def start_order_line_revisions(source: DataFrame, out_path: str, checkpoint_path: str, available_now: bool = True,
                               processing_time: str | None = None) -> StreamingQuery:
    """Publish order lines as signed revisions (Parquet, append)."""
    spark = configure(source.sparkSession)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    writer = (order_line_revisions(source).writeStream.outputMode("append").format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint_path))
    return _trigger(writer, available_now, processing_time).start()


def dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped as late, over its recent progress."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []) if isinstance(progress, dict) else progress.stateOperators:
            value = op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict) else op.numRowsDroppedByWatermark
            total += int(value or 0)
    return total


def sku_window_sales(source: DataFrame, skus: DataFrame, bound_seconds: int = 10,
                     delay: str = "10 seconds") -> DataFrame:
    """SKU sales per 5-second window from the order-line stream.

    Append-mode joins never retract, so a line's repeated rows (one per
    activity or coupon partner) are collapsed by line id within the
    watermark before the sums; windows are emitted once, when closed, and
    enriched with the static SKU dimension afterwards.
    """
    from shoptide.plans.sales import SKU_SUMMARY_COLUMNS

    lines = order_line_facts(source, bound_seconds, delay, keep_event_time=True)
    one = lines.dropDuplicatesWithinWatermark(["id"])
    zero = F.lit(0).cast("decimal(16,2)")

    def total(c: str):
        return F.sum(F.coalesce(F.col(c), zero)).cast("decimal(16,2)")

    sums = one.groupBy(F.window("et", "5 seconds"), "sku_id").agg(
        total("split_original_amount").alias("original_amount"), total("split_activity_amount").alias("activity_amount"),
        total("split_coupon_amount").alias("coupon_amount"), total("split_total_amount").alias("total_amount"),
    )
    start = F.unix_millis(F.col("window.start"))
    labelled = sums.select(utc_datetime(start).alias("stt"), utc_datetime(start + F.lit(5_000)).alias("edt"),
                           utc_date(start).alias("cur_date"), "sku_id", "original_amount", "activity_amount",
                           "coupon_amount", "total_amount")
    return labelled.join(skus, "sku_id", "left").select(*SKU_SUMMARY_COLUMNS)


def start_sku_windows(source: DataFrame, skus: DataFrame, out_path: str, checkpoint_path: str,
                      available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    configure(source.sparkSession)
    writer = (sku_window_sales(source, skus).writeStream.outputMode("append").format("parquet")
              .partitionBy("cur_date").option("path", out_path).option("checkpointLocation", checkpoint_path))
    return _trigger(writer, available_now, processing_time).start()


def start_change_landing(source: DataFrame, changes_path: str, rules_path: str, checkpoint_path: str,
                         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Land the capture stream: shop changes partitioned by source table,
    routing-rule changes to their own table, other databases dropped.

    Each micro-batch is written under its batch id, so a redone batch
    replaces its own files.  Messages whose offset an earlier batch has landed
    are left out.
    """
    from shoptide.sinks import landing

    configure(source.sparkSession)
    parsed = envelope.parse_changes(source)

    def land(batch: DataFrame, batch_id: int) -> None:
        shop = landing.not_landed(batch.filter(F.col("db") == envelope.SHOP_DB), changes_path, batch_id)
        rules = landing.not_landed(
            batch.filter((F.col("db") == envelope.CONFIG_DB) & (F.col("tbl") == envelope.RULE_TABLE)), rules_path, batch_id)
        (landing.typed_records(shop).withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .partitionBy("tbl").parquet(f"{changes_path}/batch={batch_id}"))
        landing.typed_records(rules).write.mode("overwrite").parquet(
            f"{rules_path}/batch={batch_id}")

    writer = parsed.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint_path)
    return _trigger(writer, available_now, processing_time).start()


def page_events_stream(source: DataFrame) -> DataFrame:
    """Good log lines with a page, typed, from a raw log stream."""
    lines = app_log.parse_log_lines(source).filter(F.col("good") & F.col("has_page"))
    return lines.select("log_offset", "mid", "uid", "ar", "ch", "vc", "sid", "is_new", "page_id", "last_page_id",
                        "during_time", "item", "item_type", "ts")


def traffic_windows(events: DataFrame, delay: str = "5 seconds", groups: list[str] | None = None) -> DataFrame:
    """pv, uv, sv and dwell per 10-second window and group from a page-event stream.

    Every event contributes pv, sv and dwell; a device's first event of each
    UTC day contributes uv, unless its window has closed by then.  Both kinds of
    rows are unioned into one windowed aggregation, emitted once per window.
    """
    from shoptide.operators.traffic import session_start

    groups = groups or ["ar", "ch", "vc", "is_new"]
    views = events.select("ts", *groups, F.lit(1).alias("pv"), F.lit(0).alias("uv"),
                         session_start("last_page_id").alias("sv"),
                         F.coalesce(F.col("during_time"), F.lit(0)).alias("dur"))
    visitors = daily_firsts(events, "mid", groups).select("ts", *groups, F.lit(0).alias("pv"), F.lit(1).alias("uv"), F.lit(0).alias("sv"),
                             F.lit(0).cast("bigint").alias("dur"))
    both = views.unionByName(visitors).withColumn("et", F.timestamp_millis("ts")).withWatermark("et", delay)
    agg = both.groupBy(F.window("et", "10 seconds"), *groups).agg(
        F.sum("pv").cast("bigint").alias("pv_ct"), F.sum("uv").cast("bigint").alias("uv_ct"),
        F.sum("sv").cast("bigint").alias("sv_ct"), F.sum("dur").cast("bigint").alias("dur_sum"))
    start = F.unix_millis(F.col("window.start"))
    return agg.select(utc_datetime(start).alias("stt"), utc_datetime(start + F.lit(10_000)).alias("edt"),
                      utc_date(start).alias("cur_date"), *groups, "pv_ct", "uv_ct", "sv_ct", "dur_sum")


def start_traffic_windows(events: DataFrame, out_path: str, checkpoint_path: str, delay: str = "5 seconds",
                          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    configure(events.sparkSession)
    writer = (traffic_windows(events, delay).writeStream.outputMode("append").format("parquet")
              .partitionBy("cur_date").option("path", out_path).option("checkpointLocation", checkpoint_path))
    return _trigger(writer, available_now, processing_time).start()


def province_window_sales(source: DataFrame, provinces: DataFrame, bound_seconds: int = 10,
                          delay: str = "10 seconds") -> DataFrame:
    """Order amount and distinct orders per province per 10-second window.

    Lines are collapsed by id within the watermark, summed per (window,
    province, order) and then per (window, province): the second, chained
    window aggregation counts each order once, which a single streaming
    aggregation cannot do exactly.  Province names are a static lookup.
    """
    from shoptide.plans.sales import PROVINCE_SUMMARY_COLUMNS

    lines = order_line_facts(source, bound_seconds, delay, keep_event_time=True)
    one = lines.dropDuplicatesWithinWatermark(["id"])
    zero = F.lit(0).cast("decimal(16,2)")
    per_order = one.groupBy(F.window("et", "10 seconds"), "province_id", "order_id").agg(
        F.sum(F.coalesce(F.col("split_total_amount"), zero)).alias("order_amount"))
    per_province = per_order.groupBy(F.window(F.window_time("window"), "10 seconds"), "province_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("order_amount").cast("decimal(16,2)").alias("total_amount"))
    start = F.unix_millis(F.col("window.start"))
    labelled = per_province.select(utc_datetime(start).alias("stt"), utc_datetime(start + F.lit(10_000)).alias("edt"),
                                   utc_date(start).alias("cur_date"), "province_id", "order_count", "total_amount")
    return labelled.join(provinces, "province_id", "left").select(*PROVINCE_SUMMARY_COLUMNS)


def start_province_windows(source: DataFrame, provinces: DataFrame, out_path: str, checkpoint_path: str,
                           available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    configure(source.sparkSession)
    writer = (province_window_sales(source, provinces).writeStream.outputMode("append").format("parquet")
              .partitionBy("cur_date").option("path", out_path).option("checkpointLocation", checkpoint_path))
    return _trigger(writer, available_now, processing_time).start()


def refund_request_facts(source: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Refund requests joined to their order's updates to 1005 as a stream.

    The join has no time bound: a refund waits for its order's update however
    long it takes, so both sides stay in state (an inner join needs no
    watermark).  Type and reason names come from the static dictionary; an
    unknown code drops the fact.  Each joined row carries the refund's change
    order so the keyed table keeps the last write per refund id.
    """
    from shoptide.functions.time import utc_date as date_of
    from shoptide.operators import orders

    ch = _shop_stream(source, ["order_refund_info", "order_info"])
    refunds = orders.refund_requests(ch)
    updates = orders_status_stream(ch, "1005")
    joined = refunds.join(updates, refunds["order_id"] == updates["oid"], "inner")
    types = dictionary.select(F.col("dic_code").alias("refund_type_code"), F.col("dic_name").alias("refund_type_name"))
    reasons = dictionary.select(F.col("dic_code").alias("refund_reason_type_code"),
                                F.col("dic_name").alias("refund_reason_type_name"))
    named = joined.join(types, "refund_type_code", "inner").join(reasons, "refund_reason_type_code", "inner")
    return named.withColumn("date_id", date_of("create_time")).select(*orders.REFUND_COLUMNS, "corder")


def orders_status_stream(changes: DataFrame, code: str) -> DataFrame:
    """Order updates to status ``code`` (old status known), as join partners."""
    from shoptide.functions import values as V
    from shoptide.operators import cdc

    ups = cdc.status_updates(changes, "order_info", "order_status", code)
    return ups.select(V.text("after", "id").alias("oid"), V.text("after", "province_id").alias("province_id"))


def start_refund_facts(source: DataFrame, dictionary: DataFrame, table_path: str, checkpoint_path: str,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Upsert refund-request facts by refund id (one folder per micro-batch)."""
    configure(source.sparkSession)

    def write(batch: DataFrame, batch_id: int) -> None:
        keyed.write_batch(batch, table_path, batch_id)

    writer = refund_request_facts(source, dictionary).writeStream.foreachBatch(write).option(
        "checkpointLocation", checkpoint_path)
    return _trigger(writer, available_now, processing_time).start()


def refund_table_at(spark: SparkSession, table_path: str) -> DataFrame:
    """The refund fact table: the last write per refund id."""
    from shoptide.operators import orders

    cols = [c for c in orders.REFUND_COLUMNS if c != "id"]
    return keyed.read_latest(spark, table_path, ["id"], "corder", cols).select(*orders.REFUND_COLUMNS)


def refund_successes(source: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Paid refunds with their request and order update, each as soon as all three have arrived.

    The three may come in any order and days apart, so all of them stay in state.  A
    request or update that comes again gives a further version of the row.
    """
    from shoptide.operators import orders

    ch = _shop_stream(source, ["refund_payment", "order_refund_info", "order_info"])
    return orders.refund_success_versions(
        orders.paid_refunds(ch), orders.refund_requests(ch), orders.all_order_updates_to(ch, "1006"), dictionary)


def start_refund_successes(source: DataFrame, dictionary: DataFrame, table_path: str, checkpoint_path: str,
                           available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Upsert refund successes by payment id (one folder per micro-batch)."""
    configure(source.sparkSession)

    def write(batch: DataFrame, batch_id: int) -> None:
        keyed.write_batch(batch, table_path, batch_id)

    writer = refund_successes(source, dictionary).writeStream.foreachBatch(write).option(
        "checkpointLocation", checkpoint_path)
    return _trigger(writer, available_now, processing_time).start()


def refund_success_table_at(spark: SparkSession, table_path: str) -> DataFrame:
    """The refund-success table: the last version per payment id."""
    from shoptide.operators import orders

    return orders.latest_refund_successes(spark.read.parquet(table_path))
