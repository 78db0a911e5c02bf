"""Fuzzy deduplication of lines by MinHash, with column expressions only.

A line is the set of its character shingles: the windows of 5 characters that begin at
each of its characters.  Twelve keys, each of the five next hashes from a twelfth of their
range on, are the line's signature; lines as similar as 0.8 share at least one key in 99 of
100 cases.  Lines that share a key are compared by the exact Jaccard similarity of their
sets, and distributed union-find joins the links.

Lines with the same key are first compared with the same four of them, chosen by different
orders, and not each with each.  Where that leaves the lines of a key in several groups,
the links between the groups are found exactly.  Before two texts are compared, small
sketches of their sets rule out most pairs that cannot be similar enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptide.llm.common import ROW, WORD, numbered, set_apart, stage
from shoptide.llm.components import connected_components

SIMILARITY = 0.8
WINDOW = 5  # a shorter line is one shingle
# The range of hashes is cut into bands; a band's key is the first five hashes from its start on.
BANDS = 12
BAND_STARTS = [(i << 32) // BANDS - (1 << 31) for i in range(BANDS)]
SMALLEST = 5
KEY_BITS = 40  # of a band's key; its other bytes are zero, which a shuffle compresses, and chance matches only cost a comparison
TASK_LINES = 4096  # lines whose texts one task sketches, about
PLACE_BITS = 1 << 27  # size of the bitmap of places


def _place() -> Column:
    """A hash of where a line stands."""
    return F.xxhash64("id", "doc_id", "line_no")


def shingles(line: Column) -> Column:
    """The distinct hashed shingles of a line.

    The line is encoded with four bytes to a character, so that a window is cut out at once wherever it begins.
    """
    def hashes(b):
        starts = F.sequence(F.lit(1), F.greatest(F.octet_length(b) - 4 * WINDOW + 1, F.lit(1)), F.lit(4))
        return F.transform(starts, lambda i: F.hash(F.substring(b, i, F.lit(4 * WINDOW))))

    # An array of one makes the encoded line a variable; as a column it would be encoded again for every window.
    return F.array_distinct(F.transform(F.array(F.encode(F.lower(line), "UTF-32")), hashes)[0])


def _keys(lines: DataFrame) -> DataFrame:
    """The band keys of each ``line`` as ``id`` and ``band``; copies of a line repeat them.

    The starts of the bands, sorted in among the hashes as marks, tell how many hashes come
    before each band.  After the largest hash comes the smallest again, so that every key is full.
    """
    marks, few = F.array(*[F.lit(b) for b in BAND_STARTS]), F.least(F.lit(SMALLEST), F.size("marked") - len(BAND_STARTS))
    key = lambda i, b: F.shiftrightunsigned(F.xxhash64(F.slice("s", F.array_position("marked", F.lit(b)).cast("int") - i, few)), 64 - KEY_BITS)
    # Each step is a column of its own, so that it is worked out once and not for every band.
    return (lines.select("id", shingles(F.col("line")).alias("s"))
            .select("id", F.sort_array("s").alias("s"), F.sort_array(F.concat("s", marks)).alias("marked"))
            .select("id", "marked", F.concat("s", F.slice("s", 1, SMALLEST)).alias("s"))
            .select("id", F.array_distinct(F.array(*[key(i, b) for i, b in enumerate(BAND_STARTS)])).alias("bands"))
            # An inner explode would have the keys worked out once more, to filter by their number.
            .select("id", F.explode_outer("bands").alias("band")))


def _leaders() -> Column:
    """Up to four of the lines with one key, each the first in another order."""
    orders = [F.col("id"), -F.shiftright("id", 1), F.xxhash64("id"), F.xxhash64("id", F.lit(1))]
    return F.array_distinct(F.array(*[F.min_by("id", o) for o in orders]))


def _lines(df: DataFrame, doc_id: str, text: str, row: Column) -> DataFrame:
    """Lines with a word: ``row``, ``doc_id``, ``line_no`` from 0, ``line`` and its hash ``id``."""
    return (df.select(row.alias("row"), F.col(f"`{doc_id}`").alias("doc_id"), F.posexplode(F.split(F.col(f"`{text}`"), "\n")).alias("line_no", "line"))
            .where(F.col("line").rlike(WORD)).withColumn("id", F.xxhash64("line")))


def _texts(lines: DataFrame, places: DataFrame, tasks: int) -> DataFrame:
    """``id`` and ``line`` of the lines at ``places``, and of a few others, dealt over so many tasks.

    A broadcast bitmap of the places sorts out most other lines before any text is shuffled.
    """
    word, bit = lambda c: F.shiftright(F.col(c).bitwiseAND(F.lit(PLACE_BITS - 1)), 6).alias("word"), "cast(place & 63 as int)"
    bitmap = places.groupBy(word("place")).agg(F.bit_or(F.expr(f"shiftleft(1L, {bit})")).alias("bits"))
    return (lines.select("id", "line", _place().alias("place")).withColumn("word", word("place")).join(F.broadcast(bitmap), "word")
            .where(F.expr(f"getbit(bits, {bit}) = 1")).select("id", "line").repartition(tasks, "id").dropDuplicates(["id"]))


def _sketched(texts: DataFrame) -> DataFrame:
    """``id``, the number ``n`` of a line's shingles and ``bits``, a sketch of their set.

    Each shingle flips one bit, in the word of its hash's band.  Two sketches thus differ in
    no more bits than there are shingles that only one of the lines has.
    """
    marks = F.array(*[F.lit(b) for b in BAND_STARTS])
    at = F.array(*[F.array_position("marked", F.lit(b)).cast("int") for b in BAND_STARTS], F.size("marked") + 1)
    flipped = "transform(sequence(0, size(at) - 2), i -> aggregate(slice(marked, at[i], at[i + 1] - at[i]), 0L, (w, x) -> w ^ shiftleft(1L, x & 63)))"
    return (texts.select("id", shingles(F.col("line")).alias("s"))
            .select("id", F.size("s").alias("n"), F.sort_array(F.concat("s", marks)).alias("marked"))
            .select("id", "n", "marked", at.alias("at")).select("id", "n", F.expr(flipped).alias("bits")))


def _may_match(x: str, y: str, similarity: float) -> Column:
    """False only for lines that their numbers of shingles and sketches show to be less similar."""
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    bits = [F.bit_count(F.get(f"{x}.bits", F.lit(i)).bitwiseXOR(F.get(f"{y}.bits", F.lit(i)))) for i in range(BANDS)]
    differing = sum(bits[1:], bits[0])
    return ((F.least(n, m) >= similarity * F.greatest(n, m) - 1e-6)
            & (differing * (1 + similarity) <= (n + m) * (1 - similarity) + 1e-6))


def _candidates(pairs: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` that their sketches leave open."""
    sketch = lambda side, name: sketches.select(F.col("id").alias(side), F.struct("n", "bits").alias(name))
    return pairs.join(sketch("a", "x"), "a").join(sketch("b", "y"), "b").where(_may_match("x", "y", similarity)).select("a", "b")


def _verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets of shingles are similar enough.

    Texts travel to the pairs, as they take far less room than the sets.
    """
    both = (pairs.select("a", "b").join(texts.select(F.col("id").alias("a"), F.col("line").alias("x")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("line").alias("y")), "b")
            .select("a", "b", shingles(F.col("x")).alias("x"), shingles(F.col("y")).alias("y"))
            .select("a", "b", F.size("x").alias("n"), F.size("y").alias("m"), F.size(F.array_intersect("x", "y")).alias("shared")))
    return both.where(F.col("shared") >= similarity * (F.col("n") + F.col("m") - F.col("shared"))).select("a", "b")


def _between_groups(keys: DataFrame, groups: DataFrame, texts: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a``, ``b`` that are similar, of lines that share a band key but are in different groups.

    Only pairs that their sketches leave open are compared.  The largest group of a key
    meets the lines of the others, but never itself, so many near copies of one line cost little.
    """
    members = keys.join(groups, F.col("id") == F.col("node"), "left").select("band", "id", F.coalesce("component", "id").alias("group"))
    # Of two lines that have not been compared, neither is a leader.
    sizes = members.groupBy("band", "group").agg(F.count("*").alias("size"))
    open_ = (sizes.groupBy("band").agg(F.sum("size").alias("lines"), F.count("*").alias("groups"), F.max_by("group", F.struct("size", "group")).alias("main"))
             .where((F.col("groups") > 1) & (F.col("lines") > 5)).select("band", "main"))
    lines = stage(members.join(open_, "band").join(sketches, "id")
                  .select("band", "id", "group", (F.col("group") == F.col("main")).alias("main"), "n", "bits"), "open-lines")
    once = F.expr("l.group <> r.group and (r.main or l.id < r.id)")
    pairs = (lines.where("not main").alias("l").join(lines.alias("r"), F.expr("l.band = r.band") & once & _may_match("l", "r", similarity))
             .select(F.greatest("l.id", "r.id").alias("a"), F.least("l.id", "r.id").alias("b")).distinct())
    return _verified(pairs, texts, similarity)


def line_groups(df: DataFrame, similarity: float = SIMILARITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every line that has a word, with the first line of its group and whether it is ``kept``.

    Columns: ``doc_id``, ``line_no`` (from 0), ``first_doc_id``, ``first_line_no`` and
    ``kept``, which is true for the first line by (doc_id, line_no) only; a null doc_id
    comes before all others.  Null, empty and blank texts have no such lines.  Rows that
    share a doc_id are documents of their own, in any order.
    """
    return _grouped(df, similarity, doc_id, text, F.monotonically_increasing_id()).drop("row")


def _grouped(df: DataFrame, similarity: float, doc_id: str, text: str, row: Column) -> DataFrame:
    """``line_groups`` with each line's ``row``."""
    lines = stage(_lines(df, doc_id, text, row).drop("line"), "lines")
    of_band = Window.partitionBy("band")
    # Most keys belong to one line only; they are dropped where the keys first meet.
    keys = stage(_keys(_lines(df, doc_id, text, row)).withColumn("shared", F.min("id").over(of_band) < F.max("id").over(of_band))
                 .where("shared").select("band", "id").distinct(), "line-keys")
    leaders = keys.groupBy("band").agg(_leaders().alias("leaders"))
    pairs = stage(keys.join(leaders, "band").select(F.col("id").alias("a"), F.explode("leaders").alias("b")).where("a <> b")
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "line-pairs")

    places = lines.join(keys.select("id").distinct(), "id").groupBy("id").agg(F.min(_place()).alias("place"))
    tasks = keys.select("id").distinct().count() // TASK_LINES + 1
    texts = stage(_texts(_lines(df, doc_id, text, row), places, tasks), "line-texts")
    sketches = stage(_sketched(texts), "line-sketches")

    groups = connected_components(_verified(_candidates(pairs, sketches, similarity), texts, similarity))
    more = stage(_between_groups(keys, groups, texts, sketches, similarity), "more-links")
    if not more.isEmpty():
        groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    named = lines.select("row", "doc_id", "line_no", "id").join(groups, F.col("id") == F.col("node"), "left").select(
        "row", "doc_id", "line_no", F.coalesce("component", "id").alias("group"))
    order = F.struct("doc_id", "row", "line_no")
    first = named.groupBy("group").agg(F.min(order).alias("first"))
    return named.join(first, "group").select(
        "row", "doc_id", "line_no", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line_no").alias("first_line_no"),
        order.eqNullSafe(F.col("first")).alias("kept"))


def drop_repeated_lines(df: DataFrame, similarity: float = SIMILARITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with only the first line of each group left in ``text``.

    Blank lines stay.  Every row and all other columns are kept, also where no line is left.
    """
    named, doc_id, text = set_apart(df, doc_id, text)
    rows = numbered(named)
    gone = (_grouped(rows, similarity, doc_id, text, F.col(ROW)).where("not kept").groupBy("row")
            .agg(F.collect_set("line_no").alias("_gone")))
    lines = F.split(text, "\n")

    def left(x):
        places = F.array_except(F.sequence(F.lit(0), F.size(x) - 1), F.col("_gone"))
        return F.array_join(F.transform(places, lambda i: F.get(x, i)), "\n")

    cut = F.when(F.col("_gone").isNull(), F.col(text)).otherwise(F.transform(F.array(lines), left)[0])
    return rows.join(gone, F.col(ROW) == F.col("row"), "left").select(
        *[cut.alias(c) if c == text else c for c in named.columns]).toDF(*df.columns)
