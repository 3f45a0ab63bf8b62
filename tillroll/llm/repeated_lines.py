"""Remove lines that repeat an earlier line of the corpus, exactly or nearly.

An exact set-similarity join on the lines' five-word shingles. Shingles have one
order for all lines, and only the first of a line, its prefix, are joined: two
lines with a high Jaccard similarity share one of them. Sizes, places in that
order and 128 bits for each line rule out most remaining pairs while they are
joined, so they are never written.

Shingles follow their hashes, except that those found in very many lines come last. This only
orders shingles and cannot change a result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.storage import broadcast_if_small, cut_lineage

SHINGLE_WORDS = 5
BLANKS = " \t\r\x0b\f"
MIN_PERCENT = 80
# Shingles come last in the order, up to a number of them, if more lines than this have them in their prefixes and are unlike the first such line.
COMMON_LINES = 1_000
MAX_COMMON = 128
# Shingles are shuffled, and texts too large to avoid it, in so many portions, one after the other. Disk is needed for one at a time.
PORTIONS = 4
# Up to so many shingles, about 200 MB on disk, go in one portion.
KEYS_AT_ONCE = 5_000_000
# Line numbers are broadcast up to this size; beyond it the texts are shuffled to them.
BROADCAST_BYTES = 64 << 20


def _split_lines(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line"))


def _shingled(lines: DataFrame) -> DataFrame:
    """``(doc_id, line_no, shingles)`` of all lines, as hashes; blank lines have none.

    Hashes of five words are made from those of two and of four, each from its own column, so
    that every word is hashed once. All words of a shorter line make one shingle. Blank lines are not
    filtered out by their words: Spark would move the filter below the split and split every line twice.
    """
    joined = lambda left, right: F.zip_with(left, right, lambda a, b: F.xxhash64(a, b))
    later = lambda column, by: F.slice(column, F.lit(by + 1), F.size("words"))
    count = F.greatest(F.lit(0), F.size("words") - SHINGLE_WORDS + 1)
    short = F.size("words").between(1, SHINGLE_WORDS - 1)
    # Most lines have single blanks only, which Spark splits much faster than a pattern.
    uneven = reduce(Column.__or__, (F.contains("line", F.lit(space)) for space in ("  ", "\t", "\r", "\x0b", "\f")))
    even = F.when(uneven, F.regexp_replace("line", r"\s+", " ")).otherwise(F.col("line"))
    return (
        lines.withColumn("line", F.lower(F.btrim("line", F.lit(BLANKS))))
        .select("doc_id", "line_no", F.when(F.col("line") != "", F.split(even, " ")).otherwise(F.array()).alias("words"))
        .withColumn("words", F.transform("words", lambda w: F.xxhash64(w)))
        .withColumn("twos", joined("words", later("words", 1)))
        .withColumn("fours", joined("twos", later("twos", 2)))
        .withColumn("shingles", joined("fours", later("words", 4)))
        .withColumn("shingles", F.when(short, F.array(F.xxhash64("words"))).otherwise(F.slice("shingles", F.lit(1), count)))
        .select("doc_id", "line_no", "shingles")
    )


def _prefix(items: str, percent: int) -> Column:
    """The first shingles of a line, of which a similar line has at least one among its own first."""
    return F.slice(items, F.lit(1), (F.size(items) - F.ceil(F.size(items) * percent / 100) + 1).cast("int"))


def _lists(lines: DataFrame, percent: int, wanted: DataFrame | None = None) -> DataFrame:
    """``(key, n_lines, line, head)``: the lines of each shingle, or of those in ``wanted(key)``, that more than one of them has in its prefix.

    ``head`` is the place of the first line of the list, or NULL where that line is not earlier or cannot be similar. Two lines
    that cannot be similar are left out if they are the whole list.
    """
    line = F.struct(F.struct("doc_id", "line_no").alias("first"), "n", (F.col("n") - F.col("at")).alias("left"), "marks0", "marks1")
    same = Window.partitionBy("key")
    head = F.when(_may_match("head", "line", percent), F.col("head.first"))
    keys = lines.select("*", F.posexplode("prefix").alias("at", "key")).select("key", line.alias("line"))
    if wanted is not None:
        keys = keys.join(broadcast_if_small(wanted), "key", "left_semi")

    def portion(i: int, of: int) -> DataFrame:
        return cut_lineage(
            (keys if of == 1 else keys.where(F.pmod("key", F.lit(of)) == i))
            .withColumns({"n_lines": F.count("*").over(same), "head": F.min("line").over(same)})
            .where("n_lines > 1")
            .withColumn("head", head)
            .where("n_lines > 2 or head is not null")
        )

    few = (lines.agg(F.sum(F.size("prefix"))).first()[0] or 0) <= KEYS_AT_ONCE
    of = 1 if few else PORTIONS
    return reduce(DataFrame.union, (portion(i, of) for i in range(of)))


def _may_match(earlier: str, line: str, percent: int) -> Column:
    """Whether ``earlier`` comes first, and sizes, places in the shared list and marks leave room for enough overlap.

    Two lines differ in at least as many shingles as their marks differ in bits. That rules out nearly all dissimilar pairs.
    """
    of = lambda name: (F.col(f"{earlier}.{name}"), F.col(f"{line}.{name}"))
    both = sum(of("n"))
    apart = sum(F.bit_count(x.bitwiseXOR(y)) for x, y in (of("marks0"), of("marks1")))
    before = F.col(f"{earlier}.first") < F.col(f"{line}.first")
    return before & (F.least(*of("left"), *of("n")) * (100 + percent) >= both * percent) & (apart * (100 + percent) <= both * (100 - percent))


def _common(unsettled: DataFrame) -> list[int]:
    """The shingles that most lines of ``unsettled(key)`` share, if they are very many."""
    common = unsettled.groupBy("key").agg(F.count("*").alias("n_lines")).where(F.col("n_lines") > COMMON_LINES)
    return [r["key"] for r in common.orderBy(F.desc("n_lines"), "key").limit(MAX_COMMON).collect()]


def _common_last(docs: DataFrame, lines: DataFrame, common: list[int], percent: int) -> DataFrame:
    """The lists that ``lines`` with a common shingle in the prefix are in once such shingles come last.

    Only these lines get another prefix, so only the lists of its shingles are made again.
    """
    last = F.array(*(F.lit(k) for k in reversed(common))).cast("array<long>")
    hit = F.arrays_overlap("prefix", last)
    items = _items(docs, lines.where(hit).select(F.struct("doc_id", "line_no").alias("first")))
    moved = items.withColumn("items", F.concat(F.array_except(F.sort_array("items"), last), F.array_intersect(last, "items")))
    moved = cut_lineage(moved.select("first.doc_id", "first.line_no", F.size("items").alias("n"), *_marks(), _prefix("items", percent).alias("prefix")))
    wanted = cut_lineage(moved.select(F.explode("prefix").alias("key")).distinct())
    return _lists(lines.where(~hit).select(*moved.columns).union(moved), percent, wanted)


def repeated_lines(docs: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """``(doc_id, line_no)`` of every line that is similar to an earlier one.

    Earlier means a smaller ``doc_id``, or a smaller line number in the same document.
    """
    written = _split_lines(docs).where(F.btrim("line", F.lit(BLANKS)) != "")
    items = _shingled(written).select("doc_id", "line_no", F.sort_array(F.array_distinct("shingles")).alias("items"))
    # A set as small as that can only be similar to an equal one.
    small = F.size("items") * 100 < (F.size("items") + 1) * percent
    prefix = F.when(~small, _prefix("items", percent)).alias("prefix")
    sets = items.select("doc_id", "line_no", F.xxhash64("items").alias("line_set"), F.size("items").alias("n"), *_marks(), prefix)
    # Lines with the same shingles: all but the first are copies, and only the first is compared with others.
    copy = F.rank().over(Window.partitionBy("line_set").orderBy("doc_id", "line_no")) > 1
    lines = cut_lineage(sets.withColumn("copy", copy).drop("line_set").where("copy or prefix is not null"))
    copies = lines.where("copy").select("doc_id", "line_no")
    firsts = lines.where("not copy")

    # The first line of each list settles most of the others; the rest meet all that come before them.
    lists = _lists(firsts, percent)
    near = _near_heads(docs, lists, percent)
    common = _common(_unsettled(lists, near))
    met = []
    if common:
        lists = lists.where(~F.col("key").isin(common))
        moved = _common_last(docs, firsts, common, percent)
        near = near.union(_near_heads(docs, moved, percent))
        met.append(_earlier(moved, near, percent))
    met.append(_earlier(lists, near, percent))
    near = near.union(_similar(docs, reduce(DataFrame.union, met), percent))
    return copies.union(near.select("first.doc_id", "first.line_no"))


def _near_heads(docs: DataFrame, lists: DataFrame, percent: int) -> DataFrame:
    """``first`` of the lines that are similar to the first line of one of their lists."""
    pairs = lists.where("head is not null").select(F.col("head").alias("a"), F.col("line.first").alias("b"))
    return cut_lineage(_similar(docs, pairs, percent))


def _unsettled(lists: DataFrame, near: DataFrame) -> DataFrame:
    """The lines of ``lists`` that have more to meet than the first line and are not in ``near(first)``."""
    return lists.where("n_lines > 2").select("key", "line").join(near, F.col("line.first") == near["first"], "left_anti")


def _earlier(lists: DataFrame, near: DataFrame, percent: int) -> DataFrame:
    """The places ``(a, b)`` of each unsettled line ``b`` and of those before it in its lists that may be similar."""
    others = lists.where("n_lines > 2").select("key", F.col("line").alias("earlier"))
    met = _unsettled(lists, near).join(others, "key").where(_may_match("earlier", "line", percent))
    return met.select(F.col("earlier.first").alias("a"), F.col("line.first").alias("b"))


def _by_document(places: DataFrame) -> tuple[DataFrame, bool]:
    """``(id, numbers)``: the line numbers in ``places(doc_id, line_no)`` of each document, and whether they are small enough to be broadcast."""
    found = cut_lineage(places.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("line_no").alias("numbers")))
    # About 64 bytes for each document and 4 for each line number.
    size = found.agg(F.coalesce(F.sum(F.size("numbers") * 4 + 64), F.lit(0))).first()[0]
    return (F.broadcast(found), True) if size <= BROADCAST_BYTES else (found, False)


def _items(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(first, items)``: the full shingle sets of the lines at the places ``wanted(first)``; only these are split into words."""
    numbers, small = _by_document(wanted.select("first.doc_id", "first.line_no"))

    def portion(i: int, of: int) -> DataFrame:
        own = lambda table, c: table if of == 1 else table.where(F.pmod(F.xxhash64(c), F.lit(of)) == i)
        joined = own(docs, "doc_id").join(own(numbers, "id"), docs["doc_id"].eqNullSafe(numbers["id"]))
        lines = joined.select("doc_id", "numbers", F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line"))
        found = _shingled(lines.where(F.array_contains("numbers", F.col("line_no"))).drop("numbers"))
        return cut_lineage(found.select(F.struct("doc_id", "line_no").alias("first"), F.array_distinct("shingles").alias("items")))

    of = 1 if small else PORTIONS
    return reduce(DataFrame.union, (portion(i, of) for i in range(of)))


def _marks() -> list[Column]:
    """128 bits in two columns, each of which tells whether the line has an odd number of the shingles that share it."""
    bit = lambda s: F.call_function("shiftleft", F.lit(1).cast("long"), s.bitwiseAND(63).cast("int"))
    own = lambda s, half: F.shiftright(s, 6).bitwiseAND(1) == half
    flip = lambda half: lambda marks, s: F.when(own(s, half), marks.bitwiseXOR(bit(s))).otherwise(marks)
    return [F.aggregate("items", F.lit(0).cast("long"), flip(half)).alias(f"marks{half}") for half in (0, 1)]


def _similar(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """``first`` of the later lines of those pairs of places ``(a, b)`` whose full shingle sets are similar enough."""
    pairs = cut_lineage(pairs.distinct())
    items = _items(docs, pairs.select(F.explode(F.array("a", "b")).alias("first")))
    side = lambda name: items.select(F.col("first").alias(name), F.col("items").alias(f"items_{name}"))
    common = F.size(F.array_intersect("items_a", "items_b"))
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where(common * 100 >= (F.size("items_a") + F.size("items_b") - common) * percent)
        .select(F.col("b").alias("first"))
        .distinct()
    )


def remove_repeated_lines(docs: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; rows and other columns stay as they are.

    A line is removed if an earlier line of the corpus has a Jaccard similarity of at
    least ``percent`` % on five-word shingles; case and the amount of white space do
    not count. A line of fewer than five words is removed if an earlier line has the same words.
    Blank lines always stay. A text that loses all its lines becomes empty. A NULL text stays NULL. Documents with a NULL ``doc_id`` come first
    in the order. Rows that share a ``doc_id`` are treated alike: a line number removed from one of
    them is removed from all.
    """
    removed, _ = _by_document(repeated_lines(docs.select("doc_id", "text"), percent))
    joined = docs.select(F.struct("*").alias("doc")).join(removed, F.col("doc.doc_id").eqNullSafe(F.col("id")), "left")
    lines = joined.select("doc", "numbers", F.when(F.col("numbers").isNotNull(), F.split("doc.text", "\n")).alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "numbers")
    text = F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    text = F.when(F.col("lines").isNull(), F.col("doc.text")).otherwise(text)
    return lines.select(*(text.alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns))
