"""Find benchmark passages in training documents by exact word windows.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
lower-cased. Every window of 13 consecutive words of a benchmark item is looked
for; a shorter item is one window. The windows are broadcast as a hash set. A
bit table that travels with the plan first discards document windows
whose first, middle and last words do not fit, so that only likely hits are
spelled out and verified against the set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.textcolumns import lookup_array, lower_ascii, without_documents
from tillroll.plans.storage import broadcast_if_small, cut_lineage

WINDOW_WORDS = 13
# The bit table has 64 bits for each window up to this size; with more windows it only discards less.
MAX_BITS = 1 << 20

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """The words in their own case; none for NULL."""
    return F.coalesce(F.array_remove(F.split(text, _BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def _probe(words: Column, start: Column, length: int | Column, bits: int) -> Column:
    """Place in the bit table for a window, from three of its words."""
    length = F.lit(length)
    at = lambda i: F.lower(F.get(words, (start + i).cast("int")))
    return F.pmod(F.xxhash64(length.cast("int"), at(F.lit(0)), at(F.floor(length / 2)), at(length - 1)), F.lit(bits))


def _spelled(words: Column, start: Column, length: int | Column) -> Column:
    return lower_ascii(F.array_join(F.slice(words, start + 1, length), " "))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``(spelled, length, probe words, items)``: each distinct window with the items it comes from."""
    return (
        benchmark.select("item_id", _words(F.col("text")).alias("words"))
        .where(F.size("words") > 0)
        .withColumn("length", F.least(F.lit(window), F.size("words")))
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length"))))
        .select(
            _spelled(F.col("words"), F.col("start"), F.col("length")).alias("spelled"),
            "length",
            "item_id",
        )
        .groupBy("spelled", "length")
        .agg(F.collect_set("item_id").alias("items"))
    )


def _bit_table(windows: DataFrame, bits: int) -> Column:
    spelled = F.split("spelled", " ")
    probe = _probe(spelled, F.lit(0), F.col("length"), bits)
    rows = (
        windows.select(probe.alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("mask"))
        .collect()
    )
    table = [0] * (bits // 64)
    for r in rows:
        table[r["word"]] = r["mask"]
    return lookup_array(table)


def _likely(words: Column, length: int, table: Column, bits: int) -> Column:
    """The windows of ``length`` words that the bit table does not rule out; NULL for fewer words."""

    def passes(start: Column) -> Column:
        bit = _probe(words, start, length, bits)
        return F.getbit(F.get(table, F.shiftright(bit, 6).cast("int")), bit.bitwiseAND(63).cast("int")) == 1

    def spell(start: Column) -> Column:
        return F.struct(
            start.alias("start"), F.lit(length).alias("length"), _spelled(words, start, length).alias("spelled")
        )

    starts = F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length))
    return F.transform(F.filter(starts, passes), spell)


def contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, min_share: int = 20
) -> DataFrame:
    """One row for each document, with the share of its words that lies in benchmark windows.

    Returns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated, digest``. A document
    is contaminated if at least one in ``min_share`` of its words is hit. A NULL or empty text has
    no words and no hits; an empty benchmark hits nothing. Rows with equal ``doc_id`` and
    text are returned once. A NULL ``item_id`` hits words but is not counted as an item.
    Other columns are ignored.
    """
    windows = cut_lineage(benchmark_windows(benchmark, window))
    known = windows.groupBy("length").count().collect()  # at most ``window`` rows
    total = sum(r["count"] for r in known)
    bits = min(MAX_BITS, 1 << max(6, (64 * total).bit_length()))
    table = _bit_table(windows, bits)

    none = F.array().cast("array<struct<start: int, length: int, spelled: string>>")
    likely = [none] + [F.coalesce(_likely(F.col("words"), r["length"], table, bits), none) for r in known]
    found = (
        docs.select("doc_id", F.xxhash64("text").alias("digest"), _words(F.col("text")).alias("words"))
        .select("doc_id", "digest", F.size("words").alias("n_words"), F.concat(*likely).alias("likely"))
        .select("doc_id", "digest", "n_words", F.explode_outer("likely").alias("at"))
        .select("doc_id", "digest", "n_words", "at.*")
        .join(broadcast_if_small(windows), ["spelled", "length"], "left")
        .groupBy("doc_id", "digest", "n_words")
        .agg(
            F.array_sort(
                F.collect_set(F.when(F.col("items").isNotNull(), F.struct("start", "length")))
            ).alias("hits"),
            F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        )
    )
    # Windows overlap, so each one adds only the words beyond the end of those before it.
    covered = F.aggregate(
        "hits",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda s, x: F.struct(
            F.greatest(s["end"], x["start"] + x["length"]).alias("end"),
            (s["n"] + F.greatest(F.lit(0), x["start"] + x["length"] - F.greatest(s["end"], x["start"]))).alias("n"),
        ),
        lambda s: s["n"],
    )
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        F.col("n_words").cast("long"),
        covered.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        "digest",
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        "items_sha256",
        ((F.col("n_hit") > 0) & (F.col("n_hit") * min_share >= F.col("n_words"))).alias("contaminated"),
        "digest",
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated documents; all other rows and columns stay as they are."""
    found = contamination(docs.select("doc_id", "text"), benchmark).where("contaminated")
    return without_documents(docs, found.selectExpr("doc_id as id", "digest"))
