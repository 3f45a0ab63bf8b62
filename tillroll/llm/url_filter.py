"""Allow or block web addresses: host rules first, then a classifier for addresses without a rule.

The classifier is a logistic regression on hashed character n-grams of host and
path. It learns from a small table of labelled addresses.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.textcolumns import lower_ascii
from tillroll.plans.storage import cut_lineage

# Verdict, host and path of each rule. A rule also fits the host's subdomains.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

NGRAM_SIZES = (3, 4)
FEATURES = 1 << 15
MAX_LABELLED = 20_000

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty for NULL or without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, _URL, i), F.lit(""))
    return lower_ascii(part(1)), part(2)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; NULL if none does.

    ``rules`` is a short list, as each rule becomes an expression.
    """
    fits = [
        F.when(
            ((host == h) | host.endswith(f".{h}")) & path.startswith(p),
            F.struct(F.lit(len(h + p)).alias("length"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")),
        )
        for v, h, p in rules
    ]
    return F.greatest(*fits, *fits[:1])


def _cut(text: Column, size: int, kind: str) -> Column:
    """All substrings of ``size`` characters, each with ``kind`` before it."""
    starts = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - size + 1))
    cut = F.transform(starts, lambda i: F.concat(F.lit(kind), F.substring(text, i, F.lit(size))))
    return F.coalesce(cut, F.array().cast("array<string>"))


def _ngrams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path; marks at both ends and a letter keep their places apart."""
    marked = {"h": F.concat(F.lit("^"), host, F.lit("$")), "p": F.concat(F.lit("^"), path, F.lit("$"))}
    return F.concat(*(_cut(text, n, kind) for kind, text in marked.items() for n in NGRAM_SIZES))


def _features(urls: DataFrame) -> DataFrame:
    grams = urls.withColumn("grams", _ngrams(F.col("host"), F.col("path")))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(grams)


def train(labelled: DataFrame, max_rows: int = MAX_LABELLED):
    """Fit the classifier on ``labelled(host, path, block)``; ``None`` if there are no such rows.

    If the table has more than ``max_rows`` rows, those with the smallest hashes are used.
    """
    rows = cut_lineage(
        labelled.select("host", "path", F.col("block").cast("double").alias("label"))
        .orderBy(F.xxhash64("host", "path"), "host", "path")
        .limit(max_rows)
    )
    if rows.isEmpty():
        return None
    return LogisticRegression(maxIter=20, regParam=0.001).fit(_features(rows))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages(page_id, url)``.

    ``verdict`` is ``allow`` or ``block``. It comes from the longest rule that fits, and from the
    classifier where ``rule`` is NULL. Without a ``labelled(url, block)`` table the classifier learns from
    the pages that rules decide. With nothing to learn from it allows. NULL, empty and malformed
    addresses have an empty host and path. Other columns are ignored and repeated rows repeat.
    """

    def parts(table: DataFrame, *columns: str) -> DataFrame:
        host, path = host_and_path(F.col("url"))
        return table.select(*columns, host.alias("host"), path.alias("path"))

    judged = parts(pages, "page_id").withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        known = judged.where("found is not null").withColumn("block", F.col("found.verdict") == "block")
    else:
        known = parts(labelled, "block").where("block is not null")
    model = train(known)
    if model is None:
        guessed, guess = judged, F.lit("allow")
    else:
        model.setPredictionCol("blocked")
        guessed, guess = model.transform(_features(judged)), F.when(F.col("blocked") == 1, "block").otherwise("allow")
    return guessed.select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", guess).alias("verdict"),
    )
