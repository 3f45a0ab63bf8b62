"""Identify the language of texts word by word, with character n-grams for unseen words.

A known word scores by its log frequency in each language. An unseen word falls
back to its longest character n-grams that are known, from five characters down to one.
The model comes from a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.textcolumns import without_documents
from tillroll.llm.wordhash import text_blocks
from tillroll.plans.storage import cut_lineage

UNKNOWN = "und"
# Labelled documents to learn from; of more, a share of each language is chosen by a hash of the text.
MAX_TRAINING_DOCS = 20_000
# Words and n-grams of the model. Every language chooses as many of them, those it uses most.
MAX_WORDS = 50_000
MAX_GRAMS = 50_000
GRAM_SIZES = (5, 4, 3, 2, 1)
REMEMBERED = 200_000

_LETTERS = regex.compile(r"\p{L}+")


def _grams(word: str, size: int) -> list[str]:
    marked = f"<{word}>" if size > 1 else word
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


def _word_counts(labelled: DataFrame) -> DataFrame:
    """``(lang, item, n)``: how often each word occurs in the texts of each language."""

    def count(batches):
        for batch, texts in text_blocks(batches):
            seen: Counter = Counter()
            for lang, text in zip(batch.column("lang").to_pylist(), texts):
                seen.update((lang, word) for word in _LETTERS.findall(text.decode("utf-8", "replace").lower()))
            if seen:
                langs, words = zip(*seen)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(langs), pa.array(words), pa.array(seen.values(), pa.int64())], ["lang", "item", "n"]
                )

    counted = labelled.select("lang", "text").mapInArrow(count, "lang string, item string, n long")
    return counted.groupBy("lang", "item").agg(F.sum("n").alias("n"))


def _counts(labelled: DataFrame) -> DataFrame:
    """``(lang, kind, item, n)``: how often each word (kind 0) and n-gram (kind is its size) occurs.

    Each distinct word is cut into n-grams once for each language, not once for each place where it occurs.
    """
    words = cut_lineage(_word_counts(labelled))

    def cut(size: int):
        word = F.concat(F.lit("<"), "item", F.lit(">")) if size > 1 else F.col("item")
        starts = F.when(F.length(word) >= size, F.sequence(F.lit(1), F.length(word) - size + 1))
        gram = lambda i: F.struct(F.lit(size).alias("kind"), F.substring(word, i, F.lit(size)).alias("item"))
        return F.coalesce(F.transform(starts, gram), F.array().cast("array<struct<kind: int, item: string>>"))

    grams = words.select("lang", F.explode(F.concat(*map(cut, GRAM_SIZES))).alias("gram"), "n")
    grams = grams.groupBy("lang", "gram.kind", "gram.item").agg(F.sum("n").alias("n"))
    return words.select("lang", F.lit(0).alias("kind"), "item", "n").union(grams)


class Model:
    """Log frequencies of words and n-grams in each language; what a language lacks has the same one in all."""

    def __init__(self, languages: list[str], totals: dict, counts: list[tuple[str, int, str, int]]):
        self.languages = languages
        at = {lang: i for i, lang in enumerate(languages)}
        found: dict[tuple[int, str], np.ndarray] = {}
        for lang, kind, item, n in counts:
            found.setdefault((kind, item), np.zeros(len(languages)))[at[lang]] = n
        kinds = {k: np.array([totals.get((lang, k), 0) for lang in languages]) for k in (0, *GRAM_SIZES)}
        self.scores = {
            key: np.log(n / np.maximum(kinds[key[0]], 1) + 0.1 / (kinds[key[0]].max() + 1.0)) for key, n in found.items()
        }

    def word(self, word: str) -> np.ndarray:
        """Score of one word in each language; zeros if nothing of it is known."""
        if (known := self.scores.get((0, word))) is not None:
            return known
        for size in GRAM_SIZES:
            grams = [s for g in _grams(word, size) if (s := self.scores.get((size, g))) is not None]
            if grams:
                return np.mean(grams, axis=0)
        return np.zeros(len(self.languages))


def _bounded(labelled: DataFrame, max_docs: int) -> DataFrame:
    """About ``max_docs`` rows, as many of each language; one with fewer keeps them all and leaves its room to the others."""
    counts = [(r["lang"], r["count"]) for r in labelled.groupBy("lang").count().collect()]
    if sum(n for _, n in counts) <= max_docs:
        return labelled
    room, shares = max_docs, []
    for i, (lang, n) in enumerate(sorted(counts, key=lambda c: c[1])):
        taken = min(n, room / (len(counts) - i))
        room -= taken
        shares.append((lang, taken / n))
    shares = labelled.sparkSession.createDataFrame(shares, "lang string, share double")
    chosen = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share") * 1_000_000
    return labelled.join(F.broadcast(shares), "lang").where(chosen)


def train(labelled: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> Model:
    """Learn from ``labelled(text, lang)``; rows without text or language do not count.

    Of more than ``max_docs`` rows, about that many are used, with an equal part for each language.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = cut_lineage(_counts(_bounded(labelled, max_docs)))
    sums = counts.groupBy("lang", "kind").agg(F.sum("n").alias("total"))
    totals = {(r["lang"], r["kind"]): r["total"] for r in sums.collect()}
    languages = len({lang for lang, _ in totals})
    if not totals:
        return Model([], {}, [])
    kept = []
    for kinds, most in (("kind = 0", MAX_WORDS), ("kind > 0", MAX_GRAMS)):
        of_kind = counts.where(kinds)
        by_use = Window.partitionBy("lang").orderBy(F.desc("n"), "kind", "item")
        ranked = of_kind.withColumn("rank", F.row_number().over(by_use))
        chosen = ranked.where(F.col("rank") <= max(1, most // languages)).select("kind", "item").distinct()
        # A chosen item keeps its counts in all languages, also in those that did not choose it.
        common = of_kind.join(chosen, ["kind", "item"], "left_semi")
        kept += [tuple(r) for r in common.select("lang", "kind", "item", "n").collect()]
    return Model(sorted({lang for lang, _ in totals}), totals, kept)


class _Judge:
    """Language and confidence of whole texts, with the scores of recent words at hand."""

    def __init__(self, model: Model):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((1024, max(1, len(self.model.languages))))

    def judge(self, text: str) -> tuple[str, float]:
        words = _LETTERS.findall(text.lower())
        if not words or not self.model.languages:
            return UNKNOWN, 0.0
        if len(self.rows) > REMEMBERED:
            self.forget()
        for word in set(words):
            if word not in self.rows:
                row = self.rows[word] = len(self.rows)
                if row == len(self.scores):
                    self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
                self.scores[row] = self.model.word(word)
        total = self.scores[list(map(self.rows.__getitem__, words))].sum(0)
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, digest, lang_pred, score)`` for every row of ``docs(doc_id, text)``.

    ``score`` is the probability of the language among all learned ones, from 0 to 1. A text that is NULL
    or has no letter gets ``und`` and 0, and so does every text if nothing was learned; ties go to
    the language that comes first by name. Only the text is used. Repeated rows repeat, and ``digest`` tells
    apart rows that share an id but not a text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches):
        judge = _Judge(shared.value)
        for batch, texts in text_blocks(batches):
            found = [judge.judge(t.decode("utf-8", "replace")) for t in texts]
            languages, scores = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("digest"), pa.array(languages), pa.array(scores)],
                ["doc_id", "digest", "lang_pred", "score"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("digest"), "text")
    return rows.mapInArrow(judge, "doc_id long, digest long, lang_pred string, score double")


def remove_unidentified(docs: DataFrame, model: Model, min_score: float = 0.5) -> DataFrame:
    """``docs`` without texts that have no letters or no language more likely than ``min_score``.

    If nothing was learned, only texts without letters go.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rejected = identify(docs, model).where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < min_score))
    return without_documents(docs, rejected.selectExpr("doc_id as id", "digest"))
