"""Group spelling variants: words of a corpus that are one edit apart, and the common form that each stands for.

Words are cut into short segments. One edit changes a single segment, so two near words agree in all others, and words meet
in small groups that differ in one segment only. A group is a sorted list, which every word of it scans: the rows of
the edit matrix, three cells wide, are reused as far as neighbours in the list share their beginning, and
all words are skipped whose shared beginning is more than one edit away.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.wordhash import text_blocks
from tillroll.plans.storage import cut_lineage

# Basic Latin letters and the letters of Latin-1, with the two signs among them.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LENGTH = 6
MIN_COUNT = 5
# A word's form must be so many times as frequent.
RATIO = 5
SEGMENT = 3
# Different words that a task counts before it sends them on.
WORDS_HELD = 1 << 20


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)``: words of at least ``min_length`` letters that occur at least ``min_count`` times in ``docs(text)``.

    Words are runs of Latin letters; only A-Z are lower-cased. NULL texts have none.
    """

    def send(counts: Counter):
        words = [(w, n) for w, n in counts.items() if len(w) >= min_length]
        counts.clear()
        if words:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*words)], ["word", "n"])

    def count(batches):
        counts: Counter = Counter()
        for _, texts in text_blocks(batches):
            for text in texts:
                counts.update(WORD.findall(text.lower().decode("utf-8", "replace")))
            if len(counts) > WORDS_HELD:
                yield from send(counts)
        yield from send(counts)

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _segments(length: int) -> list[tuple[int, int]]:
    """Where the segments of a word of this length begin and end; the last may be longer."""
    starts = range(0, max(1, length - SEGMENT + 1), SEGMENT)
    return [(a, b) for a, b in zip(starts, [*starts[1:], length])]


def _meetings(words: DataFrame) -> DataFrame:
    """``(length, place, rest, middle, n)``: each word without one segment, among words of its length and of one letter less."""

    def cut(batches):
        for batch in batches:
            rows = []
            for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()):
                for length in (len(word), len(word) - 1):
                    more = len(word) - length
                    for place, (a, b) in enumerate(_segments(length) if length else ()):
                        rows.append((length, place, word[:a] + word[b + more :], word[a : b + more], n))
            types = [pa.int32(), pa.int32(), pa.string(), pa.string(), pa.int64()]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["length", "place", "rest", "middle", "n"]
            )

    return words.select("word", "n").mapInArrow(cut, "length int, place int, rest string, middle string, n long")


def shared_beginnings(words: list[str]) -> list[int]:
    """How many letters each word of a sorted list shares with the one before; 0 for the first."""
    shared = [0]
    for a, b in zip(words, words[1:]):
        n = 0
        for x, y in zip(a, b):
            if x != y:
                break
            n += 1
        shared.append(n)
    return shared


def near(query: str, words: list[str], shared: list[int]) -> list[int]:
    """Places in the sorted list ``words`` of those exactly one edit from ``query``."""
    found, size = [], len(query)
    # Cells of each row: the beginning of the word against the query's beginnings of one letter less, as many and one more.
    rows = [(2, 0, 1)]
    dead = size + 3  # words that share so many letters with the last one are skipped
    for i, word in enumerate(words):
        if shared[i] >= dead:
            continue
        dead = size + 3
        del rows[shared[i] + 1 :]
        less, same, more = rows[-1]
        for d in range(len(rows) - 1, len(word)):
            letter = word[d]
            less, same, more = (
                min(less + (not 0 < d <= size or letter != query[d - 1]), same + 1),
                same + (d >= size or letter != query[d]),
                more + (d + 1 >= size or letter != query[d + 1]),
            )
            same = min(same, less + 1, rows[-1][2] + 1)
            more = min(more, same + 1)
            if less > 1 and same > 1 and more > 1:
                dead = d + 1
                break
            rows.append((less, same, more))
        else:
            gap = size - len(word)
            if -1 <= gap <= 1 and (less, same, more)[gap + 1] == 1:
                found.append(i)
    return found


def _group(length: int, place: int, rest: str, members: list[tuple[str, int]]):
    """``(word, n_near, form_n, form)`` for all words of one group that have near words there."""
    if len(members) < 2:
        return
    segments = _segments(length)
    start, end = segments[place]
    middles = [m for m, _ in members]
    shared = shared_beginnings(middles)
    spelled = [rest[:start] + m + rest[start:] for m in middles]
    best: dict[int, list] = {}
    for i, middle in enumerate(middles):
        if len(middle) != end - start:
            continue
        for j in near(middle, middles, shared):
            longer = len(middles[j]) > len(middle)
            # An added letter can fit several segments; the last one counts.
            if longer and middles[j].startswith(middle) and place < len(segments) - 1:
                continue
            for a, b in ((i, j), (j, i)) if longer else ((i, j),):
                row = best.setdefault(a, [0, 0, ""])
                row[0] += 1
                if (-members[b][1], spelled[b]) < (-row[1], row[2]):
                    row[1:] = members[b][1], spelled[b]
    for i, row in best.items():
        yield (spelled[i], *row)


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, nearest, nearest_n)`` for the words of ``words(word, n)`` that have one exactly one edit away.

    An edit inserts, deletes or replaces one letter. ``nearest`` is the most frequent of them; of equal ones the first in order.
    """
    names = ["word", "n_near", "nearest_n", "nearest"]

    def scan(batches):
        group, members = None, []
        for batch in batches:
            found = []
            columns = (batch.column(c).to_pylist() for c in ("length", "place", "rest", "middle", "n"))
            for length, place, rest, middle, n in zip(*columns):
                if (length, place, rest) != group:
                    if members:
                        found += _group(*group, members)
                    group, members = (length, place, rest), []
                members.append((middle, n))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names)
        if members and (found := list(_group(*group, members))):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names)

    key = ["length", "place", "rest"]
    found = (
        _meetings(words)
        .repartition(*key)
        .sortWithinPartitions(*key, "middle")
        .mapInArrow(scan, "word string, n_near long, nearest_n long, nearest string")
    )
    first = F.min(F.struct((-F.col("nearest_n")).alias("n"), "nearest"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("first")).select(
        "word", "n_near", "first.nearest", (-F.col("first.n")).alias("nearest_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for ``forms(word, form)``: where the forms of forms lead. Each step doubles the distance."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        stepped = cut_lineage(roots.join(beyond, "root", "left"))
        if stepped.where("beyond is not null").isEmpty():
            return roots
        roots = stepped.select("word", F.coalesce("beyond", "root").alias("root"))


def spelling_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """``(word, n, form, form_n, root, n_near)`` for every row of ``words(word, n)``, as ``word_counts`` gives them.

    ``form`` is the most frequent word one edit away, if that is at least ``ratio`` times as frequent; else it is NULL and the word
    stands for itself. ``root`` is the form's form and so on, the word itself if it has none. ``n_near`` counts all words one edit
    away. Words must be distinct and not NULL; an empty table gives an empty one.
    """
    words = cut_lineage(words.select("word", "n"))
    frequent = F.col("nearest_n") >= ratio * F.col("n")
    found = cut_lineage(
        words.join(near_words(words), "word", "left").select(
            "word",
            "n",
            F.when(frequent, F.col("nearest")).alias("form"),
            F.when(frequent, F.col("nearest_n")).alias("form_n"),
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        )
    )
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "n", "form", "form_n", F.coalesce("root", "word").alias("root"), "n_near"
    )
