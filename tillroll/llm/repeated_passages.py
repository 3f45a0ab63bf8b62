"""Remove byte strings that occur earlier in the corpus, with a family of suffix arrays.

Every 100-byte string has an *anchor*: of its 16-byte grams the one with the
smallest hash. Equal strings have equal anchors, so only strings around anchors
whose gram occurs twice can repeat, and all copies of a string meet in the task that
its anchor's gram selects. Where one gram is very frequent, the string's second-smallest gram, which all copies
share as well, spreads its strings over many tasks.

There they are taken in document order, in batches. Each batch gets a suffix array of its
string starts. It is scanned against the arrays of earlier batches for matches of full
length and then joins them as a new level. Levels of similar size are merged, so that their
number grows with the logarithm of the text.
"""

from __future__ import annotations

import math
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.packed import pack, schema, unpack
from tillroll.llm.wordhash import mix, text_blocks

LENGTH = 100
GRAM = 16
# Text that one partition takes in.
BYTES_PER_PARTITION = 16 << 20
# Groups of grams that a task takes one after the other, each with levels of its own.
GRAM_GROUPS = 16
# String starts of one batch.
BATCH_STARTS = 1 << 18
# Share of the documents, and bytes at least, in which very frequent grams are sought.
SAMPLED_SHARE = 0.001
SAMPLED_BYTES = 16 << 20

_PRIME = 2**31 - 1


def _home(doc, parts: int):
    """Partition of a document's text. Ids with a common step spread over all partitions."""
    return doc % _PRIME * 1_103_515_245 % _PRIME % parts


def _gram_hashes(data: bytes) -> np.ndarray:
    words = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,))
    return mix(words[:-8] * np.uint64(0x9E3779B97F4A7C15) + mix(words[8:]))


def anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share an anchor: text number, first start, number of starts, gram hash."""
    data = b"".join(texts) + bytes(GRAM)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    starts = np.maximum(sizes - length + 1, 0)
    if not starts.sum():
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    grams = _gram_hashes(data)
    # Hash and place in one number: the smallest is the leftmost gram with the smallest hash.
    key = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    span, width = length - GRAM + 1, 1
    while width < span:
        step = min(width, span - width)
        key = np.minimum(key[:-step], key[step:])
        width += step
    owner = np.repeat(np.arange(len(texts)), starts)
    at = np.arange(len(owner)) + np.repeat(ends - sizes - (np.cumsum(starts) - starts), starts)
    anchor = (key[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
    counts = np.diff(first, append=len(owner))
    return owner[first], at[first] - (ends - sizes)[owner[first]], counts, grams[anchor[first]]


def split_by_second_gram(passage: bytes, gram: int, length: int) -> list[tuple[int, int, int]]:
    """Runs of string starts that share their smallest gram other than ``gram``: first start, number, hash of both."""
    grams = _gram_hashes(passage)
    grams[grams == np.uint64(gram)] = np.uint64(2**64 - 1)
    second = np.lib.stride_tricks.sliding_window_view(grams, length - GRAM + 1).min(1)
    first = np.flatnonzero(np.append(True, second[1:] != second[:-1]))
    both = mix(second[first] ^ mix(np.full(len(first), gram, np.uint64)))
    return list(zip(first.tolist(), np.diff(first, append=len(second)).tolist(), both.tolist()))


def frequent_grams(docs: DataFrame, size: int, length: int) -> set[int]:
    """Grams whose strings would fill a partition on their own, estimated from a sample of ``docs``.

    They only decide where strings are compared, so the estimate can't change a result. There is at most about
    one for each ``BYTES_PER_PARTITION / 4`` bytes of text.
    """
    share = min(1.0, max(SAMPLED_SHARE, SAMPLED_BYTES / max(size, 1)))

    def count(batches):
        for _, texts in text_blocks(batches):
            grams, n = np.unique(anchors(texts, length)[3], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n)], ["gram", "n"])

    sampled = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    counts = sampled.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    many = counts.where(F.col("n") > share * BYTES_PER_PARTITION / (2 * length))
    return {r["gram"] % 2**64 for r in many.select("gram").collect()}


class SuffixLevels:
    """Sorted arrays of the strings seen so far, their sizes falling geometrically."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def add(self, strings: np.ndarray) -> np.ndarray:
        """Which of these strings occurred before, here or in an earlier batch."""
        order = np.argsort(strings, kind="stable")
        suffixes = strings[order]
        known = np.append(False, suffixes[1:] == suffixes[:-1])
        for level in self.levels:
            at = np.minimum(np.searchsorted(level, suffixes), len(level) - 1)
            known |= level[at] == suffixes
        new = suffixes[~known]
        while self.levels and len(self.levels[-1]) <= 2 * len(new):
            new = np.sort(np.concatenate([self.levels.pop(), new]), kind="stable")
        if len(new):
            self.levels.append(new)
        repeated = np.empty(len(strings), bool)
        repeated[order] = known
        return repeated


def _spans(rows: list[tuple[int, int, bytes]], length: int):
    """Document, start and end of all repeated strings among passages in document order."""
    levels, seen, batch, starts = SuffixLevels(), set(), [], 0
    for i, (doc, start, passage) in enumerate(rows):
        if i and (doc, start) == rows[i - 1][:2]:
            continue
        if passage in seen:
            yield doc, start, start + len(passage)
        else:
            seen.add(passage)
            batch.append((doc, start, passage))
            starts += len(passage) - length + 1
        if batch and (starts >= BATCH_STARTS or i == len(rows) - 1):
            yield from _scan(levels, batch, length)
            batch, starts = [], 0
    if batch:
        yield from _scan(levels, batch, length)


def _scan(levels: SuffixLevels, batch: list[tuple[int, int, bytes]], length: int):
    data = b"".join(p for *_, p in batch)
    sizes = np.array([len(p) for *_, p in batch])
    counts = sizes - length + 1
    firsts = np.cumsum(counts) - counts
    at = np.arange(counts.sum()) + np.repeat(np.cumsum(sizes) - sizes - firsts, counts)
    strings = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))[at]
    repeated = levels.add(strings)
    owner = np.repeat(np.arange(len(batch)), counts)
    hits = np.flatnonzero(repeated)
    if not len(hits):
        return
    new = (np.diff(hits, prepend=-2) != 1) | (np.diff(owner[hits], prepend=-1) != 0)
    runs = np.flatnonzero(new)
    lasts = np.append(runs[1:], len(hits)) - 1
    for a, b in zip(hits[runs].tolist(), hits[lasts].tolist()):
        doc, start, _ = batch[owner[a]]
        yield doc, start + a - int(firsts[owner[a]]), start + b - int(firsts[owner[a]]) + length


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row of ``docs(doc_id, text)``.

    Of each text, taken as UTF-8, every byte goes that lies in a string of ``length`` bytes which also starts
    earlier: in a document with a smaller ``doc_id``, or further left in the same one. Strings are judged on
    the input, not on what is left of it. ``kept`` holds the remaining bytes and ``n_spans`` counts the
    removed runs. A NULL text is empty. Rows that share ``doc_id`` and text are one document and get the same
    result. Documents with a NULL ``doc_id`` stay whole and don't count as earlier. Other columns are ignored.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    configured = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(configured, math.ceil(size / BYTES_PER_PARTITION))
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    named = docs.where("doc_id is not null")
    frequent = frequent_grams(named, size, length)

    def find_anchors(batches):
        for batch, texts in text_blocks(batches):
            owner, first, _, grams = anchors(texts, length)
            if not len(owner):
                continue
            docs = batch.column("doc_id").to_numpy()[owner]
            # One occurrence of a gram speaks for the whole block; the others are known to repeat.
            _, one, many = np.unique(grams, return_index=True, return_counts=True)
            times = np.zeros(len(grams), np.uint8)
            times[one] = np.minimum(many, 2)
            part = np.where(times > 0, (grams >> np.uint64(33)) % np.uint64(parts), _home(docs, parts)).astype(np.int64)
            yield pack(part, grams=grams, times=times, docs=docs, starts=first.astype(np.uint32))

    def find_repeats(batches):
        types = {"grams": np.uint64, "times": np.uint8, "docs": np.int64, "starts": np.uint32}
        grams, times, docs, starts = unpack(batches, **types)
        _, group = np.unique(grams, return_inverse=True)
        repeats = (times == 0) | (np.bincount(group, times)[group] > 1) if len(grams) else times > 0
        if repeats.any():
            yield pack(_home(docs[repeats], parts), docs=docs[repeats], starts=starts[repeats])

    def cut_out(texts: pa.Table, repeats: pa.Table) -> pa.Table:
        docs, starts = unpack(repeats.to_batches(), docs=np.int64, starts=np.uint32)
        wanted = set(zip(docs.tolist(), starts.tolist()))
        first: dict[bytes, tuple[int, int]] = {}
        rows = []
        ids = set(docs.tolist())
        for batch, found in text_blocks(texts.sort_by("doc_id").to_batches()):
            names = batch.column("doc_id").to_pylist()
            chosen = [i for i, d in enumerate(names) if d in ids]
            found = [found[i] for i in chosen]
            for i, start, n, gram in zip(*(x.tolist() for x in anchors(found, length))):
                at = (names[chosen[i]], start)
                if at not in wanted:
                    continue
                passage = found[i][start : start + n + length - 1]
                # Texts come in order, so a passage seen before is settled and only its place is sent.
                if first.setdefault(passage, at) != at:
                    rows.append((_home(at[0], parts), 0, *at, len(passage), None))
                    continue
                runs = split_by_second_gram(passage, gram, length) if gram in frequent else [(0, n, gram)]
                for a, count, key in runs:
                    group, part = divmod(key >> 33, parts)
                    string = passage[a : a + count + length - 1]
                    rows.append((part, group % GRAM_GROUPS, at[0], start + a, len(string), string))
        columns = list(zip(*rows)) or [()] * 6
        types = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        names = ["part", "gram_group", "doc", "start", "size", "passage"]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names)

    def scan(batches):
        rows, spans = [], []
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("gram_group", "doc", "start", "size", "passage"))
            for group, doc, start, size, passage in zip(*columns):
                if passage is None:
                    spans.append((doc, start, start + size))
                else:
                    rows.append((group, doc, start, passage))
        rows.sort(key=itemgetter(0, 1, 2))
        # Equal strings are in the same group, so the levels of one group are done with when the next begins.
        for _, members in groupby(rows, key=itemgetter(0)):
            spans += _spans([r[1:] for r in members], length)
        if spans:
            docs, starts, ends = np.array(spans, np.int64).T
            yield pack(_home(docs, parts), docs=docs, starts=starts, ends=ends)

    def remove(texts: pa.Table, spans: pa.Table) -> pa.Table:
        docs, starts, ends = unpack(spans.to_batches(), docs=np.int64, starts=np.int64, ends=np.int64)
        order = np.argsort(docs, kind="stable")
        docs, starts, ends = docs[order], starts[order], ends[order]
        ids = texts.column("doc_id").to_pylist()
        rows = []
        for doc, text in zip(ids, texts.column("text").cast(pa.binary()).to_pylist()):
            text = text or b""
            a, b = (0, 0) if doc is None else np.searchsorted(docs, [doc, doc + 1])
            if a == b:
                rows.append((len(text), 0, 0, text))
                continue
            depth = np.zeros(len(text) + 1, np.int64)
            np.add.at(depth, starts[a:b], 1)
            np.add.at(depth, ends[a:b], -1)
            gone = np.cumsum(depth[:-1]) > 0
            runs = np.count_nonzero(np.diff(gone, prepend=False) & gone)
            rows.append((len(text), int(gone.sum()), runs, np.frombuffer(text, np.uint8)[~gone].tobytes()))
        columns = list(zip(*rows)) or [()] * 4
        types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.table(
            [texts.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )

    repeats = (
        named.mapInArrow(find_anchors, schema("grams", "times", "docs", "starts"))
        .repartitionById(parts, "part")
        .mapInArrow(find_repeats, schema("docs", "starts"))
    )
    # Both steps that need the texts read the same shuffle of them.
    part = F.coalesce(_home(F.pmod("doc_id", F.lit(_PRIME)), parts), F.lit(0)).cast("int")
    texts = docs.withColumn("part", part).groupBy("part")
    passages = texts.cogroup(repeats.groupBy("part")).applyInArrow(
        cut_out, "part int, gram_group int, doc long, start long, size long, passage binary"
    )
    spans = passages.repartitionById(parts, "part").mapInArrow(scan, schema("docs", "starts", "ends"))
    return texts.cogroup(spans.groupBy("part")).applyInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
