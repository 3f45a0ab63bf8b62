"""Encode texts to token ids with a byte-level BPE rank file, and decode them.

Each distinct pre-token is merged once per block of text. A segment tree over its
byte positions holds the rank of the pair that starts there; its root is the
leftmost pair of the lowest rank. A merge changes three leaves, each in
logarithmic time. Trees of pre-tokens of similar length are updated side by side.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bpe import NO_PAIR, SPLIT, Pairs, read_ranks
from tillroll.llm.wordhash import text_blocks

# Pre-tokens a task remembers, and tree nodes it builds at once.
REMEMBERED = 150_000
NODES = 1 << 20


class Encoder:
    """Token ids of single pre-tokens by the ranks of a rank file."""

    def __init__(self, ranks: dict[bytes, int]):
        self.first = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        merges = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                a, b = ranks.get(token[:i]), ranks.get(token[i:])
                if a is not None and b is not None:
                    merges[a, b] = (rank, rank)
        self.pairs = Pairs(merges)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_ends = np.cumsum([len(t) for t in tokens])
        self.token_sizes = np.diff(self.token_ends, prepend=0)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        words = [SPLIT.findall(t) for t in texts]
        distinct = set().union(*words)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn([w for w in distinct if w not in self.known])
        return [b"".join(map(self.known.__getitem__, w)) for w in words]

    def learn(self, words: list[str]) -> None:
        """Encode pre-tokens and remember them, those of similar length together."""
        coded = sorted(((w, w.encode()) for w in words), key=lambda x: len(x[1]))
        at = 0
        while at < len(coded):
            width = 1 << (len(coded[at][1]) - 1).bit_length()
            end = at
            while end < len(coded) and len(coded[end][1]) <= width and (end == at or (end - at) * width < NODES):
                end += 1
            for (word, _), ids in zip(coded[at:end], self.merge([c for _, c in coded[at:end]], width)):
                self.known[word] = ids
            at = end

    def merge(self, coded: list[bytes], width: int) -> list[bytes]:
        """Merge pairs in pre-tokens of at most ``width`` bytes, a power of two."""
        n = len(coded)
        lengths = np.array([len(c) for c in coded])
        live = np.arange(width) < lengths[:, None]
        symbols = np.zeros((n, width), np.int32)
        symbols[live] = self.first[np.frombuffer(b"".join(coded), np.uint8)]
        after = np.broadcast_to(np.arange(1, width + 1), (n, width)).copy()
        before = after - 2
        # A node is rank and position in one number, so that the smallest is the leftmost best pair.
        nothing = NO_PAIR << 32
        tree = np.full((n, 2 * width), nothing, np.int64)
        if width > 1:
            paired = live[:, 1:]
            ranks, _ = self.pairs.find(symbols[:, :-1][paired], symbols[:, 1:][paired])
            tree[:, width:-1][paired] = (ranks.astype(np.int64) << 32) | np.nonzero(paired)[1]
        level = width
        while level > 1:
            level //= 2
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
        rows = np.arange(n)
        while len(rows := rows[tree[rows, 1] < nothing]):
            at = tree[rows, 1] & 0xFFFFFFFF
            gone = after[rows, at]
            _, symbols[rows, at] = self.pairs.find(symbols[rows, at], symbols[rows, gone])
            live[rows, gone] = False
            following = after[rows, gone]
            after[rows, at] = following
            inner = following < lengths[rows]
            before[rows[inner], following[inner]] = at[inner]
            previous = before[rows, at]
            outer = previous >= 0
            # The leaves of the merged symbol, of the one it took in, and of the one before it.
            leaf_rows = np.concatenate([rows, rows, rows[outer]])
            leaves = np.concatenate([at, gone, previous[outer]])
            rights = np.concatenate([following, np.full(len(rows), width), at[outer]])
            pair = rights < lengths[leaf_rows]
            values = np.full(len(leaves), nothing, np.int64)
            r, p = leaf_rows[pair], leaves[pair]
            ranks, _ = self.pairs.find(symbols[r, p], symbols[r, rights[pair]])
            values[pair] = (ranks.astype(np.int64) << 32) | p
            nodes = leaves + width
            tree[leaf_rows, nodes] = values
            for _ in range(width.bit_length() - 1):
                nodes = nodes >> 1
                tree[leaf_rows, nodes] = np.minimum(tree[leaf_rows, 2 * nodes], tree[leaf_rows, 2 * nodes + 1])
        ids = symbols[live].astype("<u4").tobytes()
        ends = 4 * np.cumsum(live.sum(1))
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that token ids stand for."""
        ids = np.frombuffer(ids, "<u4")
        sizes = self.token_sizes[ids]
        ends = np.cumsum(sizes)
        if not len(ids):
            return b""
        return self.token_bytes[np.arange(ends[-1]) + np.repeat(self.token_ends[ids] - ends, sizes)].tobytes()


@lru_cache(maxsize=1)
def _encoder(rank_file: bytes) -> Encoder:
    return Encoder(read_ranks(rank_file.splitlines()))


def _read(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs(doc_id, text)``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers. Strings that look like
    special tokens are ordinary text. A NULL or empty text has no ids. Repeated rows repeat and
    other columns are ignored. ``rank_file`` is read once, where the job is started.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(_read(rank_file))

    def encode(batches):
        encoder = _encoder(ranks.value)
        for batch, texts in text_blocks(batches):
            ids = encoder.encode([t.decode("utf-8", "replace") for t in texts])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_texts(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``(doc_id, ids, decoded)``: the rows of ``encode_texts`` with the bytes that their ids stand for."""
    ranks = encoded.sparkSession.sparkContext.broadcast(_read(rank_file))

    def decode(batches):
        encoder = _encoder(ranks.value)
        for batch, ids in text_blocks(batches, "ids"):
            decoded = pa.array([encoder.decode(i) for i in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")
