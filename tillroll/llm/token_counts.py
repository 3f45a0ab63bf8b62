"""Count the tokens of texts under a byte-level BPE tokenizer file.

Distinct pre-tokens of a block of text are merged together: their symbols lie one
after the other in flat arrays. In each step every pre-token applies its pair of
lowest rank, wherever it occurs, until no pair is left. The surviving symbols are
the tokens.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bpe import NO_PAIR, SPLIT, Pairs, byte_characters
from tillroll.llm.wordhash import text_blocks

REMEMBERED = 500_000
# Symbols merged at once.
SYMBOLS = 1 << 20


class Counter:
    """Numbers of tokens by the merges of a tokenizer file."""

    def __init__(self, tokenizer: dict):
        vocabulary = tokenizer["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in tokenizer["model"]["merges"]]
        self.first = np.array([vocabulary[c] for c in byte_characters()], np.int64)
        self.pairs = Pairs(
            {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(merges)}
        )
        added = sorted((t["content"] for t in tokenizer["added_tokens"]), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, added))) if added else None
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text. An added token, such as an end mark, counts as one wherever it stands."""
        parts = [self.added.split(t) if self.added else [t] for t in texts]
        words = [[w for x in p for w in SPLIT.findall(x)] for p in parts]
        distinct = set().union(*words)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn([w for w in distinct if w not in self.known])
        return [sum(map(self.known.__getitem__, w)) + len(p) - 1 for w, p in zip(words, parts)]

    def learn(self, words: list[str]) -> None:
        """Count pre-tokens and remember them."""
        coded = [w.encode() for w in words]
        first = size = 0
        for i, c in enumerate(coded):
            size += len(c)
            if size >= SYMBOLS or i == len(coded) - 1:
                self.known.update(zip(words[first : i + 1], self.merge(coded[first : i + 1]).tolist()))
                first, size = i + 1, 0

    def merge(self, coded: list[bytes]) -> np.ndarray:
        """The number of symbols that survive in each pre-token."""
        sizes = np.array([len(c) for c in coded])
        counts = np.zeros(len(coded), np.int64)
        symbols = self.first[np.frombuffer(b"".join(coded), np.uint8)]
        owner = np.repeat(np.arange(len(coded)), sizes)
        ranks, merged = self._ranks(symbols, owner)
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lengths = np.diff(starts, append=len(owner))
            best = np.minimum.reduceat(ranks, starts)
            done = best == NO_PAIR
            counts[owner[starts[done]]] = lengths[done]
            open_ = np.repeat(~done, lengths)
            chosen = (open_ & (ranks == np.repeat(best, lengths)))[open_]
            symbols, owner, ranks, merged = symbols[open_], owner[open_], ranks[open_], merged[open_]
            # Of pairs that overlap, as in "aaa", every second one counts from the left.
            at = np.flatnonzero(chosen)
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            place = np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))
            at = at[place % 2 == 0]
            symbols[at] = merged[at]
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            stale = np.zeros(len(symbols), bool)
            stale[at] = True
            symbols, owner, ranks, merged, stale = (x[kept] for x in (symbols, owner, ranks, merged, stale))
            stale[:-1] |= stale[1:]
            again = np.flatnonzero(stale)
            ranks[again], merged[again] = self._ranks(symbols, owner, again)
        return counts

    def _ranks(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray | None = None):
        """Rank and merged symbol of the pairs that start at ``at``, or everywhere."""
        at = np.arange(len(symbols)) if at is None else at
        following = np.minimum(at + 1, len(symbols) - 1)
        ranks, merged = self.pairs.find(symbols[at], symbols[following])
        inside = (owner[at] == owner[following]) & (following > at)
        return np.where(inside, ranks, NO_PAIR), merged


@lru_cache(maxsize=1)
def _counter(tokenizer: str) -> Counter:
    return Counter(json.loads(tokenizer))


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row of ``docs(doc_id, text)``.

    A NULL or empty text has none of either. Repeated rows repeat and other columns are ignored.
    ``tokenizer_file`` (JSON) is read once, where the job is started.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches):
        counter = _counter(tokenizer.value)
        for batch, texts in text_blocks(batches):
            tokens = counter.count([t.decode("utf-8", "replace") for t in texts])
            columns = [batch.column("doc_id"), pa.array([len(t) for t in texts], pa.int64()), pa.array(tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long"
    )
