"""Pack texts into training sequences of a fixed length, wasting as little of them as possible.

Best fit, online and in bounded space. A task keeps a fixed number of sequences open. A bitset marks
how much room they have, so the open sequence that a piece fills best is found by one shift. If a
piece fits nowhere and no more sequences may be opened, the fullest is closed.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.bpe import byte_characters
from tillroll.llm.wordhash import text_blocks

LENGTH = 4096
END_ID = 1
OPEN_SEQUENCES = 1024
# Words whose ids a Python worker keeps at hand.
REMEMBERED = 500_000
# Rows of one output batch.
ROWS = 2_048


class WordEncoder:
    """Token ids of texts under a tokenizer that drops white space, so that each word is encoded once.

    Words are parted by ASCII white space, which no token spans. Single Latin words, with or without a full
    stop or comma, go straight to the merges. All others take the library's full path.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.characters = str.maketrans({b: c for b, c in enumerate(byte_characters())})
        # "<|endoftext|>" and the like count only as they are spelled.
        self.marks = [t["content"].encode()[:2] for t in json.loads(tokenizer)["added_tokens"]]
        self.known: dict[bytes, bytes] = {}

    def _latin(self, word: str) -> bytes:
        spelled = word.lower().encode().decode("latin-1").translate(self.characters)
        return np.array([t.id for t in self.tokenizer.model.tokenize(spelled)], "<u4").tobytes()

    def _learn(self, words: list[bytes]) -> None:
        others = []
        for raw in words:
            word = raw.decode("utf-8", "replace")
            end = word[-1] if word[-1] in ".," else ""
            core = word[: len(word) - len(end)]
            if core.isalpha() and max(core) <= "ÿ":
                self.known[raw] = self._latin(core) + (self._latin(end) if end else b"")
            else:
                others.append((raw, word))
        encoded = self.tokenizer.encode_batch_fast([w for _, w in others], add_special_tokens=False)
        for (raw, _), found in zip(others, encoded):
            self.known[raw] = np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text, as little-endian unsigned 32-bit integers."""
        words = [(t if any(m in t for m in self.marks) else t.lower()).split() for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn(list(set().union(*words).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


class Packer:
    """Open sequences by their free space. Pieces are tuples that end with their number of tokens."""

    def __init__(self, length: int, most_open: int | None = None):
        self.length, self.most_open = length, most_open
        self.room = 0  # bit f is set if an open sequence has f tokens of free space
        self.open: dict[int, list[list[tuple]]] = {}
        self.n_open = 0

    def _take(self, free: int) -> list[tuple]:
        sequences = self.open[free]
        found = sequences.pop()
        if not sequences:
            del self.open[free]
            self.room ^= 1 << free
        self.n_open -= 1
        return found

    def add(self, piece: tuple) -> Iterator[list[tuple]]:
        """Place a piece; yields the sequences that this closes."""
        size = piece[-1]
        fitting = self.room >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.n_open == self.most_open:
                yield self._take((self.room & -self.room).bit_length() - 1)
            free, sequence = self.length, []
        sequence.append(piece)
        free -= size
        if not free:
            yield sequence
            return
        self.open.setdefault(free, []).append(sequence)
        self.room |= 1 << free
        self.n_open += 1

    def close(self) -> Iterator[list[tuple]]:
        """All open sequences; their pieces are packed anew, longest first, as none follow."""
        pieces = [p for sequences in self.open.values() for s in sequences for p in s]
        last = Packer(self.length)
        for piece in sorted(pieces, key=lambda p: -p[-1]):
            yield from last.add(piece)
        for sequences in last.open.values():
            yield from sequences


def pack_texts(
    docs: DataFrame, tokenizer_file: str, length: int = LENGTH, end_id: int = END_ID, most_open: int = OPEN_SEQUENCES
) -> DataFrame:
    """``(doc_id, piece, start, length, ids, sequence_id, offset)``: where each piece of ``docs(doc_id, text)`` lies.

    A document is the ids of its text and ``end_id``. It stays whole unless it is longer than ``length``; then it is cut
    into pieces of that length and a shorter last one. ``start`` counts the document's ids before the piece, ``offset`` the
    sequence's. ``ids`` are little-endian unsigned 32-bit integers. A NULL or empty text is ``end_id`` alone. Repeated rows are packed as often
    as they occur; other columns are ignored. ``tokenizer_file`` (JSON, of a kind that drops white space) is read once, where the
    job is started.

    Each task packs the texts it reads and leaves one sequence at most that is under half full. Nothing is shuffled, and a
    task that runs again gives the same rows.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "piece", "start", "ids", "length", "sequence_id", "offset"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def closed(batches):
        encoder, packer = _encoder(tokenizer.value), Packer(length, most_open)
        for batch, texts in text_blocks(batches):
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts)):
                ids += end
                for i, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    yield from packer.add((doc, i, at // 4, part, len(part) // 4))
        yield from packer.close()

    def place(batches):
        first, rows = TaskContext.get().partitionId() << 32, []
        batch = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        for i, sequence in enumerate(closed(batches)):
            offset = 0
            for piece in sequence:
                rows.append((*piece, first + i, offset))
                offset += piece[-1]
            if len(rows) >= ROWS:
                yield batch()
                rows.clear()
        if rows:
            yield batch()

    placed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        place, "doc_id long, piece int, start long, ids binary, length long, sequence_id long, offset long"
    )
    return placed.select("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")
