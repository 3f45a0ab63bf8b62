"""64-bit hashes of words and word shingles, computed with numpy over whole blocks of text.

A task reads its documents as Arrow batches. ``text_blocks`` regroups them into
blocks of a few megabytes, so that a task's memory does not depend on the batch
size, and ``block_words`` hashes every word of a block without a Python loop
over words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
# Words longer than this are hashed one by one with BLAKE2.
LONG_WORD = 512

_BYTE_KEYS = np.random.PCG64(11).random_raw(256)
_PLACE_KEYS = np.random.PCG64(12).random_raw(LONG_WORD) | np.uint64(1)
_SHINGLE_KEYS = np.random.PCG64(13).random_raw(64) | np.uint64(1)

# Space and the control characters tab to carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, 9, 10, 11, 12, 13]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_blocks(
    batches: Iterable[pa.RecordBatch], text: str = "text", block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches whose texts hold about ``block_bytes`` each, with the texts as UTF-8.

    A NULL text becomes empty bytes. A single longer text forms its own block.
    """
    for batch in batches:
        column = batch.column(text).cast(pa.binary())
        sizes = pc.fill_null(pc.binary_length(column), 0).to_pylist()
        first = size = 0
        for i, n in enumerate([*sizes, block_bytes + 1]):
            if i > first and size + n > block_bytes:
                yield batch.slice(first, i - first), [t or b"" for t in column.slice(first, i - first).to_pylist()]
                first, size = i, 0
            size += n


def block_words(texts: list[bytes], separator: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and where each text's words start.

    ``separator`` marks the byte values that part words. A-Z are lower-cased.
    The second array has one entry more than there are texts.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    data = _LOWER[data]
    gap = separator[data]
    edges = np.flatnonzero(np.diff(gap, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    text_starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    bounds = np.searchsorted(starts, text_starts)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    lengths = ends - starts
    inside = data[~gap]
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(inside)) - np.repeat(first, lengths)
    keyed = _BYTE_KEYS[inside] * _PLACE_KEYS[place % LONG_WORD]
    hashes = mix(np.add.reduceat(keyed, first) + lengths.astype(np.uint64))
    for i in np.flatnonzero(lengths > LONG_WORD):
        digest = hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes, bounds


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles of one text.

    A shorter text has one shingle, its whole word sequence. No words, no shingles.
    """
    if not len(words):
        return words
    width = min(size, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total += words[i : len(words) - width + 1 + i] * _SHINGLE_KEYS[i]
    return np.unique(mix(total))
