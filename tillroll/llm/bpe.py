"""Shared parts of the byte-pair encoders: how texts are split, and pair ranks as arrays."""

from __future__ import annotations

import base64
from collections.abc import Iterable

import numpy as np
import regex

# Contractions, words, numbers, other signs and white space, each with at most one leading space.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
NO_PAIR = np.iinfo(np.int32).max


def read_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: a base64 token and its rank on each line."""
    pairs = (line.split() for line in lines)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    moved = {b: 256 + i for i, b in enumerate(others)}
    return [chr(moved.get(b, b)) for b in range(256)]


class Pairs:
    """Which pairs of symbols merge: rank and merged symbol, looked up for whole arrays."""

    def __init__(self, merges: dict[tuple[int, int], tuple[int, int]]):
        keys = np.array([(a << 32) | b for a, b in merges], np.int64)
        order = np.argsort(keys)
        values = np.array(list(merges.values()), np.int32).reshape(-1, 2)
        self.keys = np.append(keys[order], -1)
        self.ranks, self.merged = np.vstack([values[order], [[NO_PAIR, 0]]]).T.astype(np.int32)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (``NO_PAIR`` if the two don't merge) and merged symbol of each pair."""
        key = (left.astype(np.int64) << 32) | right
        at = np.searchsorted(self.keys[:-1], key)
        at = np.where(self.keys[at] == key, at, len(self.keys) - 1)
        return self.ranks[at], self.merged[at]
