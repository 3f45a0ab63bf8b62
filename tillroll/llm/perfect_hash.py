"""A minimal perfect hash: n distinct keys get the slots 0 to n - 1, found without a search."""

from __future__ import annotations

import numpy as np

from tillroll.llm.wordhash import mix


class PerfectHash:
    """Slots for distinct 64-bit keys.

    Keys that are alone in their cell of the first bitmap get its slots in order. The others go on to the next bitmap,
    until none is left. A key that was not among them gets some slot or -1, so callers compare what lies there.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        given = 0
        while len(keys):
            cells = self._cells(keys, len(self.levels), 2 * len(keys))
            alone = np.bincount(cells, minlength=2 * len(keys)) == 1
            self.levels.append((alone, given + np.cumsum(alone) - 1))
            given += int(alone.sum())
            keys = keys[~alone[cells]]

    @staticmethod
    def _cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        return (mix(keys + seed) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1)
        open_ = np.arange(len(keys))
        for level, (alone, slots) in enumerate(self.levels):
            cells = self._cells(keys[open_], level, len(alone))
            hit = alone[cells]
            found[open_[hit]] = slots[cells[hit]]
            open_ = open_[~hit]
        return found
