"""Send numpy arrays between tasks as one row for each target partition."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa


def pack(part: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each value of ``part``, with its share of every column as bytes."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    ends = np.append(starts[1:], len(part))
    arrays = [pa.array(part[starts], pa.int32())]
    for values in columns.values():
        values = values[order]
        arrays.append(pa.array([values[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, ["part", *columns])


def unpack(batches: Iterable[pa.RecordBatch], **types: type) -> list[np.ndarray]:
    """The named columns of all packed rows, joined."""
    found = {name: [np.zeros(0, kind)] for name, kind in types.items()}
    for batch in batches:
        for name, kind in types.items():
            found[name] += [np.frombuffer(v, kind) for v in batch.column(name).to_pylist()]
    return [np.concatenate(v) for v in found.values()]


def schema(*columns: str) -> str:
    """Spark schema of packed rows."""
    return ", ".join(["part int", *(f"{c} binary" for c in columns)])
