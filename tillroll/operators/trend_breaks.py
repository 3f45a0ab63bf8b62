"""Weeks where the trend of a store's sales changes, found by optimal segmentation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Weeks over which a change of slope is compared with the sales before it.
QUARTER = 13


class _Lines:
    """Least-squares lines over any stretch of one series, or of several in the rows of ``y``, from running totals."""

    def __init__(self, y: np.ndarray):
        y = np.atleast_2d(y)
        t = np.broadcast_to(np.arange(y.shape[1], dtype=float), y.shape)
        self.totals = np.zeros((5, len(y), y.shape[1] + 1))
        for total, v in zip(self.totals, (t, y, t * t, t * y, y * y)):
            np.cumsum(v, axis=1, out=total[:, 1:])

    def fit(self, series, start, end):
        """Slope, value at week 0, squared error and spread of the weeks from ``start`` up to ``end``."""
        n = end - start
        t, y, tt, ty, yy = self.totals[:, series, end] - self.totals[:, series, start]
        spread = tt - t * t / n
        slope = (ty - t * y / n) / spread
        error = np.maximum(yy - y * y / n - slope * slope * spread, 0)
        return slope, (y - slope * t) / n, error, spread


def _segments(lines: _Lines, n: int | np.ndarray, noise: float | np.ndarray, shortest: int) -> list:
    """Bounds of the stretches whose lines fit best, where each further stretch has to earn its cost.

    With arrays of lengths and noises, a list of such bounds for each series.
    """
    if not np.ndim(n):
        return _segments(lines, np.array([n]), np.array([noise]), shortest)[0]
    cost = (4 * np.log(n) * noise)[:, None]
    series = np.arange(len(n))
    best, previous = np.full((len(n), n.max() + 1), np.inf), np.zeros((len(n), n.max() + 1), int)
    best[:, 0] = 0
    for end in range(shortest, n.max() + 1):
        starts = np.arange(end - shortest + 1)
        total = best[:, starts] + lines.fit(series[:, None], starts, end)[2] + cost
        previous[:, end] = total.argmin(1)
        best[:, end] = total.min(1)
    found = []
    for i, end in enumerate(n.tolist()):
        bounds = [end]
        while bounds[-1]:
            bounds.append(int(previous[i, bounds[-1]]))
        found.append(bounds[::-1])
    return found


def breaks(all_sales: list[np.ndarray], shortest: int, min_score: float, min_change: float) -> list[tuple]:
    """Series, place, slope before, slope after, relative change and score of every change of trend in several series."""
    scales = [np.abs(s).mean() if len(s) else 0.0 for s in all_sales]
    used = [i for i, s in enumerate(all_sales) if len(s) >= 2 * shortest and scales[i] != 0]
    if not used:
        return []
    n = np.array([len(all_sales[i]) for i in used])
    # Shorter series are filled up with zeros, which no stretch of theirs reaches.
    ys = np.zeros((len(used), n.max()))
    for row, i in zip(ys, used):
        row[: len(all_sales[i])] = all_sales[i] / scales[i]
    # Second differences of a line are noise alone. A series without noise gets a thousandth of its level.
    noises = np.array([max(np.median(np.abs(np.diff(y[:k], 2))) / 0.6745, 1e-3) ** 2 / 6 for y, k in zip(ys, n)])
    lines = _Lines(ys)
    found = []
    for row, bounds in enumerate(_segments(lines, n, noises, shortest)):
        y, noise, scale = ys[row], noises[row], scales[used[row]]
        ends = np.array(bounds)
        fits = np.column_stack(lines.fit(row, ends[:-1], ends[1:])).tolist()
        for first, at, end, old_fit, new_fit in zip(bounds, bounds[1:], bounds[2:], fits, fits[1:]):
            (old, old_base, old_error, old_spread), (new, new_base, new_error, new_spread) = old_fit, new_fit
            variance = max((old_error + new_error) / max(end - first - 4, 1), noise)
            score = abs(new - old) / np.sqrt(variance * (1 / old_spread + 1 / new_spread))
            before = abs(y[first:at].mean())
            change = (new - old) * QUARTER / before if before else np.inf * np.sign(new - old)
            if score <= min_score or abs(change) <= min_change:
                continue
            # Where both lines meet, the break is the first week that fits the new one better.
            while at < end - 1 and abs(y[at] - old_base - old * at) <= abs(y[at] - new_base - new * at) + 1e-6:
                at += 1
            found.append((used[row], at, old * scale, new * scale, change, score))
    return found


def trend_breaks(
    sw: DataFrame, shortest: int = 8, min_score: float = 5.0, min_change: float = 0.15
) -> DataFrame:
    """``(store, shift_week, before_slope, after_slope, relative_change, score, direction)``.

    Each store's weekly sales are cut into stretches of at least ``shortest`` weeks, so that straight lines fit
    them best. A row is the first week of a new trend. Slopes are sales a week, and ``relative_change`` is what
    the change of slope adds in a quarter, as a share of the mean before. It must exceed ``min_change``. The
    score is the change of slope divided by its standard error. A step between two levels of the same slope is
    no change of trend. Weeks without sales figures are skipped, and stores with less than two stretches have no
    rows. A task searches the stores of one batch of rows together.
    """
    names = ["store", "shift_week", "before_slope", "after_slope", "relative_change", "score", "direction"]

    def search(weeks: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        sales = np.split(weeks.column("weekly_sales").to_numpy().astype(float), starts[1:])
        found = breaks(sales, shortest, min_score, min_change)
        series, at, old, new, change, score = zip(*found) if found else [()] * 6
        place = pa.array(starts[np.array(series, int)] + np.array(at, int))
        keys = [weeks.column(c).take(place).combine_chunks() for c in ("store", "year_week")]
        keys = [k.combine_chunks() if isinstance(k, pa.ChunkedArray) else k for k in keys]
        numbers = [pa.array(v, pa.float64()) for v in (old, new, change, score)]
        direction = pa.array(["up" if b > a else "down" for a, b in zip(old, new)], pa.string())
        return pa.RecordBatch.from_arrays([*keys, *numbers, direction], names)

    def search_all(batches):
        # The last store of a batch may go on in the next one.
        held = None
        for batch in batches:
            weeks = pa.Table.from_batches([batch])
            weeks = (pa.concat_tables([held, weeks]) if held else weeks).combine_chunks()
            if not len(weeks):
                continue
            store = weeks.column("store").combine_chunks().dictionary_encode("encode")
            store = (store.combine_chunks() if isinstance(store, pa.ChunkedArray) else store).indices.to_numpy()
            starts = np.flatnonzero(np.append(True, store[1:] != store[:-1]))
            if len(starts) > 1:
                yield search(weeks.slice(0, starts[-1]), starts[:-1])
            held = weeks.slice(starts[-1])
        if held:
            yield search(held, np.zeros(1, int))

    store, week = (sw.schema[c].dataType.simpleString() for c in ("store", "year_week"))
    known = sw.select("store", "year_week", "weekly_sales").where("weekly_sales is not null")
    return known.repartition("store").sortWithinPartitions("store", "year_week").mapInArrow(
        search_all,
        f"store {store}, shift_week {week}, before_slope double, after_slope double, "
        "relative_change double, score double, direction string",
    )
