"""Effects of promotions and holidays on sales, estimated together with a level for every store and every day."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EFFECTS = ("promo", "school_holiday", "state_holiday")
# Shares of a flag's variation below which stores and dates are taken to explain all of it.
TOLERANCE = 1e-9


def fit_input(panel: DataFrame) -> DataFrame:
    """``(store, date, log_sales, promo, school_holiday, state_holiday)`` of the open days with sales and known flags."""
    known = F.col("promo").isin(0, 1) & F.col("school_holiday").isin(0, 1)
    holiday = F.coalesce(F.col("state_holiday").isin("a", "b", "c"), F.lit(False))
    return panel.where((F.col("open") == 1) & (F.col("sales") > 0) & known).select(
        "store",
        "date",
        F.log(F.col("sales").cast("double")).alias("log_sales"),
        F.col("promo").cast("double"),
        F.col("school_holiday").cast("double"),
        holiday.cast("double").alias("state_holiday"),
    )


def _products(days: DataFrame, dates: list) -> np.ndarray:
    """Sums of products of all columns of the fit, each measured from its store's mean.

    The columns are one for each date, the three flags and the logarithm of sales. The columns of dates are never written out:
    for a store with ``n`` days their products are 1 at each of its days, less ``1 / n`` at each pair of them. Each task adds up
    its own stores, as many at a time as a batch has. The sums then travel by matrix row and are added there, so that only the
    final matrix, whose size the calendar bounds, reaches the driver.
    """
    n_dates = len(dates)
    size = n_dates + len(EFFECTS) + 1
    calendar = days.sparkSession.sparkContext.broadcast(np.array(dates, "datetime64[D]"))
    values = [*EFFECTS, "log_sales"]

    def add_stores(batches):
        total = np.zeros((size, size))
        by_date, cross, rest = total[:n_dates, :n_dates], total[:n_dates, n_dates:], total[n_dates:, n_dates:]

        def add(rows):
            stores = rows.column("store").to_numpy()
            starts = np.flatnonzero(np.append(True, stores[1:] != stores[:-1]))
            counts = np.diff(np.append(starts, len(stores)))
            store = np.repeat(np.arange(len(starts)), counts)
            place = np.searchsorted(calendar.value, rows.column("date").to_numpy())
            known = np.column_stack([rows.column(c).to_numpy() for c in values])
            known -= (np.add.reduceat(known, starts) / counts[:, None])[store]
            open_days = np.zeros((len(starts), n_dates))
            open_days[store, place] = 1 / np.sqrt(counts[store])
            by_date[...] -= open_days.T @ open_days
            by_date[np.diag_indices(n_dates)] += np.bincount(place, minlength=n_dates)
            sums = np.column_stack([np.bincount(place, column, n_dates) for column in known.T])
            cross[...] += sums
            total[n_dates:, :n_dates] += sums.T
            rest[...] += known.T @ known

        # The last store of a batch may go on in the next one.
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = (pa.concat_tables([held, rows]) if held else rows).combine_chunks()
            if not len(rows):
                continue
            stores = rows.column("store").to_numpy()
            last = int(np.searchsorted(stores, stores[-1]))
            if last:
                add(rows.slice(0, last))
            held = rows.slice(last)
        if held:
            add(held)
            yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array([r.tobytes() for r in total])], ["line", "sums"])

    def add_tasks(batches):
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, sums in zip(batch.column("line").to_pylist(), batch.column("sums").to_pylist()):
                found[line] = found.get(line, 0) + np.frombuffer(sums)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int32()), pa.array([r.tobytes() for r in found.values()])], ["line", "sums"])

    summed = (
        days.repartition("store")
        .sortWithinPartitions("store", "date")
        .mapInArrow(add_stores, "line int, sums binary")
        .repartition("line")
        .mapInArrow(add_tasks, "line int, sums binary")
    )
    matrix = np.zeros((size, size))
    for row in summed.collect():
        matrix[row["line"]] = np.frombuffer(row["sums"])
    return matrix


def _coefficients(matrix: np.ndarray, n_dates: int) -> list[float | None]:
    """Least-squares coefficients of the flags, None where stores, dates and the other flags leave them open."""
    k = len(EFFECTS)
    by_date, cross, rest = matrix[:n_dates, :n_dates], matrix[:n_dates, n_dates:], matrix[n_dates:, n_dates:]
    rest = rest - cross.T @ np.linalg.pinv(by_date, rcond=1e-10, hermitian=True) @ cross
    scale = np.sqrt(np.maximum(np.diag(matrix)[n_dates : n_dates + k], 1e-300))
    values, vectors = np.linalg.eigh(rest[:k, :k] / np.outer(scale, scale))
    firm = values > TOLERANCE
    found = (vectors[:, firm] / values[firm]) @ vectors[:, firm].T @ (rest[:k, k] / scale) / scale
    loose = np.abs(vectors[:, ~firm]).max(1, initial=0) > 1e-6
    return [None if open_ else float(c) for c, open_ in zip(found, loose)]


def joint_effects(days: DataFrame) -> DataFrame:
    """``(effect, flagged_days, coefficient, pct_effect)``: one row for each flag of ``days``, as ``fit_input`` gives them.

    ``coefficient`` is the flag's in the least-squares fit of the logarithm of sales on the three flags, a level for each store and a level
    for each date; ``pct_effect`` is the change of sales in percent that it stands for. Both are NULL if the data don't determine them, as
    for a holiday that all stores share. ``flagged_days`` counts rows with the flag. Scaling the sales of a store or a date changes nothing.
    """
    dates = [r["date"] for r in days.select("date").distinct().orderBy("date").collect()]  # the calendar bounds them
    counts = days.agg(*(F.coalesce(F.sum(e), F.lit(0)).cast("long").alias(e) for e in EFFECTS)).first()
    found = _coefficients(_products(days, dates), len(dates)) if dates else [None] * len(EFFECTS)
    rows = [(e, counts[e], c, None if c is None else float(100 * np.expm1(c))) for e, c in zip(EFFECTS, found)]
    return days.sparkSession.createDataFrame(rows, "effect string, flagged_days long, coefficient double, pct_effect double")
