"""Approximate nearest neighbours by cosine, with collision-counting hashing.

Vectors are scaled to length one and projected on random directions. Each block of vectors
keeps one sorted array for every direction. A search opens a window around the query's
own place in each array and counts in how many windows a vector lies. Vectors with
enough collisions are verified on the original values. The windows widen in steps
(virtual rehashing) until they are as wide as the distance of the last neighbour wanted,
where a nearer vector would have collided often enough with high probability.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROJECTIONS = 96
# Share of windows in which a vector must lie. At a distance equal to half a window, 68 % are expected.
MIN_COLLISIONS = 0.60
FIRST_HALF_WINDOW = 0.05
GROWTH = 1.25
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 1_024
# Blocks of queries that one task takes to a block of vectors, whose arrays it builds once.
QUERY_BLOCKS_PER_TASK = 64
MAX_TASKS = 20_000


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding, dims)`` without NULL or zero vectors and those with NULL or non-finite values."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    values = F.col("embedding").cast("array<double>")
    return (
        vectors.select(F.col("vec_id").cast("long"), values.alias("embedding"))
        .where(F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0))
        .withColumn("dims", F.size("embedding"))
    )


@lru_cache(maxsize=4)
def _directions(dims: int) -> np.ndarray:
    return np.random.default_rng(5).standard_normal((dims, PROJECTIONS))


def _blocks(vectors: DataFrame, size: int, count: int) -> DataFrame:
    """Vectors packed into blocks of about ``size`` rows, each of one dimension and with one row for each id."""
    blocks = max(1, math.ceil(count / size))

    def pack(table: pa.Table) -> pa.Table:
        values = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        ids = table.column("vec_id").to_numpy()
        values = values.reshape(len(ids), -1)
        # All rows of an id lie in one block. The first of them by value stays.
        order = np.lexsort((*values.T[::-1], ids)) if len(np.unique(ids)) < len(ids) else np.arange(len(ids))
        chosen = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
        ids, values = ids[chosen], values[chosen]
        return pa.table(
            {
                "dims": table.column("dims").slice(0, 1),
                "block": table.column("block").slice(0, 1),
                "ids": pa.array([ids.tobytes()], pa.binary()),
                "vectors": pa.array([values.tobytes()], pa.binary()),
            }
        )

    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    return dealt.groupBy("dims", "block").applyInArrow(pack, "dims int, block long, ids binary, vectors binary")


class _Index:
    """One block of vectors with its sorted arrays."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.lengths = np.sqrt((vectors * vectors).sum(1))
        places = (vectors / self.lengths[:, None]) @ _directions(vectors.shape[1])
        # The arrays lie one after the other, far enough apart to be searched as one.
        self.shift = np.arange(PROJECTIONS) * 4 * (np.abs(places).max() + 1)
        order = np.argsort(places, axis=0, kind="stable")
        self.order = order.T.astype(np.int32).ravel()
        self.places = (np.take_along_axis(places, order, 0).T + self.shift[:, None]).ravel()

    def search(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, float]]:
        """The ``k`` nearest vectors found, nearest first, ties to the smaller id."""
        length = np.sqrt((query * query).sum())
        centres = (query / length) @ _directions(len(query)) + self.shift
        n = len(self.ids)
        first = np.arange(PROJECTIONS) * n
        collisions = np.zeros(n, np.int32)
        scores = np.full(n, -np.inf)
        verified = self.ids == query_id
        others = n - int(verified.sum())
        low = high = np.clip(np.searchsorted(self.places, centres), first, first + n)
        half = FIRST_HALF_WINDOW
        while True:
            lower = np.clip(np.searchsorted(self.places, centres - half), first, low)
            upper = np.clip(np.searchsorted(self.places, centres + half, "right"), high, first + n)
            ends = zip(np.append(lower, high).tolist(), np.append(low, upper).tolist())
            new = [self.order[a:b] for a, b in ends]
            collisions += np.bincount(np.concatenate(new), minlength=n).astype(np.int32)
            low, high = lower, upper
            found = np.flatnonzero((collisions >= MIN_COLLISIONS * PROJECTIONS) & ~verified)
            scores[found] = (self.vectors[found] * query).sum(1) / (self.lengths[found] * length)
            verified[found] = True
            seen = np.flatnonzero(scores > -np.inf)
            if len(seen) == others:
                break
            if len(seen) >= k:
                last = np.partition(scores[seen], len(seen) - k)[len(seen) - k]
                if half * half >= 2 - 2 * last:
                    break
            half *= GROWTH
        best = seen[np.lexsort((self.ids[seen], -scores[seen]))[:k]]
        return list(zip(self.ids[best].tolist(), scores[best].tolist()))


def _meetings(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """Blocks of vectors, each followed by blocks of queries to search in it.

    Every pair of a vector block and a run of query blocks has a ``place``, and every place a task of its own
    (up to ``MAX_TASKS``; beyond, tasks take several places one after the other).
    """
    n_vectors, n_queries = vectors.count(), queries.count()
    blocks = max(1, math.ceil(n_vectors / BLOCK_VECTORS))
    runs = max(1, math.ceil(n_queries / (BLOCK_QUERIES * QUERY_BLOCKS_PER_TASK)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    index = _blocks(vectors, BLOCK_VECTORS, n_vectors).withColumn("run", every(runs))
    asked = (
        _blocks(queries, BLOCK_QUERIES, n_queries)
        .withColumn("run", F.col("block") % runs)
        .withColumn("block", every(blocks))
    )
    both = index.withColumn("is_query", F.lit(False)).unionByName(asked.withColumn("is_query", F.lit(True)))
    tasks = min(blocks * runs, MAX_TASKS)
    return (
        both.withColumn("place", F.col("block") * runs + F.col("run"))
        .repartitionById(tasks, (F.col("place") % tasks).cast("int"))
        .sortWithinPartitions("place", "dims", "is_query")
        .select("place", "dims", "is_query", "ids", "vectors")
    )


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query its ``k`` nearest vectors found, by largest cosine.

    Both tables have ``vec_id`` and ``embedding``. A query never finds the row with its own ``vec_id``, and
    finds only vectors of its own dimension. With fewer than ``k`` of them all are returned; equal scores are
    ranked by ``vec_id``. Vectors that are NULL, all zero or hold NULL or non-finite values take no part.
    Of rows that share ``vec_id`` and dimension, one takes part: the first by its values. No neighbour is named
    twice. Other columns are ignored. Blocks of queries meet blocks of vectors, so no task sees a whole table.
    """

    def search(batches):
        place, block = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                ids = np.frombuffer(row["ids"], np.int64)
                values = np.frombuffer(row["vectors"], np.float64).reshape(-1, row["dims"])
                if not row["is_query"]:
                    place, block = (row["place"], row["dims"]), _Index(ids, values)
                elif place == (row["place"], row["dims"]):
                    rows = [(q, v, s) for q, x in zip(ids.tolist(), values) for v, s in block.search(q, x, k)]
                    columns = list(zip(*rows)) or [(), (), ()]
                    types = (pa.int64(), pa.int64(), pa.float64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, types)], ["query_id", "vec_id", "score"]
                    )

    found = _meetings(usable(vectors), usable(queries)).mapInArrow(search, "query_id long, vec_id long, score double")
    # Each block sends at most k rows for a query. Both steps share one shuffle.
    scores = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = scores.groupBy("query_id").agg(
        F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k).alias("best")
    )
    return best.select("query_id", F.posexplode("best").alias("rank", "at")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "at.vec_id", (-F.col("at.far")).alias("score")
    )
