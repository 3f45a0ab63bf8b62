"""Exact global positions, n-tiles and dense ranks without a single-task sort.

``F.ntile(n).over(Window.orderBy(x))`` moves every row into one task. The
number of series (stores, or any entity) grows with the data, so these helpers
compute the same exact answer in a distributed way:

1. range-partition the rows on the sort key (Spark samples the key to pick
   balanced boundaries) and sort within each partition;
2. number rows inside each partition and count rows per partition;
3. add to each row the number of rows in all earlier partitions.

Step 3 needs one tiny table (one row per partition, with the running count
and the total), which is broadcast: its size is the partition count, known
before the job runs. The numbered rows are
checkpointed into the shared checkpoint folder first, so both uses of them see
the same rows even if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.storage import cut_lineage


def global_position(
    df: DataFrame, order: list[Column], name: str = "position", total: str | None = None
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in the total order ``order``.

    ``order`` must be a total order (end it with a unique key), so the result is
    deterministic. With ``total``, also add the row count under that name.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    numbered = cut_lineage(numbered)
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid")) - F.col("_cnt")).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy()).alias("_row_total"),
    )
    local_index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    out = numbered.join(F.broadcast(offsets), "_pid").withColumn(
        name, F.col("_offset") + local_index + 1
    )
    if total is not None:
        out = out.withColumn(total, F.col("_row_total"))
    return out.drop("_pid", "_mid", "_offset", "_row_total")


def ntile_from_position(position: Column, total: Column, n: int) -> Column:
    """Spark's ``ntile(n)`` bucket for a 1-based position among ``total`` rows.

    Buckets differ in size by at most one, larger ones first (10 rows -> 4, 3, 3).
    """
    q = F.floor(total / n)
    r = total - q * n
    big = r * (q + 1)
    first = F.floor((position - 1) / (q + 1)) + 1
    rest = r + F.floor((position - big - 1) / F.greatest(q, F.lit(1))) + 1
    return F.when(position <= big, first).otherwise(rest).cast("int")


def exact_ntile(df: DataFrame, order: list[Column], n: int, name: str) -> DataFrame:
    """Add an exact ``ntile(n)`` column over the global order ``order``."""
    pos = global_position(df, order, "_pos", total="_total")
    return pos.withColumn(name, ntile_from_position(F.col("_pos"), F.col("_total"), n)).drop(
        "_pos", "_total"
    )


def exact_dense_ranks(df: DataFrame, value: str, desc_name: str, asc_name: str) -> DataFrame:
    """Add dense ranks of ``value`` in both directions (equal values share a rank).

    The distinct values are positioned once; the descending rank is
    ``distinct_count + 1 - ascending rank``. NULL values get NULL ranks.
    """
    values = df.select(value).filter(F.col(value).isNotNull()).distinct()
    pos = global_position(values, [F.col(value).asc()], "_asc", total="_d")
    ranks = pos.select(
        value,
        F.col("_asc").cast("int").alias(asc_name),
        (F.col("_d") + 1 - F.col("_asc")).cast("int").alias(desc_name),
    )
    return df.join(ranks, value, "left")
