"""The history of every store day through deliveries and corrections."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources.panel import CORRECTABLE, KEY


def store_day_history(store_days: DataFrame, corrections: DataFrame) -> DataFrame:
    """Spans of time over which a store day's figures in the current panel stayed the same.

    A span runs from ``valid_from`` up to, but not including, ``valid_to``, which is NULL for
    figures that still hold. Reports as of a past moment read the spans that contain it. A correction
    that comes before the first delivery takes effect with that delivery.

    Deliveries and corrections of the same moment are reduced to one row before the shuffle, so
    repeated copies cost no more than one.
    """
    keyed = F.col("store").isNotNull() & F.col("date").isNotNull()
    delivered = (
        store_days.filter(keyed & F.col("loaded_at").isNotNull())
        .groupBy(*KEY, F.col("loaded_at").alias("at"))
        .agg(F.max(F.struct("batch_id", *CORRECTABLE)).alias("version"))
    )
    corrected = (
        corrections.filter(keyed & F.col("corrected_at").isNotNull())
        .groupBy(*KEY, F.col("corrected_at").alias("at"))
        .agg(*(F.max_by(c, F.when(F.col(c).isNotNull(), F.col("correction_id"))).alias(c) for c in CORRECTABLE))
    )
    events = (
        delivered.unionByName(corrected, allowMissingColumns=True)
        .groupBy(*KEY, "at")
        .agg(F.max("version").alias("version"), *(F.max(c).alias(c) for c in CORRECTABLE))
    )
    day = Window.partitionBy(*KEY).orderBy("at")
    so_far = day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = lambda c: F.last(c, ignorenulls=True).over(so_far)
    states = events.select(
        *KEY, "at", latest("version").alias("version"), *(latest(c).alias(c) for c in CORRECTABLE)
    ).filter(F.col("version").isNotNull())
    figures = F.struct(*(F.coalesce(F.col(c), F.col("version").getField(c)).alias(c) for c in CORRECTABLE))
    states = states.select(*KEY, "at", figures.alias("figures"))
    return (
        states.withColumn("before", F.lag("figures").over(day))
        .filter(~F.col("figures").eqNullSafe(F.col("before")))
        .select(*KEY, F.col("at").alias("valid_from"), F.lead("at").over(day).alias("valid_to"), "figures.*")
    )


def write_history(spark: SparkSession, history: DataFrame, path: str) -> DataFrame:
    """Write a new version of the history table under ``path`` and return it."""
    version = f"{path}/version={uuid.uuid4().hex}"
    history.write.parquet(version)
    return spark.read.parquet(version)
