"""Approximate aggregates with stated error bounds, for very large groups.

Both use mergeable sketches built by Spark itself, so partial results from
each task are combined without moving raw rows, and a skewed group (one large
district) costs one small sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import iso_week

# HLL sketch size: 2^14 registers give a relative standard error near 0.8%,
# so a 5% bound sits about six standard errors out. Small sets are counted
# exactly because the sketch keeps a list of hashes until it fills up.
HLL_LG_K = 14

# percentile_approx accuracy: rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_active_stores(panel: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct trading stores and exact open store days per district and month."""
    used = panel.filter(F.col("open") == 1)
    return (
        used.withColumn("month", F.trunc("date", "month"))
        .groupBy("district", "month")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("store", lg_k)).alias("active_stores"),
            F.count(F.lit(1)).alias("open_store_days"),
        )
    )


def approx_weekly_store_quantiles(
    store_weekly: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median and 90th percentile of store weekly sales per ISO week."""
    ws = F.col("weekly_sales")
    return (
        store_weekly.filter(ws.isNotNull())
        .groupBy("year_week")
        .agg(
            F.count(F.lit(1)).alias("n_stores"),
            F.percentile_approx(ws, 0.5, accuracy).alias("p50"),
            F.percentile_approx(ws, 0.9, accuracy).alias("p90"),
        )
    )


def weekly_store_sketches(panel: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per district and ISO week, a distinct-store sketch that later roll-ups can merge."""
    return (
        panel.filter(F.col("open") == 1)
        .withColumn("year_week", iso_week("date"))
        .groupBy("district", "year_week")
        .agg(F.hll_sketch_agg("store", lg_k).alias("store_sketch"))
    )
