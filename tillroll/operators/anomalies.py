"""Outlier days and lasting level shifts in store series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import moments_stddev
from tillroll.sources.panel import CURRENT_PANEL_CTE

EXACT = "decimal(38,0)"


def sales_anomalies(
    panel: DataFrame, window: int = 28, min_history: int = 14, threshold: float = 4.0
) -> DataFrame:
    """Open days whose sales sit more than ``threshold`` deviations from recent open days.

    A day's history is the up to ``window`` used rows (open, non-NULL sales)
    immediately before it. Mean and deviation come from exact sums over that
    frame, so a flat history has a deviation of exactly 0 and is skipped. The sums
    are differences of running totals, which costs the same for any ``window``.
    """
    used = panel.filter((F.col("open") == 1) & F.col("sales").isNotNull()).select(
        "store", "date", "sales"
    )
    days = Window.partitionBy("store").orderBy("date")
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    y = F.col("sales").cast(EXACT)
    totals = used.select(
        "*",
        (F.row_number().over(days) - 1).cast("long").alias("_before"),
        F.sum(y).over(so_far).alias("_s1"),
        F.sum(y * y).over(so_far).alias("_s2"),
    )
    zero = F.lit(0).cast(EXACT)

    def history(total: str) -> Column:
        return F.lag(total, 1).over(days) - F.coalesce(F.lag(total, window + 1).over(days), zero)

    totals = totals.select("*", history("_s1").alias("_h1"), history("_s2").alias("_h2"))
    n = F.least("_before", F.lit(window).cast("long"))
    s1, s2 = F.col("_h1").cast(EXACT), F.col("_h2").cast(EXACT)
    scored = totals.select(
        "store",
        "date",
        "sales",
        n.alias("_n"),
        F.try_divide(s1.cast("double"), n.cast("double")).alias("trailing_mean"),
        moments_stddev(n, s1, s2).alias("trailing_stddev"),
    )
    ok = (F.col("_n") >= min_history) & (F.col("trailing_stddev") > 0)
    z = (F.col("sales") - F.col("trailing_mean")) / F.col("trailing_stddev")
    return (
        scored.filter(ok)
        .withColumn("z", z)
        .filter(F.abs(F.col("z")) > threshold)
        .select("store", "date", "sales", "trailing_mean", "trailing_stddev", "z")
    )


def level_shifts(
    sw: DataFrame, span: int = 8, min_score: float = 3.0, min_change: float = 0.2
) -> DataFrame:
    """Weeks where a store's weekly sales level breaks and stays broken.

    For each store week with ``span`` weeks on both sides, the mean of the
    ``span`` weeks before is compared with the mean of the week and the
    ``span - 1`` after it. The score is the change divided by the pooled
    standard deviation of both sides (a two-sample t-like statistic). A break
    is kept when the score exceeds ``min_score``, the relative change exceeds
    ``min_change`` and it is the largest score within ``span`` weeks either
    side, so one break gives one row. ``trend_breaks`` finds changes of trend
    without a step.
    """
    order = Window.partitionBy("store").orderBy("year_week")
    before = order.rowsBetween(-span, -1)
    after = order.rowsBetween(0, span - 1)
    y = F.col("weekly_sales").cast(EXACT)

    def side(frame: Window, prefix: str) -> list:
        n = F.count("weekly_sales").over(frame)
        s1 = F.sum(y).over(frame)
        s2 = F.sum(y * y).over(frame)
        return [
            n.alias(f"{prefix}_n"),
            F.try_divide(s1.cast("double"), n.cast("double")).alias(f"{prefix}_mean"),
            moments_stddev(n, s1, s2).alias(f"{prefix}_sd"),
        ]

    stats = sw.select("store", "year_week", *side(before, "before"), *side(after, "after"))
    pooled = F.sqrt((F.col("before_sd") ** 2 + F.col("after_sd") ** 2) / 2)
    change = F.col("after_mean") - F.col("before_mean")
    scored = stats.filter(
        (F.col("before_n") == span) & (F.col("after_n") == span)
    ).select(
        "store",
        F.col("year_week").alias("shift_week"),
        "before_mean",
        "after_mean",
        F.when(F.col("before_mean") != 0, change / F.abs(F.col("before_mean"))).alias(
            "relative_change"
        ),
        # A step between two flat levels has no deviation and gets the top score.
        F.when(pooled > 0, F.abs(change) / pooled)
        .when(change != 0, F.lit(float("inf")))
        .alias("score"),
    )
    shift = (F.col("score") > min_score) & (F.abs(F.col("relative_change")) > min_change)
    # The neighbourhood spans all weeks, not only those that could be breaks.
    local = Window.partitionBy("store").orderBy("shift_week").rowsBetween(-span, span)
    return (
        scored.withColumn("_best", F.max(F.when(shift, F.col("score"))).over(local))
        .filter(shift & (F.col("score") == F.col("_best")))
        .drop("_best")
        .withColumn("direction", F.when(F.col("after_mean") > F.col("before_mean"), "up").otherwise("down"))
    )


# Reference SQL (DuckDB), used by the tests.
SALES_ANOMALIES_SQL = f"""
WITH {CURRENT_PANEL_CTE},
u AS (SELECT store, date, sales FROM panel WHERE open = 1 AND sales IS NOT NULL),
h AS (
  SELECT *, count(sales) OVER w AS n, avg(sales) OVER w AS trailing_mean,
    stddev_samp(sales) OVER w AS trailing_stddev
  FROM u WINDOW w AS (PARTITION BY store ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT store, date, sales, trailing_mean, trailing_stddev,
  (sales - trailing_mean) / trailing_stddev AS z
FROM h WHERE n >= 14 AND trailing_stddev > 0 AND abs((sales - trailing_mean) / trailing_stddev) > 4
"""
