"""Robustness of the chain weekly series: closures, median, trimmed mean, previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import exact_mean, iso_week, ratio_rounded
from tillroll.operators.weekly import WEEKLY_CTE
from tillroll.sources.panel import CURRENT_PANEL_CTE


def closure_impact(panel: DataFrame) -> DataFrame:
    """Per ISO week: all sales, open-day sales, closed and total store days, closed share."""
    agg = (
        panel.withColumn("year_week", iso_week("date"))
        .groupBy("year_week")
        .agg(
            F.sum("sales").alias("weekly_sales"),
            F.coalesce(F.sum(F.when(F.col("open") == 1, F.col("sales"))), F.lit(0))
            .cast("bigint")
            .alias("weekly_sales_open_days"),
            F.count_if(F.col("open") == 0).alias("closed_store_days"),
            F.count(F.lit(1)).alias("total_store_days"),
        )
    )
    return agg.withColumn(
        "closed_rate", ratio_rounded(F.col("closed_store_days"), F.col("total_store_days"), 4)
    )


def weekly_ranks(weekly: DataFrame) -> DataFrame:
    """Position of each week by sales from both ends (ties broken by week), and the week count.

    One ordering is computed and ``rn_high = n + 1 - rn_low``, so a tied week
    can never be counted from both ends. The series is bounded by the
    calendar, so the single ordered partition stays small.
    """
    order = Window.orderBy(F.col("weekly_sales").asc_nulls_first(), F.col("year_week"))
    ranked = weekly.withColumn("rn_low", F.row_number().over(order)).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy())
    )
    return ranked.select(
        "year_week",
        "weekly_sales",
        F.col("rn_low").cast("int").alias("rn_low"),
        (F.col("n") + 1 - F.col("rn_low")).cast("int").alias("rn_high"),
        F.col("n").cast("bigint").alias("n"),
    )


def mean_vs_median(weekly: DataFrame) -> DataFrame:
    """Mean and exact median of weekly sales, 2 dp (the median averages the middle pair)."""
    return weekly.agg(
        exact_mean("weekly_sales", places=2).alias("mean_weekly_sales"),
        F.round(F.median("weekly_sales"), 2).cast("double").alias("median_weekly_sales"),
    )


def trimmed_mean(weekly: DataFrame, low: int = 3, high: int = 3) -> DataFrame:
    """Mean of weekly sales without the ``low`` lowest and ``high`` highest weeks, 2 dp.

    Counts, not shares. NULL when ``low + high`` or fewer weeks exist.
    """
    ranked = weekly_ranks(weekly.filter(F.col("weekly_sales").isNotNull()))
    keep = (F.col("rn_low") > low) & (F.col("rn_high") > high)
    return ranked.agg(
        F.lit(f"trimmed_excluding_{low}_low_{high}_high").alias("method"),
        exact_mean(F.when(keep, F.col("weekly_sales")), places=2).alias(
            "trimmed_mean_weekly_sales"
        ),
    )


def preview(df: DataFrame, keys: list[str], limit: int = 20) -> DataFrame:
    """A deterministic first look: the ``limit`` rows with the smallest keys.

    Planned as a per-task top-k followed by a merge of at most
    ``limit * tasks`` rows, so it never sorts the whole input.
    """
    return df.orderBy(*keys).limit(limit)


def first_keys(df: DataFrame, keys: list[str], limit: int) -> DataFrame:
    """The first ``limit`` distinct non-NULL values of two ``keys``, in order.

    As many of the first key's values have them all. Only the rows of these few are made distinct on
    both keys, so no task holds all keys of a large table.
    """
    known = df.select(*keys).dropna()
    heads = preview(known.select(keys[0]).distinct(), keys[:1], limit)
    return preview(known.join(F.broadcast(heads), keys[0], "left_semi").distinct(), keys, limit)


def sales_preview(panel: DataFrame, limit: int = 20) -> DataFrame:
    return preview(panel, ["store", "date"], limit)


def store_week_preview(sw: DataFrame, limit: int = 10) -> DataFrame:
    return preview(sw, ["store", "year_week"], limit)


# Reference SQL (DuckDB), used by the tests. Row numbers in the trimmed mean
# come from ranking in both directions independently of the Spark form.
CLOSURE_IMPACT_SQL = f"""
WITH {CURRENT_PANEL_CTE}
SELECT CAST(yearweek(date) AS INTEGER) AS year_week, sum(sales) AS weekly_sales,
  coalesce(sum(CASE WHEN open = 1 THEN sales END), 0) AS weekly_sales_open_days,
  count(*) FILTER (WHERE open = 0) AS closed_store_days, count(*) AS total_store_days,
  round(CAST(count(*) FILTER (WHERE open = 0) AS DECIMAL(38, 10)) / count(*), 4) AS closed_rate
FROM panel GROUP BY 1
"""

MEAN_VS_MEDIAN_SQL = f"""
WITH {WEEKLY_CTE}
SELECT round(avg(weekly_sales), 2) AS mean_weekly_sales,
       round(median(weekly_sales), 2) AS median_weekly_sales
FROM weekly
"""

TRIMMED_MEAN_SQL = f"""
WITH {WEEKLY_CTE},
r AS (
  SELECT weekly_sales,
    row_number() OVER (ORDER BY weekly_sales, year_week) AS rn_low,
    row_number() OVER (ORDER BY weekly_sales DESC, year_week DESC) AS rn_high
  FROM weekly WHERE weekly_sales IS NOT NULL)
SELECT 'trimmed_excluding_3_low_3_high' AS method,
  round(avg(weekly_sales) FILTER (WHERE rn_low > 3 AND rn_high > 3), 2) AS trimmed_mean_weekly_sales
FROM r
"""

WEEKLY_RANKS_SQL = f"""
WITH {WEEKLY_CTE},
r AS (SELECT *, row_number() OVER (ORDER BY weekly_sales NULLS FIRST, year_week) AS rn_low,
             count(*) OVER () AS n FROM weekly)
SELECT year_week, weekly_sales, rn_low, n + 1 - rn_low AS rn_high, n FROM r
"""
