"""Weekly roll-ups and the chain-wide weekly series.

Weeks are ISO weeks (Monday start) keyed ``year_week = week-year * 100 + week``.
Partial weeks at either end of the data are kept as they are, never scaled.
The chain series has one row per week, so windows over it (rolling frames)
run in a single partition whose size is bounded by the calendar, not by data
volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import exact_mean, iso_week, moments_stddev
from tillroll.sources.panel import CURRENT_PANEL_CTE

EXACT = "decimal(38,0)"

STORE_WEEK_COLUMNS = [
    "store",
    "year_week",
    "week_of_year",
    "weekly_sales",
    "promo_week",
    "promo_share",
    "holiday_week",
    "state_holiday_strength",
    "state_holiday_type",
    "school_holiday_week",
]


def store_week(panel: DataFrame) -> DataFrame:
    """Roll the panel up to one row per store and ISO week with promo/holiday flags.

    ``state_holiday`` must already be normalised (trimmed, lower case), as it
    is in the current panel. Any non-NULL code other than ``'0'`` marks a
    holiday week; strength ranks ``c`` > ``b`` > ``a`` > other, and the type is
    derived from the strength after aggregating, which keeps the aggregate a
    hash aggregate (a ``max`` over strings would force a sort aggregate).
    """
    code = F.col("state_holiday")
    strength = (
        F.when(code == "c", 3).when(code == "b", 2).when(code == "a", 1).otherwise(0)
    )
    agg = (
        panel.withColumn("year_week", iso_week("date"))
        .groupBy("store", "year_week")
        .agg(
            F.sum("sales").alias("weekly_sales"),
            F.max("promo").alias("promo_week"),
            F.avg(F.col("promo").cast("decimal(20,0)")).alias("promo_share"),
            F.max(F.when(code.isNotNull() & (code != "0"), 1).otherwise(0)).alias("holiday_week"),
            F.max(strength).alias("state_holiday_strength"),
            F.max("school_holiday").alias("school_holiday_week"),
        )
    )
    s = F.col("state_holiday_strength")
    return agg.select(
        "store",
        "year_week",
        (F.col("year_week") % 100).cast("int").alias("week_of_year"),
        "weekly_sales",
        "promo_week",
        F.col("promo_share").cast("decimal(24,4)").alias("promo_share"),
        F.col("holiday_week").cast("int").alias("holiday_week"),
        s.cast("int").alias("state_holiday_strength"),
        F.when(s == 3, "c").when(s == 2, "b").when(s == 1, "a").alias("state_holiday_type"),
        "school_holiday_week",
    )


def store_weekly_sales(panel: DataFrame) -> DataFrame:
    """Sales per store and ISO week (closed days included, NULL sales skipped)."""
    return (
        panel.withColumn("year_week", iso_week("date"))
        .groupBy("store", "year_week")
        .agg(F.sum("sales").alias("weekly_sales"))
    )


def weekly_sales(panel: DataFrame) -> DataFrame:
    """Chain sales per ISO week: the weekly baseline series."""
    return (
        panel.select(iso_week("date").alias("year_week"), "sales")
        .groupBy("year_week")
        .agg(F.sum("sales").alias("weekly_sales"))
    )


def week_monday(year_week: int) -> dt.date | None:
    """Monday of an ISO ``year_week`` such as 202101; None if it is not a real week."""
    try:
        return dt.date.fromisocalendar(year_week // 100, year_week % 100, 1)
    except ValueError:
        return None


def restrict_to_weeks(panel: DataFrame, ranges: list[tuple[int, int]]) -> DataFrame:
    """Keep panel days whose date can fall in one of the inclusive week ranges.

    The bound is on the raw ``date`` column, so Parquet filter pushdown and
    partition pruning apply; a bound on ``iso_week(date)`` would not be pushed.
    Ranges whose ends are not real ISO weeks are left unrestricted.
    """
    conds = []
    for lo, hi in ranges:
        start, end = week_monday(lo), week_monday(hi)
        if start is None or end is None:
            return panel
        conds.append(F.col("date").between(F.lit(start), F.lit(end + dt.timedelta(days=6))))
    if not conds:
        return panel
    cond = conds[0]
    for c in conds[1:]:
        cond = cond | c
    return panel.filter(cond)


def label_periods(
    df: DataFrame,
    early: tuple[int, int],
    late: tuple[int, int],
    other: str | None = None,
    week_col: str = "year_week",
) -> DataFrame:
    """Add ``period``: 'early', 'late' or ``other`` by inclusive week ranges; early wins."""
    w = F.col(week_col)
    period = (
        F.when(w.between(early[0], early[1]), F.lit("early"))
        .when(w.between(late[0], late[1]), F.lit("late"))
        .otherwise(F.lit(other))
    )
    return df.withColumn("period", period)


def period_comparison(
    weekly: DataFrame,
    early: tuple[int, int] = (202101, 202110),
    late: tuple[int, int] = (202320, 202330),
) -> DataFrame:
    """Mean and total weekly sales of the early and late ranges; other weeks dropped."""
    return (
        label_periods(weekly, early, late)
        .filter(F.col("period").isNotNull())
        .groupBy("period")
        .agg(
            exact_mean("weekly_sales").alias("avg_weekly_sales"),
            F.sum("weekly_sales").alias("total_sales"),
        )
    )


def _trailing(size: int) -> Window:
    return Window.orderBy("year_week").rowsBetween(-(size - 1), 0)


def rolling_sum_avg(weekly: DataFrame, size: int = 11) -> DataFrame:
    """Trailing ``size``-week sum and mean over rows (a missing week is skipped)."""
    frame = _trailing(size)
    s = F.sum(F.col("weekly_sales").cast(EXACT)).over(frame)
    n = F.count("weekly_sales").over(frame)
    return weekly.select(
        "year_week",
        "weekly_sales",
        s.cast("bigint").alias(f"rolling_sum_{size}w"),
        F.try_divide(s.cast("double"), n.cast("double")).alias(f"rolling_avg_{size}w"),
    )


def week_of_year_profile(weekly: DataFrame) -> DataFrame:
    """Total and mean chain sales per ISO week number across years."""
    return (
        weekly.withColumn("week_of_year", (F.col("year_week") % 100).cast("int"))
        .groupBy("week_of_year")
        .agg(
            F.sum("weekly_sales").alias("total_sales"),
            exact_mean("weekly_sales").alias("avg_sales"),
        )
    )


def rolling_stddev(value: str, frame: Window) -> Column:
    """Sample standard deviation over a window frame from exact moment sums."""
    v = F.col(value).cast(EXACT)
    return moments_stddev(F.count(value).over(frame), F.sum(v).over(frame), F.sum(v * v).over(frame))


def rolling_volatility(weekly: DataFrame, size: int = 11) -> DataFrame:
    """Trailing ``size``-week sample standard deviation, 2 dp; NULL below two values."""
    sd = rolling_stddev("weekly_sales", _trailing(size))
    return weekly.select(
        "year_week",
        "weekly_sales",
        F.round(sd, 2).alias(f"rolling_stddev_{size}w"),
    )


def district_weekly_sales(panel: DataFrame) -> DataFrame:
    """Sales, open store days and distinct trading stores per district and ISO week.

    Grouping by district is skewed (one district can hold a large share of the
    rows); partial aggregation before the exchange keeps that to one small row
    per district and week per task, and the distinct count is split by store.
    """
    return (
        panel.withColumn("year_week", iso_week("date"))
        .groupBy("district", "year_week")
        .agg(
            F.sum("sales").alias("weekly_sales"),
            F.count_if(F.col("open") == 1).alias("open_store_days"),
            F.countDistinct("store").alias("stores"),
        )
    )


# Reference SQL (DuckDB, tables registered as views under their own names),
# used by the tests. DuckDB's yearweek() is the ISO week-year * 100 + ISO week.
STORE_WEEK_CTE = f"""
{CURRENT_PANEL_CTE},
sw AS (
  SELECT store, CAST(yearweek(date) AS INTEGER) AS year_week,
    CAST(yearweek(date) % 100 AS INTEGER) AS week_of_year,
    sum(sales) AS weekly_sales,
    max(promo) AS promo_week,
    round(avg(promo), 4) AS promo_share,
    max(CASE WHEN state_holiday IS NOT NULL AND state_holiday <> '0' THEN 1 ELSE 0 END) AS holiday_week,
    max(CASE state_holiday WHEN 'c' THEN 3 WHEN 'b' THEN 2 WHEN 'a' THEN 1 ELSE 0 END)
      AS state_holiday_strength,
    CASE max(CASE state_holiday WHEN 'c' THEN 3 WHEN 'b' THEN 2 WHEN 'a' THEN 1 ELSE 0 END)
      WHEN 3 THEN 'c' WHEN 2 THEN 'b' WHEN 1 THEN 'a' END AS state_holiday_type,
    max(school_holiday) AS school_holiday_week
  FROM panel GROUP BY 1, 2, 3)
"""

WEEKLY_CTE = f"""
{CURRENT_PANEL_CTE},
weekly AS (
  SELECT CAST(yearweek(date) AS INTEGER) AS year_week, sum(sales) AS weekly_sales
  FROM panel GROUP BY 1)
"""

STORE_WEEK_SQL = f"WITH {STORE_WEEK_CTE} SELECT * FROM sw"

WEEKLY_SALES_SQL = f"WITH {WEEKLY_CTE} SELECT * FROM weekly"

STORE_WEEKLY_SALES_SQL = f"""
WITH {CURRENT_PANEL_CTE}
SELECT store, CAST(yearweek(date) AS INTEGER) AS year_week, sum(sales) AS weekly_sales
FROM panel GROUP BY 1, 2
"""

PERIOD_COMPARISON_SQL = f"""
WITH {WEEKLY_CTE},
p AS (
  SELECT *, CASE WHEN year_week BETWEEN 202101 AND 202110 THEN 'early'
                 WHEN year_week BETWEEN 202320 AND 202330 THEN 'late' END AS period
  FROM weekly)
SELECT period, avg(weekly_sales) AS avg_weekly_sales, sum(weekly_sales) AS total_sales
FROM p WHERE period IS NOT NULL GROUP BY period
"""

ROLLING_SUM_AVG_SQL = f"""
WITH {WEEKLY_CTE}
SELECT year_week, weekly_sales,
  sum(weekly_sales) OVER w AS rolling_sum_11w, avg(weekly_sales) OVER w AS rolling_avg_11w
FROM weekly WINDOW w AS (ORDER BY year_week ROWS BETWEEN 10 PRECEDING AND CURRENT ROW)
"""

WEEK_OF_YEAR_PROFILE_SQL = f"""
WITH {WEEKLY_CTE}
SELECT CAST(year_week % 100 AS INTEGER) AS week_of_year, sum(weekly_sales) AS total_sales,
  avg(weekly_sales) AS avg_sales
FROM weekly GROUP BY 1
"""

ROLLING_VOLATILITY_SQL = f"""
WITH {WEEKLY_CTE}
SELECT year_week, weekly_sales, round(stddev_samp(weekly_sales) OVER (
    ORDER BY year_week ROWS BETWEEN 10 PRECEDING AND CURRENT ROW), 2) AS rolling_stddev_11w
FROM weekly
"""

DISTRICT_WEEKLY_SALES_SQL = f"""
WITH {CURRENT_PANEL_CTE}
SELECT district, CAST(yearweek(date) AS INTEGER) AS year_week, sum(sales) AS weekly_sales,
  count(*) FILTER (WHERE open = 1) AS open_store_days, count(DISTINCT store) AS stores
FROM panel GROUP BY 1, 2
"""
