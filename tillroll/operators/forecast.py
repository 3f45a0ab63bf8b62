"""Week-ahead sales forecasts and promo scenarios per store.

Both build on the seasonal baseline (mean of clean weeks per store and ISO
week number) and the store's residual promo lift:

    forecast = baseline(store, week number) + recent level + planned promo * lift

The recent level is how far the store's latest non-promo weeks lie from their
expected sales, which carries a level that has drifted away. A future week whose week number has no baseline falls back to the
store's mean clean week, and that of a store without any to its mean week. Every step is an aggregate or join keyed by store, so the work
spreads over stores; the future calendar is a handful of weeks carried as a
literal array and exploded per store, so no join against it is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import exact_mean, iso_monday, stable_avg
from tillroll.operators.intervention import residual_lift, residuals

EXACT = "decimal(38,0)"


def forecast_origin(sw: DataFrame, coverage: float = 0.5) -> DataFrame:
    """One row: Monday of the last well-covered ISO week in ``store_week``.

    Weeks reported by fewer than ``coverage`` times the busiest week's store
    count (stray far-future or far-past dates) are ignored. ``store_week`` has
    one row per store and week, so a week's row count is its store count; the
    weekly table has one row per week, so the final steps are tiny.
    """
    weeks = sw.filter(F.col("store").isNotNull()).groupBy("year_week").agg(
        F.count(F.lit(1)).alias("stores")
    )
    busiest = F.max("stores").over(Window.partitionBy())
    covered = weeks.withColumn("_busiest", busiest).filter(
        F.col("stores") >= F.col("_busiest") * coverage
    )
    last = covered.agg(F.max("year_week").alias("yw"))
    return last.select(iso_monday("yw").alias("origin_monday"))


def future_weeks(origin_monday: dt.date, horizon: int = 13) -> list[tuple[int, dt.date]]:
    """The ``horizon`` ISO weeks after the week starting ``origin_monday``."""
    out = []
    for k in range(1, horizon + 1):
        monday = origin_monday + dt.timedelta(days=7 * k)
        y, w, _ = monday.isocalendar()
        out.append((y * 100 + w, monday))
    return out


def _week_calendar(weeks: list[tuple[int, dt.date]]) -> F.Column:
    """The planned weeks as an array of (year_week, monday) structs to explode per store."""
    return F.array(
        *[
            F.struct(F.lit(yw).alias("year_week"), F.lit(monday).alias("monday"))
            for yw, monday in weeks
        ]
    )


def trading_history(sw: DataFrame, master: DataFrame, origin_monday: dt.date) -> DataFrame:
    """``sw`` up to the week of ``origin_monday``, without stores that have closed by its end.

    Later weeks are stray dates. Stores that the master lacks, or that have no closing day, stay.
    """
    year, week, _ = origin_monday.isocalendar()
    end = F.lit(origin_monday + dt.timedelta(days=7))
    closed = master.filter(F.col("closed_on") <= end).select("store")
    return sw.filter(F.col("year_week") <= year * 100 + week).join(closed, "store", "left_anti")


def _is_clean() -> Column:
    return (F.col("promo_week") == 0) & (F.col("holiday_week") == 0)


def store_baselines(sw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-cell baseline and per-store fallback baseline from clean weeks."""
    clean = sw.filter(_is_clean())
    ws = F.col("weekly_sales")
    cell = clean.groupBy("store", "week_of_year").agg(
        F.try_divide(F.sum(ws.cast(EXACT)).cast("double"), F.count(ws).cast("double")).alias(
            "baseline_sales"
        )
    )
    mean = lambda x: F.try_divide(F.sum(x.cast(EXACT)).cast("double"), F.count(x).cast("double"))
    store = sw.groupBy("store").agg(F.coalesce(mean(F.when(_is_clean(), ws)), mean(ws)).alias("fallback_sales"))
    return cell, store


def recent_level(sw: DataFrame, weeks: int = 8) -> DataFrame:
    """Mean distance of each store's latest ``weeks`` non-promo weeks from the expected sales.

    A week is expected at the mean of all clean weeks with its number. If no other year has one, the week would be measured
    against itself, and a short history would hide a fall in sales. The store's mean clean week then takes its place.
    """
    cell, store = Window.partitionBy("store", "week_of_year"), Window.partitionBy("store")
    clean = F.when(_is_clean(), F.col("weekly_sales")).cast(EXACT)
    mean = lambda of: F.try_divide(F.sum(clean).over(of).cast("double"), F.count(clean).over(of).cast("double"))
    others = F.count(clean).over(cell) - clean.isNotNull().cast("int")
    expected = F.coalesce(F.when(others > 0, mean(cell)), mean(store))
    distance = sw.select("store", "year_week", "promo_week", (F.col("weekly_sales") - expected).alias("distance"))
    latest = store.orderBy(F.col("year_week").desc())
    return (
        distance.filter((F.col("promo_week") == 0) & F.col("distance").isNotNull())
        .withColumn("_rn", F.row_number().over(latest))
        .filter(F.col("_rn") <= weeks)
        .groupBy("store")
        .agg(stable_avg("distance").alias("level_adjustment"))
    )


def scenario_forecast(sw: DataFrame, plan: DataFrame, min_weeks: int = 5) -> DataFrame:
    """Expected sales per store and planned week: baseline plus lift where a promo is planned.

    ``plan`` has (store, year_week, promo_week). Stores without enough weeks
    for a lift estimate get no promo effect.
    """
    cell, store = store_baselines(sw)
    lift = residual_lift(residuals(sw), min_weeks).select("store", "residual_lift")
    p = plan.withColumn("week_of_year", (F.col("year_week") % 100).cast("int"))
    j = (
        p.join(cell, ["store", "week_of_year"], "left")
        .join(store, "store", "left")
        .join(lift, "store", "left")
    )
    base = F.coalesce(F.col("baseline_sales"), F.col("fallback_sales"))
    effect = F.col("promo_week") * F.coalesce(F.col("residual_lift"), F.lit(0.0))
    return j.select(
        "store",
        "year_week",
        "week_of_year",
        F.col("promo_week").alias("planned_promo"),
        base.alias("baseline_sales"),
        F.col("residual_lift"),
        effect.alias("promo_effect"),
        (base + effect).alias("expected_sales"),
    )


def last_year_plan(sw: DataFrame, weeks: list[tuple[int, dt.date]]) -> DataFrame:
    """Plan each future week as the store ran the same ISO week a year earlier."""
    prior = sw.select(
        "store", (F.col("year_week") + 100).alias("year_week"), F.col("promo_week").alias("_p")
    )
    grid = sw.select("store").distinct().select("store", F.inline(_week_calendar(weeks)))
    return grid.join(prior, ["store", "year_week"], "left").select(
        "store", "year_week", F.coalesce(F.col("_p"), F.lit(0)).cast("int").alias("promo_week")
    )


def store_sales_forecast(
    sw: DataFrame,
    weeks: list[tuple[int, dt.date]],
    plan: DataFrame | None = None,
    min_weeks: int = 5,
) -> DataFrame:
    """Forecast weekly sales per store for ``weeks`` from seasonality, level and promos.

    Without a ``plan`` each store repeats last year's promo weeks.
    """
    plan = plan if plan is not None else last_year_plan(sw, weeks)
    scen = scenario_forecast(sw, plan, min_weeks)
    level = recent_level(sw)
    adj = F.coalesce(F.col("level_adjustment"), F.lit(0.0))
    return scen.join(level, "store", "left").select(
        "store",
        "year_week",
        "week_of_year",
        "planned_promo",
        "baseline_sales",
        adj.alias("level_adjustment"),
        "promo_effect",
        (F.col("baseline_sales") + adj + F.col("promo_effect")).alias("forecast_sales"),
    )


def forecast_backtest(sw: DataFrame, test: tuple[int, int] = (202320, 202330)) -> DataFrame:
    """Forecasts of the weeks in ``test`` made from earlier weeks, beside actual sales and last year's.

    Only the promotion flags of the tested weeks are used, as the plan. A store without a clean
    week is forecast at its mean; a store without earlier sales has no row.
    """
    history = sw.filter((F.col("year_week") < test[0]) & F.col("weekly_sales").isNotNull())
    known = history.groupBy("store").agg(exact_mean("weekly_sales").alias("mean_sales"))
    actual = (
        sw.filter(F.col("year_week").between(*test) & F.col("weekly_sales").isNotNull())
        .select("store", "year_week", "weekly_sales", F.coalesce("promo_week", F.lit(0)).alias("promo_week"))
        .join(known, "store")
    )
    plan = actual.select("store", "year_week", "promo_week")
    made = store_sales_forecast(history, [], plan).select("store", "year_week", "forecast_sales")
    year_ago = sw.select(
        "store", (F.col("year_week") + 100).alias("year_week"), F.col("weekly_sales").alias("naive_sales")
    )
    return (
        actual.join(made, ["store", "year_week"], "left")
        .join(year_ago, ["store", "year_week"], "left")
        .select(
            "store",
            "year_week",
            "weekly_sales",
            "naive_sales",
            F.greatest(F.coalesce("forecast_sales", "mean_sales"), F.lit(0.0)).alias("forecast_sales"),
        )
    )
