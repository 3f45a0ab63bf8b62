"""How store sales respond to a rival's opening, to recurring promotions and to long promotions.

Sales are compared with those of peer stores in the same weeks, so that season
and market cancel out. Peer sales have one row for each ISO week. The calendar
bounds that table, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import exact_mean, iso_monday, iso_week, stable_avg
from tillroll.operators.intervention import residuals


def _master(master: DataFrame, *columns: str) -> DataFrame:
    """One row per store: the one updated last (ties: the largest values)."""
    latest = master.groupBy("store").agg(F.max(F.struct("updated_at", *columns)).alias("_m"))
    return latest.select("store", *(F.col("_m").getField(c).alias(c) for c in columns))


def _index(weeks: Column) -> Column:
    """Sales of a store relative to its peers over those weeks that have peers."""
    counted = weeks & F.col("peer_sales").isNotNull()
    return F.try_divide(
        F.sum(F.when(counted, F.col("weekly_sales"))).cast("double"),
        F.sum(F.when(counted, F.col("peer_sales"))),
    )


def competitor_entry_shift(sw: DataFrame, master: DataFrame, min_weeks: int = 5) -> DataFrame:
    """Per store near which a competitor opened, its level against peers after and before the opening.

    The week of the opening counts as after. Stores with fewer than ``min_weeks`` weeks on
    either side are peers, like those without a known opening. ``shift`` is 1 if the level stayed.
    """
    opened = _master(master, "competition_open_since", "competition_distance_m")
    after = F.coalesce(F.col("year_week") >= iso_week("competition_open_since"), F.lit(False))
    before = F.coalesce(F.col("year_week") < iso_week("competition_open_since"), F.lit(False))
    store = Window.partitionBy("store")
    weeks = (
        sw.filter(F.col("weekly_sales").isNotNull())
        .select("store", "year_week", "weekly_sales")
        .join(opened, "store", "left")
        .withColumn("before_weeks", F.count_if(before).over(store))
        .withColumn("after_weeks", F.count_if(after).over(store))
    )
    entry = (F.col("before_weeks") >= min_weeks) & (F.col("after_weeks") >= min_weeks)
    peers = weeks.filter(~entry).groupBy("year_week").agg(exact_mean("weekly_sales").alias("peer_sales"))
    return (
        weeks.filter(entry)
        .join(F.broadcast(peers), "year_week", "left")
        .groupBy(
            "store", "competition_open_since", "competition_distance_m", "before_weeks", "after_weeks"
        )
        .agg(_index(before).alias("before_index"), _index(after).alias("after_index"))
        .withColumn("shift", F.try_divide("after_index", "before_index"))
    )


def promo2_weeks(panel: DataFrame, master: DataFrame) -> DataFrame:
    """Weekly sales of the stores in and without the recurring promotion, and whether it was on.

    It is on in a week if any day lies in one of the store's listed months, on or after the day it
    joined. Months are known by their first three letters.
    """
    programme = _master(master, "promo2", "promo2_since", "promo2_interval").filter(
        (F.col("promo2") == 0)
        | ((F.col("promo2") == 1) & F.col("promo2_since").isNotNull() & F.col("promo2_interval").isNotNull())
    )
    letters = F.regexp_replace(F.lower("promo2_interval"), r"\s", "")
    months = F.transform(F.split(letters, "[^a-z]+"), lambda m: F.substring(m, 1, 3))
    listed = F.array_contains(months, F.lower(F.date_format("date", "MMM")))
    inside = F.coalesce(listed & (F.col("date") >= F.col("promo2_since")), F.lit(False))
    return (
        panel.select("store", "date", "sales")
        .join(programme, "store")
        .groupBy("store", "promo2", iso_week("date").alias("year_week"))
        .agg(F.sum("sales").alias("weekly_sales"), F.max(inside).alias("inside"))
        .filter(F.col("weekly_sales").isNotNull())
    )


def promo2_lift(weeks: DataFrame, min_weeks: int = 5) -> DataFrame:
    """Per participating store, its level against peers in weeks with the recurring promotion and without.

    ``weeks`` comes from ``promo2_weeks``; peers are the stores outside the programme. ``lift`` is 1
    if the promotion has no effect.
    """
    peers = (
        weeks.filter(F.col("promo2") == 0)
        .groupBy("year_week")
        .agg(exact_mean("weekly_sales").alias("peer_sales"))
    )
    inside = F.col("inside")
    return (
        weeks.filter(F.col("promo2") == 1)
        .join(F.broadcast(peers), "year_week")
        .groupBy("store")
        .agg(
            F.count_if(inside).alias("inside_weeks"),
            F.count_if(~inside).alias("outside_weeks"),
            _index(inside).alias("inside_index"),
            _index(~inside).alias("outside_index"),
        )
        .filter((F.col("inside_weeks") >= min_weeks) & (F.col("outside_weeks") >= min_weeks))
        .withColumn("lift", F.try_divide("inside_index", "outside_index"))
    )


def promo_duration_lift(sw: DataFrame) -> DataFrame:
    """Lift by the number of consecutive weeks that a promotion runs, overall and in its first and last week.

    A week's lift is its residual against the seasonal baseline minus the store's mean residual
    without promotion. A missing week ends a run.
    """
    store = Window.partitionBy("store")
    res = residuals(sw)
    unpromoted = F.when(F.col("promo_week") == 0, F.col("residual_sales")).cast("decimal(38,10)")
    usual = F.try_divide(F.sum(unpromoted).over(store).cast("double"), F.count(unpromoted).over(store))
    excess = res.select("store", "year_week", (F.col("residual_sales") - usual).alias("excess"))
    week = F.datediff(iso_monday("year_week"), F.lit("1970-01-05").cast("date")) / 7
    place = F.row_number().over(store.orderBy("year_week"))
    run = Window.partitionBy("store", "run")
    first = F.col("year_week") == F.col("first_week")
    last = F.col("year_week") == F.col("last_week")
    return (
        sw.filter(F.col("promo_week") == 1)
        .select("store", "year_week", (week.cast("int") - place).alias("run"))
        .withColumn("run_weeks", F.count(F.lit(1)).over(run))
        .withColumn("first_week", F.min("year_week").over(run))
        .withColumn("last_week", F.max("year_week").over(run))
        .join(excess, ["store", "year_week"], "left")
        .groupBy("run_weeks")
        .agg(
            F.count_if(first).alias("runs"),
            F.count("excess").alias("store_weeks"),
            stable_avg("excess").alias("avg_lift"),
            stable_avg(F.when(first, F.col("excess"))).alias("first_week_lift"),
            stable_avg(F.when(last, F.col("excess"))).alias("last_week_lift"),
        )
    )
