"""Distributed ranks against window brute force; sketches, clusters and forecasts."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators import anomalies, approx, forecast, intervention, ranking
from tillroll.plans import jobs
from tests.support import data_dir


def test_exact_ntile_matches_window_ntile(spark):
    rnd = random.Random(11)
    rows = [(i, rnd.choice([None, 1.0, 2.0, 2.0, 3.5, rnd.random()])) for i in range(997)]
    df = spark.createDataFrame(rows, "store long, x double").repartition(7)
    order = [F.col("x").asc_nulls_first(), F.col("store").asc()]
    for n in (1, 3, 10, 2000):
        got = {r["store"]: r["b"] for r in ranking.exact_ntile(df, order, n, "b").collect()}
        want = {r["store"]: r["b"] for r in df.select("store", F.ntile(n).over(Window.orderBy(*order)).alias("b")).collect()}
        assert got == want


def test_exact_dense_ranks_match_window(spark):
    rnd = random.Random(5)
    rows = [(i, float(rnd.randint(-20, 20))) for i in range(500)] + [(999, None)]
    df = spark.createDataFrame(rows, "store long, v double")
    got = {r["store"]: (r["d"], r["a"]) for r in ranking.exact_dense_ranks(df, "v", "d", "a").collect()}
    want = {
        r["store"]: (r["d"], r["a"])
        for r in df.filter("v is not null")
        .select(
            "store",
            F.dense_rank().over(Window.orderBy(F.col("v").desc())).alias("d"),
            F.dense_rank().over(Window.orderBy("v")).alias("a"),
        )
        .collect()
    }
    assert {k: v for k, v in got.items() if k != 999} == want
    assert got[999] == (None, None)


@pytest.fixture(scope="module")
def small_feed():
    return data_dir("sf0.01")


def _exact(sql, base):
    con = duckdb.connect()
    for t in ("store_days", "store_day_corrections"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    return con.sql(sql).fetchall()


def test_approx_active_stores_within_bounds(spark, small_feed):
    from tillroll.sources.panel import CURRENT_PANEL_CTE

    exact = {
        (d, m): (n, c)
        for d, m, n, c in _exact(
            f"WITH {CURRENT_PANEL_CTE} SELECT district, date_trunc('month', date)::DATE, "
            "count(DISTINCT store), count(*) FROM panel WHERE open = 1 GROUP BY 1, 2",
            small_feed,
        )
    }
    got = jobs.approx_active_stores(spark, small_feed).collect()
    assert len(got) == len(exact)
    for r in got:
        n, c = exact[(r["district"], r["month"])]
        assert r["open_store_days"] == c
        if n < 100:
            assert r["active_stores"] == n
        else:
            assert abs(r["active_stores"] - n) <= 0.05 * n


def test_approx_quantiles_rank_bounds(spark, small_feed):
    sws = jobs.store_weekly_sales(spark, small_feed)
    values = {}
    for r in sws.filter("weekly_sales is not null").collect():
        values.setdefault(r["year_week"], []).append(r["weekly_sales"])
    for r in approx.approx_weekly_store_quantiles(sws).collect():
        v = sorted(values[r["year_week"]])
        n = len(v)
        assert r["n_stores"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_level_shift_found_at_the_break(spark):
    rows = []
    for i in range(40):
        yw = 202101 + i if i < 40 else None
        sales = 1000 + (i % 3) * 10 + (500 if i >= 20 else 0)
        rows.append((7, yw, yw % 100, sales, 0, 0, None, 0))
    sw = spark.createDataFrame(
        rows,
        "store long, year_week int, week_of_year int, weekly_sales long, promo_week int, holiday_week int, state_holiday_type string, school_holiday_week int",
    )
    shifts = anomalies.level_shifts(sw).collect()
    assert [(s["shift_week"], s["direction"]) for s in shifts] == [(202121, "up")]


def test_distant_breaks_and_a_step_between_flat_levels(spark):
    """Store 1 breaks twice, 26 weeks apart, with small waves; store 2 steps from one flat level to another."""
    weeks = [202101 + i for i in range(52)] + [202201 + i for i in range(26)]
    waves = [(1, w, 1000 + i % 3 * 10 + 500 * (i >= 26) + 900 * (i >= 52)) for i, w in enumerate(weeks)]
    flat = [(2, w, 1000 if i < 30 else 2000) for i, w in enumerate(weeks)]
    sw = spark.createDataFrame(waves + flat, "store long, year_week int, weekly_sales long")
    got = {(r["store"], r["shift_week"]) for r in anomalies.level_shifts(sw).collect()}
    assert got == {(1, 202127), (1, 202201), (2, 202131)}


def test_history_ends_at_the_origin_and_leaves_out_closed_stores(spark):
    rows = [(s, w) for s in (1, 2, 3) for w in (202310, 202311, 203312)]
    master = [(1, None), (2, dt.date(2023, 3, 1)), (3, dt.date(2024, 1, 1))]
    got = forecast.trading_history(
        spark.createDataFrame(rows, "store long, year_week int"),
        spark.createDataFrame(master, "store long, closed_on date"),
        dt.date(2023, 3, 13),
    )
    assert {tuple(r) for r in got.collect()} == {(s, w) for s in (1, 3) for w in (202310, 202311)}


def test_forecast_beats_store_mean_on_held_out_weeks(spark, small_feed):
    """Fit on weeks before 2023-W14, forecast 13 weeks, compare with each store's mean."""
    sw = jobs.store_week_frame(spark, small_feed).filter(F.col("year_week").between(202053, 202326))
    train = sw.filter(F.col("year_week") < 202314)
    test = sw.filter(F.col("year_week") >= 202314).select("store", "year_week", F.col("weekly_sales").alias("actual"))
    weeks = forecast.future_weeks(dt.date(2023, 3, 27), 13)
    fc = forecast.store_sales_forecast(train, weeks)
    naive = train.groupBy("store").agg(F.avg("weekly_sales").alias("naive"))
    j = test.join(fc, ["store", "year_week"]).join(naive, "store").filter(F.col("actual") > 0)
    errs = j.agg(
        F.avg(F.abs(F.col("forecast_sales") - F.col("actual"))).alias("model"),
        F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive"),
    ).first()
    assert errs["model"] < errs["naive"]


def test_scenario_adds_lift_only_on_planned_weeks(spark, small_feed):
    sw = jobs.store_week_frame(spark, small_feed)
    weeks = forecast.future_weeks(dt.date(2023, 7, 24), 4)
    plan = spark.createDataFrame(
        [(s, yw, p) for s in (1, 2, 3) for (yw, _), p in zip(weeks, (1, 0, 1, 0))],
        "store long, year_week int, promo_week int",
    )
    out = forecast.scenario_forecast(sw, plan).collect()
    lift = {r["store"]: r["residual_lift"] for r in intervention.residual_lift(intervention.residuals(sw)).collect()}
    for r in out:
        expect = r["baseline_sales"] + (lift.get(r["store"]) or 0.0) * r["planned_promo"]
        assert math.isclose(r["expected_sales"], expect, rel_tol=1e-12)
