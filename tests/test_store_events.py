"""Hand-worked cases of store events, backtests, previews and the history of store days."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillroll.operators import forecast, quality, robustness, store_events
from tillroll.plans import jobs
from tillroll.sources import history, tables

FIGURES = ["store", "date", "sales", "customers", "open", "promo"]


def weeks(spark, rows):
    """Store weeks from (store, year_week, sales, promo) tuples."""
    full = [(s, yw, yw % 100, ws, p, 0, None, 0) for s, yw, ws, p in rows]
    return spark.createDataFrame(
        full,
        "store long, year_week int, week_of_year int, weekly_sales long, promo_week int, "
        "holiday_week int, state_holiday_type string, school_holiday_week int",
    )


def master(spark, **columns):
    """Store master rows for stores 1, 2, ...; columns not named are NULL."""
    n = len(next(iter(columns.values())))
    names = tables.STORE_MASTER_SCHEMA.names
    rows = [tuple(i + 1 if c == "store" else columns.get(c, [None] * n)[i] for c in names) for i in range(n)]
    return spark.createDataFrame(rows, tables.STORE_MASTER_SCHEMA)


def test_competitor_entry_halves_the_level(spark):
    rows = [(1, 202106 + k, 200 if k < 5 else 100, 0) for k in range(10)]
    rows += [(s, 202106 + k, 100, 0) for s in (2, 3) for k in range(10)] + [(1, 202120, None, 0)]
    # Store 2 has too few weeks before the opening and stays a peer; store 3 is not in the master.
    ref = master(spark, competition_open_since=[dt.date(2021, 3, 15), dt.date(2021, 2, 9)], competition_distance_m=[70, 80])
    found = store_events.competitor_entry_shift(weeks(spark, rows), ref).collect()
    assert [tuple(r) for r in found] == [(1, dt.date(2021, 3, 15), 70, 5, 5, 2.0, 1.0, 0.5)]


def test_promo2_lift_knows_months_and_joining_day(spark):
    days = [
        ("2020-01-06", 100),  # before the store joined
        ("2021-01-04", 150),
        ("2021-02-01", 100),
        ("2021-03-29", 70),  # one week with the next day
        ("2021-04-01", 80),
    ]
    rows = [(1, dt.date.fromisoformat(d), s) for d, s in days]
    rows += [(2, dt.date.fromisoformat(d), 100) for d, _ in days[:4]]
    panel = spark.createDataFrame(rows, "store long, date date, sales long")
    ref = master(spark, promo2=[1, 0], promo2_since=[dt.date(2021, 1, 1), None], promo2_interval=[" Jan, APRIL ", None])
    found = store_events.promo2_lift(store_events.promo2_weeks(panel, ref), min_weeks=1).collect()
    assert [tuple(r) for r in found] == [(1, 2, 2, 1.5, 1.0, 1.5)]


def test_promo_runs_cross_the_year_and_end_at_gaps(spark):
    rows = [(1, 202000 + k, 100, 0) for k in range(1, 7)]
    rows += [(1, 202053, 500, 1), (1, 202101, 130, 1), (1, 202102, 110, 1), (1, 202104, 120, 1), (1, 202106, 140, 1)]
    found = store_events.promo_duration_lift(weeks(spark, rows)).orderBy("run_weeks").collect()
    assert [tuple(r) for r in found] == [(1, 2, 2, 30.0, 30.0, 30.0), (3, 1, 2, 20.0, None, 10.0)]


def test_backtest_reads_nothing_of_the_tested_sales(spark):
    past = [(1, 202201 + k, 100, 0) for k in range(20)]
    tested = [(1, 202301, 130, 0), (1, 202302, 90, 0), (2, 202301, 50, 0)]
    found = forecast.forecast_backtest(weeks(spark, past + tested), (202301, 202310)).orderBy("year_week").collect()
    assert [tuple(r) for r in found] == [(1, 202301, 130, 100, 100.0), (1, 202302, 90, 100, 100.0)]


def test_backtest_beats_last_year(spark, test_data_dir):
    rows = jobs.forecast_backtest(spark, os.path.join(test_data_dir, "sf0.01")).filter("naive_sales is not null")
    error = lambda c: F.sum(F.abs(F.col(c) - F.col("weekly_sales")))
    ours, naive = rows.agg(error("forecast_sales"), error("naive_sales")).first()
    assert ours < naive


def test_history_spans(spark):
    day, at = dt.date(2021, 5, 3), lambda h: dt.datetime(2021, 5, 4, h)
    sent = [(1, at(2), 10), (2, at(3), 12), (2, at(3), 12), (3, at(4), 12), (4, at(6), 10)]
    feed = spark.createDataFrame(
        [(1, day, b, t, s, 5, 1, 0) for b, t, s in sent],
        "store long, date date, batch_id long, loaded_at timestamp_ntz, sales long, customers int, open int, promo int",
    )
    fixes = spark.createDataFrame(
        [(1, 1, day, at(1), None, 1), (2, 1, day, at(5), 15, None)],
        "correction_id long, store long, date date, corrected_at timestamp_ntz, sales long, promo int",
    ).selectExpr("*", "cast(null as int) as customers", "cast(null as int) as open")
    found = history.store_day_history(feed, fixes).orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, r.sales, r.promo) for r in found] == [
        (at(2), at(3), 10, 1),
        (at(3), at(5), 12, 1),
        (at(5), None, 15, 1),
    ]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_open_spans_are_the_current_panel(spark, test_data_dir, folder):
    base = os.path.join(test_data_dir, folder)
    still = jobs.store_day_history(spark, base).filter("valid_to is null").select(*FIGURES)
    panel = jobs.current(spark, base).select(*FIGURES)
    assert still.exceptAll(panel).count() == 0 and panel.exceptAll(still).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_previews_show_rows_of_their_tables(spark, test_data_dir, folder):
    base = os.path.join(test_data_dir, folder)
    for shown, table, n in (
        (jobs.sales_preview(spark, base), jobs.current(spark, base), 20),
        (jobs.store_week_preview(spark, base), jobs.store_week_frame(spark, base), 10),
    ):
        assert shown.count() == n and shown.exceptAll(table).count() == 0


def test_public_holiday_without_code_agrees_with_no_flag(spark):
    day = dt.date(2021, 5, 3)
    days = spark.createDataFrame(
        [(1, day, "X", "0", 0), (2, day, "X", None, 0), (3, day, "Y", "0", 0)],
        "store long, date date, district string, state_holiday string, school_holiday int",
    )
    calendar = spark.createDataFrame([("X", day, "public", None, "made up")], tables.REGION_HOLIDAYS_SCHEMA)
    found = quality.holiday_flag_mismatch(days, calendar).orderBy("store").collect()
    assert [(r.store, r.expected_code) for r in found] == [(1, None), (2, None)]


def test_forecast_of_a_fallen_store_and_of_one_that_always_has_a_promotion(spark):
    rows = [(1, 202101 + k, 100 if k < 10 else 5, 0) for k in range(20)] + [(2, 202101 + k, 40, 1) for k in range(20)]
    coming = forecast.future_weeks(dt.date(2021, 5, 17), 2)
    made = forecast.store_sales_forecast(weeks(spark, rows), coming).collect()
    assert {(r["store"], r["year_week"]): r["forecast_sales"] for r in made} == {
        (s, w): sales for s, sales in ((1, 5.0), (2, 40.0)) for w, _ in coming
    }


def test_first_keys_skip_nulls_and_copies(spark):
    rows = [(2, 1), (1, None), (None, 1), (3, 9), (3, 9), (2, 5), (4, 1), (3, 2)]
    df = spark.createDataFrame(rows, "a int, b int")
    assert [tuple(r) for r in robustness.first_keys(df, ["a", "b"], 3).collect()] == [(2, 1), (2, 5), (3, 2)]
