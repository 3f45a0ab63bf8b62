"""Small hand-worked inputs with known answers, including odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.functions import iso_week
from tillroll.operators import intervention, kpis, quality, robustness, weekly

SW_SCHEMA = (
    "store long, year_week int, week_of_year int, weekly_sales long, promo_week int, "
    "holiday_week int, state_holiday_type string, school_holiday_week int"
)


def sw_frame(spark, rows):
    """Store weeks from (store, year_week, sales, promo, holiday) tuples."""
    full = [(s, yw, yw % 100, ws, p, h, None, 0) for s, yw, ws, p, h in rows]
    return spark.createDataFrame(full, SW_SCHEMA)


@pytest.fixture(scope="module")
def lift_weeks(spark):
    """Stores 1-4: clean weeks in 2013, promo weeks in 2014 lifted by 30, -10, 0, 50."""
    rows = []
    for store, delta in [(1, 30), (2, -10), (3, 0), (4, 50)]:
        for k in range(1, 6):
            rows.append((store, 201300 + k, 100 * k, 0, 0))
            if not (store == 4 and k == 5):
                rows.append((store, 201400 + k, 100 * k + delta, 1, 0))
    rows += [(1, 201406, 920, 1, 0), (1, 201501, 40, 0, 1), (1, 201502, 230, 1, 1)]
    return sw_frame(spark, rows)


def as_dict(df, key="store"):
    return {r[key]: r for r in df.collect()}


@pytest.mark.parametrize(
    "day, expected",
    [
        ("2012-12-31", 201301),
        ("2013-01-06", 201301),
        ("2013-01-07", 201302),
        ("2013-12-30", 201401),
        ("2016-01-03", 201553),
        ("1999-01-01", 199853),
        ("2021-01-03", 202053),
    ],
)
def test_iso_week(spark, day, expected):
    df = spark.createDataFrame([(dt.date.fromisoformat(day),)], "date date")
    assert df.select(iso_week("date")).first()[0] == expected


def test_residual_lift_hand_case(lift_weeks):
    lift = as_dict(intervention.residual_lift(intervention.residuals(lift_weeks)))
    assert sorted(lift) == [1, 2, 3]
    assert lift[1]["promo_weeks"] == 6 and lift[1]["nonpromo_weeks"] == 6
    assert lift[1]["residual_lift"] == pytest.approx(40)
    assert lift[2]["residual_lift"] == pytest.approx(-10)
    assert lift[3]["residual_lift"] == pytest.approx(0)


def test_residuals_drop_weeks_without_baseline(lift_weeks):
    res = intervention.residuals(lift_weeks)
    assert res.filter((F.col("store") == 1) & (F.col("year_week") == 201406)).count() == 0
    assert res.count() == lift_weeks.count() - 1


def test_naive_lift_hand_case(lift_weeks):
    top = intervention.naive_lift_top(lift_weeks).collect()
    assert [r["store"] for r in top] == [1, 3, 2]
    assert top[0]["promo_lift"] == pytest.approx(143.33333333)
    share = intervention.naive_lift_share(lift_weeks).first()
    assert tuple(share) == (3, 1, 33.33)


def test_matched_cells_need_two_weeks_each(lift_weeks):
    assert tuple(intervention.matched_cell_share(lift_weeks).first()) == (0, None, None)


def test_lift_summaries_hand_case(lift_weeks):
    lift = intervention.residual_lift(intervention.residuals(lift_weeks))
    s = intervention.residual_lift_summary(lift).first()
    assert s["stores_considered"] == 3
    assert s["mean_residual_promo"] == pytest.approx(6.6667, abs=1e-4)
    assert s["mean_residual_nonpromo"] == pytest.approx(-3.3333, abs=1e-4)
    assert s["mean_residual_lift"] == pytest.approx(10)
    assert (s["stores_positive_lift"], s["pct_stores_positive_lift"]) == (1, 33.33)
    r = intervention.residual_lift_range(lift).first()
    assert tuple(r) == pytest.approx((-10, 40, 10, 3))
    assert tuple(kpis.headline_kpis(lift).first()) == (3, 10.0, -10.0, 40.0, 33.33)


def test_intervention_groups_hand_case(lift_weeks):
    groups = as_dict(intervention.intervention_groups(intervention.residuals(lift_weeks)), "group_name")
    assert tuple(groups["Neither"])[1:] == (20, 0.0)
    assert tuple(groups["Promo only"])[1:] == (19, 15.79)
    assert tuple(groups["Holiday only"])[1:] == (1, -60.0)
    assert tuple(groups["Promo + Holiday"])[1:] == (1, 30.0)


def test_adding_to_promo_weeks_raises_lift_by_that_amount(lift_weeks):
    bumped = lift_weeks.withColumn(
        "weekly_sales",
        F.when(F.col("promo_week") == 1, F.col("weekly_sales") + 7).otherwise(F.col("weekly_sales")),
    )
    before = as_dict(intervention.residual_lift(intervention.residuals(lift_weeks)))
    after = as_dict(intervention.residual_lift(intervention.residuals(bumped)))
    for s in before:
        assert after[s]["residual_lift"] == pytest.approx(before[s]["residual_lift"] + 7)


def test_gap_counts_and_coverage(spark):
    days = [dt.date(2021, 1, d) for d in (1, 2, 2, 3, 10)]
    df = spark.createDataFrame([(7, d, 1) for d in days] + [(None, None, 1)], "store long, date date, sales long")
    gaps = as_dict(quality.store_gap_counts(df))
    assert gaps[7]["gap_count"] == 2
    cov = as_dict(quality.store_coverage(df))
    assert cov[7]["days_present"] == 5
    assert cov[None]["days_present"] == 1


def test_gap_counts_match_a_sorted_walk(spark):
    """The aggregate formula equals walking each store's sorted dates."""
    import random

    rnd = random.Random(3)
    rows = []
    for store in range(5):
        for _ in range(60):
            rows.append((store, dt.date(2022, 1, 1) + dt.timedelta(days=rnd.randrange(40)), 1))
    df = spark.createDataFrame(rows, "store long, date date, sales long")
    got = as_dict(quality.store_gap_counts(df, limit=None))
    for store in range(5):
        ds = sorted(d for s, d, _ in rows if s == store)
        walk = sum(1 for a, b in zip(ds, ds[1:]) if b - a != dt.timedelta(days=1))
        assert got[store]["gap_count"] == walk


def test_rolling_frames(spark):
    w = spark.createDataFrame([(202101 + i, 10 * (i + 1)) for i in range(12)], "year_week int, weekly_sales long")
    sums = weekly.rolling_sum_avg(w).orderBy("year_week").collect()
    vols = weekly.rolling_volatility(w).orderBy("year_week").collect()
    assert sums[0]["rolling_sum_11w"] == 10 and vols[0]["rolling_stddev_11w"] is None
    assert vols[1]["rolling_stddev_11w"] == 7.07
    assert sums[11]["rolling_sum_11w"] == 770 and sums[11]["rolling_avg_11w"] == 70
    assert vols[11]["rolling_stddev_11w"] == 33.17


def test_closure_impact_small_week(spark):
    day = dt.date(2021, 3, 1)
    df = spark.createDataFrame(
        [(1, day, 100, 1), (2, day, 5, 0), (3, day, 7, None)], "store long, date date, sales long, open int"
    )
    r = robustness.closure_impact(df).first()
    assert tuple(r)[1:] == (112, 100, 1, 3, 0.3333)


def test_mean_median_trimmed(spark):
    vals = [1, 2, 3, 10, 20, 40, 90, 100, 200, 1000]
    w = spark.createDataFrame([(202101 + i, v) for i, v in enumerate(vals)], "year_week int, weekly_sales long")
    assert tuple(robustness.mean_vs_median(w).first()) == (146.6, 30.0)
    assert tuple(robustness.trimmed_mean(w).first()) == ("trimmed_excluding_3_low_3_high", 40.0)
    six = w.filter(F.col("weekly_sales") <= 40)
    assert robustness.trimmed_mean(six).first()[1] is None


def test_trimmed_mean_ties_trimmed_once(spark):
    w = spark.createDataFrame([(202101 + i, 5) for i in range(7)], "year_week int, weekly_sales long")
    assert robustness.trimmed_mean(w).first()[1] == 5.0


def test_feature_buckets_sizes(spark):
    feats = spark.createDataFrame(
        [(i, 0.0, float(i % 4), None if i == 3 else float(-i)) for i in range(10)],
        "store long, residual_lift double, trend_slope double, seasonality_cv double",
    )
    b = intervention.feature_buckets(feats).collect()
    sizes = sorted(sum(1 for r in b if r["trend_tercile"] == k) for k in (1, 2, 3))
    assert sizes == [3, 3, 4]
    assert [sum(1 for r in b if r["trend_tercile"] == k) for k in (1, 2, 3)] == [4, 3, 3]
    cv = {r["store"]: r["seasonality_tercile"] for r in b}
    assert cv[3] == 1  # NULL sorts lowest


def test_top_stores_keep_ties(spark):
    lift = spark.createDataFrame(
        [(1, 5, 5, 9.0), (2, 5, 5, 9.0), (3, 5, 5, 7.004), (4, 5, 5, 7.001)],
        "store long, promo_weeks long, nonpromo_weeks long, residual_lift double",
    )
    top = kpis.top_stores_by_lift(kpis.lift_ranks(lift), n=2).collect()
    assert [r["residual_lift"] for r in top] == [9.0, 9.0, 7.0]
    bottom = kpis.bottom_stores_by_lift(kpis.lift_ranks(lift), n=1).collect()
    assert [r["store"] for r in bottom] == [4]


def test_store_week_holiday_codes(spark):
    monday = dt.date(2021, 3, 1)
    rows = [
        (1, monday, 10, 0, "a", 0),
        (1, monday + dt.timedelta(days=1), 10, 1, "c", 1),
        (2, monday, 10, None, "x", None),
        (3, monday, None, 0, None, 0),
    ]
    panel = spark.createDataFrame(
        rows, "store long, date date, sales long, promo int, state_holiday string, school_holiday int"
    )
    sw = as_dict(weekly.store_week(panel))
    assert (sw[1]["holiday_week"], sw[1]["state_holiday_strength"], sw[1]["state_holiday_type"]) == (1, 3, "c")
    assert (sw[2]["holiday_week"], sw[2]["state_holiday_strength"], sw[2]["state_holiday_type"]) == (1, 0, None)
    assert (sw[3]["holiday_week"], sw[3]["state_holiday_strength"], sw[3]["state_holiday_type"]) == (0, 0, None)
    assert float(sw[1]["promo_share"]) == 0.5 and sw[1]["promo_week"] == 1
    assert sw[2]["promo_share"] is None and sw[3]["weekly_sales"] is None


def test_holiday_lift_hand_case(spark):
    # Made-up residual rows: (store, promo_week, holiday_week, type, residual).
    rows = [
        (1, 0, 0, None, 10.0),
        (1, 0, 0, None, -10.0),
        (1, 0, 0, None, 3.0),
        (1, 0, 1, "a", 25.0),
        (1, 0, 1, "a", 15.0),
        (1, 1, 1, "a", 100.0),
        (1, 0, 1, "b", 50.0),
        (1, 0, 1, None, 5.0),
        (1, 0, 1, None, 7.0),
        (2, 0, 1, "c", 1.0),
        (2, 0, 1, "c", 2.0),
    ]
    res = spark.createDataFrame(
        rows,
        "store long, promo_week int, holiday_week int, state_holiday_type string, "
        "residual_sales double",
    )
    got = {
        (r["store"], r["state_holiday_type"]): (r["holiday_weeks"], r["clean_weeks"], r["holiday_lift"])
        for r in intervention.holiday_lift(res).collect()
    }
    assert set(got) == {(1, "a"), (1, None)}
    assert got[(1, "a")][:2] == (2, 3) and got[(1, "a")][2] == pytest.approx(19.0)
    assert got[(1, None)][:2] == (2, 3) and got[(1, None)][2] == pytest.approx(5.0)


def test_gaps_across_the_bounds_of_stored_spans(spark):
    # Days 63 and 64 after 1970-01-01, the days around it, and a repeated date.
    dates = ["1970-03-05", "1970-03-06", "1970-03-07", "1969-12-31", "1970-01-01", "1970-01-01"]
    df = spark.createDataFrame([(1, d) for d in dates] + [(2, dates[0])], "store long, day string").selectExpr("store", "date(day) AS date")
    counts = quality.store_gap_counts(df, limit=None)
    assert {r["store"]: r["gap_count"] for r in counts.collect()} == {1: 2, 2: 0}
    # No row is multiplied on the way.
    assert "Generate" not in counts._jdf.queryExecution().executedPlan().toString()
