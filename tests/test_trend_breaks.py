"""Changes of trend in made-up weekly series."""

from __future__ import annotations

import numpy as np

from tillroll.operators import trend_breaks

WEEKS = [202101 + i for i in range(52)] + [202201 + i for i in range(26)]


def test_a_bend_without_a_step_is_found_at_its_week(spark):
    rng = np.random.default_rng(4)
    series = {
        1: [1000 + 15 * max(0, i - 29) for i in range(78)],
        2: [1000 + 30 * min(i, 40) + rng.normal(0, 10) for i in range(78)],
        3: [1000 + 500 * (i >= 30) + rng.normal(0, 10) for i in range(78)],
        4: [1000 + 20 * i + rng.normal(0, 30) for i in range(78)],
        5: [0] * 78,
        6: [None] * 78,
        7: [10, 500, 20],
    }
    rows = [(s, w, None if v is None else int(v), "x") for s, vs in series.items() for w, v in zip(WEEKS, vs)]
    sw = spark.createDataFrame(rows, "store long, year_week int, weekly_sales long, score string")
    got = {r["store"]: r for r in trend_breaks.trend_breaks(sw).collect()}
    assert sorted(got) == [1, 2]
    assert (got[1]["shift_week"], got[1]["direction"]) == (WEEKS[30], "up")
    assert abs(got[1]["before_slope"]) < 1 and abs(got[1]["after_slope"] - 15) < 1
    assert abs(WEEKS.index(got[2]["shift_week"]) - 41) <= 2 and got[2]["direction"] == "down"
    assert trend_breaks.trend_breaks(sw.limit(0)).count() == 0


def test_segments_cost_least_of_all_cuts():
    rng = np.random.default_rng(1)
    y = np.concatenate([rng.normal(0, 1, 9), 3 * np.arange(7) + rng.normal(0, 1, 7), rng.normal(5, 1, 8)])
    lines, noise, shortest = trend_breaks._Lines(y), 0.5, 4

    def error(a, b):
        t = np.arange(a, b)
        return ((y[a:b] - np.polyval(np.polyfit(t, y[a:b], 1), t)) ** 2).sum() + 4 * np.log(len(y)) * noise

    def cuts(start):
        if start == len(y):
            yield 0.0, []
        for end in range(start + shortest, len(y) + 1):
            for rest, bounds in cuts(end):
                yield error(start, end) + rest, [end, *bounds]

    assert trend_breaks._segments(lines, len(y), noise, shortest) == [0, *min(cuts(0))[1]]


def test_series_are_searched_together_as_they_are_alone():
    rnd = np.random.default_rng(3)
    series = [np.abs(np.arange(n) - n // 2) * 9.0 + 400 + rnd.normal(0, 3, n) for n in (0, 5, 16, 40, 90, 61)] + [np.zeros(30)]
    alone = [(i, *found[1:]) for i, s in enumerate(series) for found in trend_breaks.breaks([s], 8, 5.0, 0.15)]
    assert {i for i, *_ in alone} >= {3, 4, 5}
    assert trend_breaks.breaks(series, 8, 5.0, 0.15) == alone


def test_stores_that_span_batches_are_searched_whole(spark):
    rows = [(s, 202101 + w, 1000 + 50 * s + (0 if w < 20 else 40 * (w - 20))) for s in (1, 2, 3) for w in range(40)]
    sw = spark.createDataFrame(rows, "store long, year_week int, weekly_sales long")
    whole = sorted(map(tuple, trend_breaks.trend_breaks(sw).collect()))
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        assert sorted(map(tuple, trend_breaks.trend_breaks(sw).collect())) == whole and len(whole) == 3
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
