"""The joint fit against a dense least-squares fit on small made-up panels."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np

from tillroll.operators.joint_effects import fit_input, joint_effects

SCHEMA = "store long, date date, sales long, open int, promo int, school_holiday int, state_holiday string"


def panel(seed, n_stores=9, n_days=25):
    rnd = random.Random(seed)
    rows = []
    for store in range(n_stores):
        for day in range(n_days):
            if rnd.random() < 0.7:
                holiday = rnd.choice(["0", "0", "0", None, "x", "a", "b"])
                rows.append((store, dt.date(2021, 1, 1) + dt.timedelta(day), rnd.randrange(50, 900), 1, rnd.randrange(2), rnd.randrange(2), holiday))
    return rows


def dense_fit(rows):
    stores, dates = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    design = [
        [r[4], r[5], r[6] in ("a", "b", "c")] + [r[0] == s for s in stores] + [r[1] == d for d in dates] for r in rows
    ]
    return np.linalg.lstsq(np.array(design, float), np.log([float(r[2]) for r in rows]), rcond=None)[0][:3]


def fitted(spark, rows):
    return {r["effect"]: r for r in joint_effects(fit_input(spark.createDataFrame(rows, SCHEMA))).collect()}


def test_joint_effects_equal_a_dense_fit(spark):
    rows = panel(1)
    ignored = [(1, dt.date(2021, 1, 3), 0, 1, 1, 0, "0"), (1, dt.date(2030, 1, 3), 70, 0, 1, 0, "0"), (2, dt.date(2021, 1, 4), 9, 1, None, 0, "0")]
    got = fitted(spark, rows + ignored)
    for (effect, row), expected in zip(got.items(), dense_fit(rows)):
        assert math.isclose(row["coefficient"], expected, rel_tol=1e-8, abs_tol=1e-10)
        assert math.isclose(row["pct_effect"], 100 * (math.exp(expected) - 1), rel_tol=1e-7, abs_tol=1e-8)
    assert list(got) == ["promo", "school_holiday", "state_holiday"]
    assert got["promo"]["flagged_days"] == sum(r[4] for r in rows)
    scaled = fitted(spark, [(*r[:2], r[2] * (1000 if r[0] == 3 else 1) * (7 if r[1].day == 9 else 1), *r[3:]) for r in rows])
    assert all(math.isclose(scaled[e]["coefficient"], got[e]["coefficient"], rel_tol=1e-7, abs_tol=1e-9) for e in got)


def test_effects_that_the_data_leave_open_are_null(spark):
    """State holidays fall on the same days everywhere; then school holidays copy the promotions."""
    rows = [(*r[:6], "a" if r[1].day % 5 == 0 else "0") for r in panel(2)]
    got = fitted(spark, rows)
    assert got["state_holiday"]["coefficient"] is None and got["state_holiday"]["flagged_days"] > 0
    assert got["promo"]["coefficient"] is not None and got["school_holiday"]["pct_effect"] is not None
    got = fitted(spark, [(*r[:5], r[4], r[6]) for r in panel(3)])
    assert got["promo"]["coefficient"] is None and got["school_holiday"]["coefficient"] is None
    assert got["state_holiday"]["coefficient"] is not None
    assert {tuple(r) for r in fitted(spark, []).values()} == {(e, 0, None, None) for e in ("promo", "school_holiday", "state_holiday")}


def test_stores_that_span_batches_are_fitted_whole(spark):
    rows = panel(5)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        got = fitted(spark, rows)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert np.allclose([r["coefficient"] for r in got.values()], dense_fit(rows), rtol=1e-8)
