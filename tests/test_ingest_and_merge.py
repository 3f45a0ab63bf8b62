"""Exactly-once ingest, resume after a stop, and the panel upsert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillroll.sources import ingest, panel
from tillroll.sources.tables import STORE_DAYS_SCHEMA

T0 = dt.datetime(2021, 1, 5, 3, 0)


def feed_rows():
    """Made-up deliveries: batch 1 clean, batch 2 with NULLs, a copy and a revision."""
    d1, d2 = dt.date(2021, 1, 4), dt.date(2021, 1, 5)
    return [
        (1, d1, 100, 10, 1, 0, "0", 0, "D01", 1, T0),
        (2, d1, 200, 20, 1, 1, " A", 0, "d02", 1, T0),
        (2, d1, 200, 20, 1, 1, " A", 0, "d02", 1, T0),
        (1, d2, None, 11, 1, 0, "0", 0, "D01", 2, T0 + dt.timedelta(days=1)),
        (None, d2, 50, 5, 1, 0, "0", 0, "D01", 2, T0 + dt.timedelta(days=1)),
        (2, d1, 250, 21, 1, 1, "a", 0, "D02", 2, T0 + dt.timedelta(days=1)),
    ]


def test_ingest_is_exactly_once(spark, scratch):
    feed = spark.createDataFrame(feed_rows(), STORE_DAYS_SCHEMA)
    target = f"{scratch}/feed"
    ingest.ingest_store_days(spark, feed, target)
    ingest.ingest_store_days(spark, feed, target)
    accepted = ingest.read_accepted(spark, target)
    quarantined = ingest.read_quarantined(spark, target)
    assert accepted.count() == 4
    assert sorted(r["reason"] for r in quarantined.collect()) == ["sales", "store"]
    assert accepted.count() + quarantined.count() == feed.count()


def test_ingest_resumes_after_a_stop_between_data_and_log(spark, scratch):
    feed = spark.createDataFrame(feed_rows(), STORE_DAYS_SCHEMA)
    target = f"{scratch}/feed"
    first = feed.filter(F.col("batch_id") == 1)
    ingest.ingest_store_days(spark, first, target)
    # Simulate a run that wrote its rows but stopped before logging them:
    # append batch 2 under a run id that never reaches the commit log.
    rows = (
        feed.filter(F.col("batch_id") == 2)
        .withColumn("reason", F.lit(None).cast("string"))
        .withColumn("outcome", F.lit("accepted"))
        .withColumn("ingest_run", F.lit("stopped-run"))
    )
    rows.write.mode("append").partitionBy("outcome", "date").parquet(f"{target}/rows")
    assert ingest.read_accepted(spark, target).count() == 3
    ingest.ingest_store_days(spark, feed, target)
    got = sorted(tuple(r) for r in ingest.read_accepted(spark, target).collect())
    want = sorted(tuple(r) for r in ingest.accepted_rows(feed).collect())
    assert got == want
    assert ingest.committed_batches(spark, target).select("batch_id").distinct().count() == 2


def test_panel_upsert_rewrites_only_changed_dates(spark, scratch):
    feed = spark.createDataFrame(feed_rows(), STORE_DAYS_SCHEMA)
    corr = spark.createDataFrame([], "correction_id long, store long, date date, sales long, customers int, open int, promo int, corrected_at timestamp_ntz, reason string")
    path = f"{scratch}/panel"
    current = panel.current_panel(feed, corr)
    panel.merge_panel(spark, current, path)
    assert panel.merge_panel(spark, current, path) == 0
    fix = spark.createDataFrame(
        [(9, 1, dt.date(2021, 1, 5), 77, None, None, None, T0 + dt.timedelta(days=9), "made up")],
        corr.schema,
    )
    changed = panel.current_panel(feed, fix)
    assert panel.merge_panel(spark, changed, path) == 1
    got = sorted(tuple(r) for r in panel.read_panel_table(spark, path).collect())
    assert got == sorted(tuple(r) for r in changed.collect())
    # A date that leaves the panel leaves the table too, once.
    fewer = changed.filter(F.col("date") != dt.date(2021, 1, 5))
    assert fewer.count() < changed.count()
    assert panel.merge_panel(spark, fewer, path) == 1
    assert panel.merge_panel(spark, fewer, path) == 0
    got = sorted(tuple(r) for r in panel.read_panel_table(spark, path).collect())
    assert got == sorted(tuple(r) for r in fewer.collect())


def test_latest_version_and_corrections(spark):
    feed = spark.createDataFrame(feed_rows(), STORE_DAYS_SCHEMA)
    corr = spark.createDataFrame(
        [
            (1, 2, dt.date(2021, 1, 4), 300, None, None, None, T0 + dt.timedelta(days=3), "a"),
            (2, 2, dt.date(2021, 1, 4), None, 33, None, None, T0 + dt.timedelta(days=3), "b"),
            (2, 2, dt.date(2021, 1, 4), None, 33, None, None, T0 + dt.timedelta(days=3), "b"),
            (3, 2, dt.date(2021, 1, 4), 310, None, 0, None, T0 + dt.timedelta(days=2), "older"),
            (4, 5, dt.date(2021, 1, 4), 1, None, None, None, T0, "no such day"),
        ],
        "correction_id long, store long, date date, sales long, customers int, open int, promo int, corrected_at timestamp_ntz, reason string",
    )
    rows = {(r["store"], r["date"]): r for r in panel.current_panel(feed, corr).collect()}
    r = rows[(2, dt.date(2021, 1, 4))]
    assert (r["sales"], r["customers"], r["open"], r["corrected"]) == (300, 33, 0, True)
    assert (r["state_holiday"], r["district"]) == ("a", "D02")
    assert rows[(1, dt.date(2021, 1, 4))]["corrected"] is False
    assert (5, dt.date(2021, 1, 4)) not in rows
    unmatched = panel.unmatched_corrections(corr, feed).collect()
    assert [u["correction_id"] for u in unmatched] == [4]
