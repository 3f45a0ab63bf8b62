"""Stream jobs: results after all deliveries, restarts and replayed micro-batches."""

from __future__ import annotations

import datetime as dt
import os

from tillroll.plans import jobs
from tillroll.sources.tables import STORE_DAYS_SCHEMA
from tillroll.streaming import store_week_upsert, validation_counts


def deliveries():
    """Made-up deliveries over two weeks; the third revises a day and adds a late one."""
    t = dt.datetime(2021, 1, 5, 4, 0)
    d = dt.date(2021, 1, 4)
    first = [
        (1, d, 100, 10, 1, 0, "0", 0, "D01", 1, t),
        (1, d, 100, 10, 1, 0, "0", 0, "D01", 1, t),
        (2, d, 50, 5, 1, 0, "0", 0, "D02", 1, t),
    ]
    second = [
        (1, d + dt.timedelta(days=7), 70, 7, 1, 0, "0", 0, "D01", 2, t + dt.timedelta(days=7)),
        (None, d, 9, 1, 1, 0, "0", 0, "D01", 2, t + dt.timedelta(days=7)),
    ]
    third = [
        (1, d, 120, 12, 1, 0, "0", 0, "D01", 3, t + dt.timedelta(days=8)),
        (2, d + dt.timedelta(days=1), None, 6, 1, 0, "0", 0, "D02", 3, t + dt.timedelta(days=8)),
    ]
    return [first, second, third]


def land(spark, folder, rows, stamp):
    """Write one delivery as its own file and date it so the stream reads it in order."""
    out = f"{folder}/delivery={stamp}"
    spark.createDataFrame(rows, STORE_DAYS_SCHEMA).coalesce(1).write.parquet(out)
    for name in os.listdir(out):
        os.utime(os.path.join(out, name), (1_600_000_000 + stamp, 1_600_000_000 + stamp))


EXPECTED_WEEKS = {(1, 202101): (120, 1), (2, 202101): (50, 2), (1, 202102): (70, 1)}


def test_upsert_handles_revisions_late_rows_and_restarts(spark, scratch):
    landing, target, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    batches = deliveries()
    land(spark, landing, batches[0], 1)
    store_week_upsert.start(spark, landing, target, ckpt, 1).awaitTermination()
    first = {(r["store"], r["year_week"]): (r["weekly_sales"], r["days"]) for r in store_week_upsert.read_result(spark, target).collect()}
    assert first == {(1, 202101): (100, 1), (2, 202101): (50, 1)}
    land(spark, landing, batches[1], 2)
    land(spark, landing, batches[2], 3)
    # A restart from the same checkpoint picks up only the new files.
    store_week_upsert.start(spark, landing, target, ckpt, 1).awaitTermination()
    got = {(r["store"], r["year_week"]): (r["weekly_sales"], r["days"]) for r in store_week_upsert.read_result(spark, target).collect()}
    assert got == EXPECTED_WEEKS


def test_upsert_replay_of_a_batch_changes_nothing(spark, scratch):
    target = f"{scratch}/out"
    batch = spark.createDataFrame(deliveries()[0] + deliveries()[2], STORE_DAYS_SCHEMA)
    store_week_upsert.upsert_batch(batch, 0, target)
    once = sorted(tuple(r) for r in store_week_upsert.read_result(spark, target).collect())
    store_week_upsert.upsert_batch(batch, 0, target)
    twice = sorted(tuple(r) for r in store_week_upsert.read_result(spark, target).collect())
    assert once == twice


def test_upsert_rewrites_only_the_weeks_it_touches(spark, scratch):
    target = f"{scratch}/out"
    files = lambda week: sorted(f for f in os.listdir(f"{target}/weeks/year_week={week}") if f.endswith(".parquet"))
    table = lambda: {(r["store"], r["year_week"]): (r["weekly_sales"], r["days"]) for r in spark.read.parquet(f"{target}/weeks").collect()}
    first, second, third = (spark.createDataFrame(d, STORE_DAYS_SCHEMA) for d in deliveries())
    store_week_upsert.upsert_batch(first, 0, target)
    store_week_upsert.upsert_batch(second, 1, target)
    untouched, rewritten = files(202102), files(202101)
    store_week_upsert.upsert_batch(third, 2, target)
    assert files(202102) == untouched and files(202101) != rewritten
    assert table() == EXPECTED_WEEKS
    store_week_upsert.upsert_batch(second, 1, target)
    store_week_upsert.upsert_batch(first.limit(0), 3, target)
    assert table() == EXPECTED_WEEKS


def test_validation_counts_per_delivery(spark, scratch):
    landing, target, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    for i, rows in enumerate(deliveries(), start=1):
        land(spark, landing, rows, i)
    validation_counts.start(spark, landing, target, ckpt, 1).awaitTermination()
    got = {r["batch_id"]: (r["rows"], r["rejected_rows"], r["copy_rows"]) for r in validation_counts.read_result(spark, target).collect()}
    assert got == {1: (3, 0, 1), 2: (2, 1, 0), 3: (2, 1, 0)}


def test_validation_counts_replayed_epoch_is_not_double_counted(spark, scratch):
    target = f"{scratch}/out"
    batch = spark.createDataFrame(deliveries()[0], STORE_DAYS_SCHEMA)
    validation_counts.count_batch(spark, batch, 0, target)
    validation_counts.count_batch(spark, batch, 0, target)
    r = validation_counts.read_result(spark, target).first()
    assert (r["rows"], r["copy_rows"]) == (3, 1)
    # The same delivery split across two micro-batches is still counted whole.
    more = spark.createDataFrame(deliveries()[0][:1], STORE_DAYS_SCHEMA)
    validation_counts.count_batch(spark, more, 1, target)
    r = validation_counts.read_result(spark, target).first()
    assert (r["rows"], r["copy_rows"]) == (4, 2)


def test_jobs_take_in_deliveries_that_arrive_later(spark, scratch):
    batches = deliveries()
    land(spark, f"{scratch}/store_days.parquet", batches[0], 1)
    assert jobs.stream_store_week_upsert(spark, scratch).count() == 2
    assert jobs.stream_validation_counts(spark, scratch).count() == 1
    land(spark, f"{scratch}/store_days.parquet", batches[1], 2)
    land(spark, f"{scratch}/store_days.parquet", batches[2], 3)
    weeks = jobs.stream_store_week_upsert(spark, scratch).collect()
    assert {(r["store"], r["year_week"]): (r["weekly_sales"], r["days"]) for r in weeks} == EXPECTED_WEEKS
    assert {r["batch_id"]: r["rows"] for r in jobs.stream_validation_counts(spark, scratch).collect()} == {1: 3, 2: 2, 3: 2}


def test_validation_counts_write_no_folder_for_each_delivery(spark, scratch):
    # Made-up deliveries of one row each.
    rows = [(1, dt.date(2021, 1, 4), 1, 1, 1, 0, "0", 0, "D01", i, dt.datetime(2021, 1, 5)) for i in range(40)]
    validation_counts.count_batch(spark, spark.createDataFrame(rows, STORE_DAYS_SCHEMA), 0, scratch)
    assert sum(len(folders) for _, folders, _ in os.walk(scratch)) == 4
    assert validation_counts.read_result(spark, scratch).count() == 40


def test_upsert_compares_versions_again_only_for_weeks_seen_before(spark, scratch, monkeypatch):
    calls, compare = [], store_week_upsert.best_version
    monkeypatch.setattr(store_week_upsert, "best_version", lambda days: calls.append(1) or compare(days))
    first, second, third = (spark.createDataFrame(d, STORE_DAYS_SCHEMA) for d in deliveries())
    store_week_upsert.upsert_batch(first, 0, scratch)
    store_week_upsert.upsert_batch(second.where("store is not null"), 1, scratch)
    assert len(calls) == 2
    store_week_upsert.upsert_batch(third, 2, scratch)
    assert len(calls) == 4
    got = {(r["store"], r["year_week"]): (r["weekly_sales"], r["days"]) for r in store_week_upsert.read_result(spark, scratch).collect()}
    assert got == EXPECTED_WEEKS
