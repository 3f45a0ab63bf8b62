"""Physical plan checks: JVM-only expressions, no product joins, pushdown and pruning."""

from __future__ import annotations

import re

import pytest

from tillroll.plans import jobs
from tests.support import data_dir

LAZY_JOBS = [
    "headline_kpis",
    "lift_by_segment",
    "residual_lift_summary",
    "store_gap_counts",
    "holiday_flag_mismatch",
    "closure_impact",
    "district_weekly_sales",
    "trend_segments",
    "promo_diff_in_diff",
    "sales_anomalies",
    "lift_ranks",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_and_no_product_joins(spark, base, name):
    plan = plan_of(getattr(jobs, name)(spark, base))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_period_comparison_pushes_date_bounds_to_the_scan(spark, base):
    plan = plan_of(jobs.period_comparison(spark, base))
    scans = [line for line in plan.splitlines() if "store_days" in line and "FileScan" in line]
    assert scans and all("GreaterThanOrEqual(date" in s for s in scans)


def test_row_count_reads_no_columns(spark, base):
    plan = plan_of(jobs.row_count(spark, base))
    assert "ReadSchema: struct<>" in plan


def test_residual_reports_scan_the_feed_once(spark, base):
    plan = plan_of(jobs.headline_kpis(spark, base))
    assert len(re.findall(r"FileScan parquet [^\n]*store_days", plan)) == 1


def test_daily_panel_is_never_collected_into_one_partition(spark, base):
    for df in (jobs.current(spark, base), jobs.store_week_frame(spark, base)):
        assert "SinglePartition" not in plan_of(df)


def test_dedupe_limits_versions_before_the_exchange(spark, base):
    plan = plan_of(jobs.current(spark, base))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize(
    "name", ["store_features", "feature_buckets", "store_sales_forecast", "scenario_forecast"]
)
def test_multi_branch_jobs_read_the_daily_feed_at_most_once(spark, base, name):
    """Jobs that read store_week along several branches build it once, then reuse it."""
    plan = plan_of(getattr(jobs, name)(spark, base))
    scans = [line for line in plan.splitlines() if "store_days" in line and "FileScan" in line]
    assert len(scans) <= 1, f"{name} scans the daily feed {len(scans)} times"
