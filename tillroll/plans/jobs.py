"""End-to-end jobs: read a folder of feed tables, run one report, return a DataFrame.

Each job takes ``(spark, base)`` where ``base`` holds the Parquet tables
``store_days``, ``store_day_corrections``, ``store_master``, ``feed_batches``
and ``region_holidays``. Jobs that must persist something (ingest, the
current panel, ``store_week``, streams) write under the shared folder named by
``spark.checkpoint.dir`` and return what they wrote; all others are lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import iso_week
from tillroll.operators import (
    anomalies,
    approx,
    clusters,
    forecast,
    intervention,
    joint_effects as joint,
    kpis,
    quality,
    robustness,
    segmentation,
    store_events,
    trend_breaks,
    weekly,
)
from tillroll.plans.storage import cut_lineage, dataset_dir
from tillroll.sources import history, ingest, panel, publish, tables
from tillroll.streaming import store_week_upsert, validation_counts

EARLY = (202101, 202110)
LATE = (202320, 202330)


# ---------------------------------------------------------------- shared inputs


def current(spark: SparkSession, base: str) -> DataFrame:
    """The current panel as a lazy DataFrame."""
    return panel.current_panel(tables.store_days(spark, base), tables.corrections(spark, base))


def store_week_frame(spark: SparkSession, base: str) -> DataFrame:
    return weekly.store_week(current(spark, base))


def store_week_table(spark: SparkSession, base: str) -> DataFrame:
    """``store_week`` computed once and checkpointed, for jobs that read it along several branches.

    Each branch prunes different columns, so without the cut Spark would scan,
    deduplicate and shuffle the daily feed once per branch. The store-week
    table is several times smaller than the days it rolls up.
    """
    return cut_lineage(store_week_frame(spark, base))


def chain_weekly(spark: SparkSession, base: str) -> DataFrame:
    return weekly.weekly_sales(current(spark, base))


def lift_frame(spark: SparkSession, base: str, min_weeks: int = 5) -> DataFrame:
    return intervention.residual_lift(intervention.residuals(store_week_frame(spark, base)), min_weeks)


# ---------------------------------------------------------------- ingest and panel


def ingest_store_days(spark: SparkSession, base: str) -> DataFrame:
    """Append new deliveries to the ingested feed table and return its accepted rows."""
    target = dataset_dir(spark, base, "feed")
    ingest.ingest_store_days(spark, tables.store_days(spark, base), target)
    return ingest.read_accepted(spark, target)


def quarantine_rejected_rows(spark: SparkSession, base: str) -> DataFrame:
    """Run the ingest (idempotent) and return the quarantined rows with their reason."""
    target = dataset_dir(spark, base, "feed")
    ingest.ingest_store_days(spark, tables.store_days(spark, base), target)
    return ingest.read_quarantined(spark, target)


def current_store_days(spark: SparkSession, base: str) -> DataFrame:
    """Upsert the current panel into its table, set aside unmatched corrections, return the table."""
    path = dataset_dir(spark, base, "current_store_days")
    panel.merge_panel(spark, current(spark, base), path)
    unmatched = panel.unmatched_corrections(
        tables.corrections(spark, base), tables.store_days(spark, base)
    )
    unmatched.write.mode("overwrite").parquet(dataset_dir(spark, base, "unmatched_corrections"))
    return panel.read_panel_table(spark, path)


def unmatched_corrections(spark: SparkSession, base: str) -> DataFrame:
    return panel.unmatched_corrections(
        tables.corrections(spark, base), tables.store_days(spark, base)
    )


def store_day_history(spark: SparkSession, base: str) -> DataFrame:
    """Write every store day's figures with the time over which they held."""
    spans = history.store_day_history(tables.store_days(spark, base), tables.corrections(spark, base))
    return history.write_history(spark, spans, dataset_dir(spark, base, "store_day_history"))


def publish_store_week(spark: SparkSession, base: str) -> DataFrame:
    """Write ``store_week`` and replace the catalog view of that name."""
    path = dataset_dir(spark, base, "store_week")
    return publish.publish_store_week(spark, store_week_frame(spark, base), path)


# ---------------------------------------------------------------- feed checks


def row_count(spark: SparkSession, base: str) -> DataFrame:
    return quality.row_count(tables.store_days(spark, base))


def duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    return quality.duplicate_keys(tables.store_days(spark, base))


def null_key_rows(spark: SparkSession, base: str) -> DataFrame:
    return quality.null_key_rows(tables.store_days(spark, base))


def date_range(spark: SparkSession, base: str) -> DataFrame:
    return quality.date_range(tables.store_days(spark, base))


def calendar_gaps(spark: SparkSession, base: str) -> DataFrame:
    return quality.calendar_gaps(tables.store_days(spark, base))


def zero_sales_by_open(spark: SparkSession, base: str) -> DataFrame:
    return quality.zero_sales_by_open(tables.store_days(spark, base))


def open_zero_sales_rows(spark: SparkSession, base: str) -> DataFrame:
    return quality.open_zero_sales_rows(tables.store_days(spark, base))


def store_coverage(spark: SparkSession, base: str) -> DataFrame:
    return quality.store_coverage(tables.store_days(spark, base))


def store_gap_counts(spark: SparkSession, base: str) -> DataFrame:
    return quality.store_gap_counts(tables.store_days(spark, base))


def holiday_flag_mismatch(spark: SparkSession, base: str) -> DataFrame:
    return quality.holiday_flag_mismatch(
        tables.store_days(spark, base), tables.region_holidays(spark, base)
    )


def batch_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return quality.batch_reconciliation(
        tables.feed_batches(spark, base), tables.store_days(spark, base)
    )


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    return quality.late_arrival_report(tables.store_days(spark, base))


def store_master_conformance(spark: SparkSession, base: str) -> DataFrame:
    return quality.store_master_conformance(current(spark, base), tables.store_master(spark, base))


# ---------------------------------------------------------------- chain weekly series


def weekly_sales(spark: SparkSession, base: str) -> DataFrame:
    return chain_weekly(spark, base)


def period_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Only days that can fall in the two ranges are read (date bound pushed to the scan)."""
    days = weekly.restrict_to_weeks(current(spark, base), [EARLY, LATE])
    return weekly.period_comparison(weekly.weekly_sales(days), EARLY, LATE)


def rolling_sum_avg(spark: SparkSession, base: str) -> DataFrame:
    return weekly.rolling_sum_avg(chain_weekly(spark, base))


def week_of_year_profile(spark: SparkSession, base: str) -> DataFrame:
    return weekly.week_of_year_profile(chain_weekly(spark, base))


def rolling_volatility(spark: SparkSession, base: str) -> DataFrame:
    return weekly.rolling_volatility(chain_weekly(spark, base))


def sales_preview(spark: SparkSession, base: str, limit: int = 20) -> DataFrame:
    """The first panel rows; only the versions of these few days are compared."""
    days = tables.store_days(spark, base)
    keys = F.broadcast(robustness.first_keys(days, panel.KEY, limit))
    wanted, fixes = (t.join(keys, panel.KEY, "left_semi") for t in (days, tables.corrections(spark, base)))
    return robustness.sales_preview(panel.current_panel(wanted, fixes), limit)


def closure_impact(spark: SparkSession, base: str) -> DataFrame:
    return robustness.closure_impact(current(spark, base))


def mean_vs_median(spark: SparkSession, base: str) -> DataFrame:
    return robustness.mean_vs_median(chain_weekly(spark, base))


def trimmed_mean(spark: SparkSession, base: str) -> DataFrame:
    return robustness.trimmed_mean(chain_weekly(spark, base))


def weekly_ranks(spark: SparkSession, base: str) -> DataFrame:
    return robustness.weekly_ranks(chain_weekly(spark, base))


def district_weekly_sales(spark: SparkSession, base: str) -> DataFrame:
    return weekly.district_weekly_sales(current(spark, base))


# ---------------------------------------------------------------- store level


def store_weekly_sales(spark: SparkSession, base: str) -> DataFrame:
    return weekly.store_weekly_sales(current(spark, base))


def store_week_preview(spark: SparkSession, base: str, limit: int = 10) -> DataFrame:
    """The first store weeks; only the days of these few weeks are rolled up."""
    days = tables.store_days(spark, base).withColumn("year_week", iso_week("date"))
    week = ["store", "year_week"]
    keys = robustness.first_keys(days, week, limit)
    wanted = days.join(F.broadcast(keys), week, "left_semi").drop("year_week")
    current_days = panel.current_panel(wanted, tables.corrections(spark, base))
    return robustness.store_week_preview(weekly.store_week(current_days), limit)


def store_period_means(spark: SparkSession, base: str) -> DataFrame:
    return segmentation.store_period_means(store_week_frame(spark, base), EARLY, LATE)


def trend_segments(spark: SparkSession, base: str) -> DataFrame:
    return segmentation.trend_segments(store_week_frame(spark, base), EARLY, LATE)


def store_seasonal_profile(spark: SparkSession, base: str) -> DataFrame:
    return segmentation.store_seasonal_profile(store_week_frame(spark, base))


def seasonality_strength(spark: SparkSession, base: str) -> DataFrame:
    return segmentation.seasonality_strength(store_week_frame(spark, base))


def trend_slope(spark: SparkSession, base: str) -> DataFrame:
    return segmentation.trend_slope(store_week_frame(spark, base))


def basket_trend(spark: SparkSession, base: str) -> DataFrame:
    return segmentation.basket_trend(current(spark, base))


def store_rolling_volatility(spark: SparkSession, base: str) -> DataFrame:
    return segmentation.store_rolling_volatility(store_week_frame(spark, base))


def day_of_week_profile(spark: SparkSession, base: str) -> DataFrame:
    return segmentation.day_of_week_profile(current(spark, base))


def promo_run_lengths(spark: SparkSession, base: str) -> DataFrame:
    return segmentation.promo_run_lengths(current(spark, base))


# ---------------------------------------------------------------- promotion lift


def naive_lift(spark: SparkSession, base: str) -> DataFrame:
    return intervention.naive_lift(store_week_frame(spark, base))


def naive_lift_top(spark: SparkSession, base: str) -> DataFrame:
    return intervention.naive_lift_top(store_week_frame(spark, base))


def naive_lift_share(spark: SparkSession, base: str) -> DataFrame:
    return intervention.naive_lift_share(store_week_frame(spark, base))


def matched_cells(spark: SparkSession, base: str) -> DataFrame:
    return intervention.matched_cells(store_week_frame(spark, base))


def matched_cell_share(spark: SparkSession, base: str) -> DataFrame:
    return intervention.matched_cell_share(store_week_frame(spark, base))


def seasonal_baseline(spark: SparkSession, base: str) -> DataFrame:
    return intervention.seasonal_baseline(store_week_frame(spark, base))


def residuals(spark: SparkSession, base: str) -> DataFrame:
    return intervention.residuals(store_week_frame(spark, base))


def residual_lift(spark: SparkSession, base: str) -> DataFrame:
    return lift_frame(spark, base)


def residual_lift_summary(spark: SparkSession, base: str) -> DataFrame:
    return intervention.residual_lift_summary(lift_frame(spark, base))


def residual_lift_range(spark: SparkSession, base: str) -> DataFrame:
    return intervention.residual_lift_range(lift_frame(spark, base))


def store_features(spark: SparkSession, base: str) -> DataFrame:
    return intervention.store_features(store_week_table(spark, base))


def feature_buckets(spark: SparkSession, base: str) -> DataFrame:
    # Both terciles order the same feature rows; compute them once.
    return intervention.feature_buckets(cut_lineage(store_features(spark, base)))


def lift_by_segment(spark: SparkSession, base: str) -> DataFrame:
    return intervention.lift_by_segment(feature_buckets(spark, base))


def headline_kpis(spark: SparkSession, base: str) -> DataFrame:
    return kpis.headline_kpis(lift_frame(spark, base))


def intervention_groups(spark: SparkSession, base: str) -> DataFrame:
    return intervention.intervention_groups(residuals(spark, base))


def lift_ranks(spark: SparkSession, base: str) -> DataFrame:
    # The ranks are joined back to the lift rows they were computed from.
    return kpis.lift_ranks(cut_lineage(lift_frame(spark, base)))


def top_stores_by_lift(spark: SparkSession, base: str) -> DataFrame:
    return kpis.top_stores_by_lift(lift_ranks(spark, base))


def bottom_stores_by_lift(spark: SparkSession, base: str) -> DataFrame:
    return kpis.bottom_stores_by_lift(lift_ranks(spark, base))


def lift_by_store_type(spark: SparkSession, base: str) -> DataFrame:
    return intervention.lift_by_store_type(lift_frame(spark, base), tables.store_master(spark, base))


def promo_carryover(spark: SparkSession, base: str) -> DataFrame:
    return intervention.promo_carryover(residuals(spark, base))


def holiday_lift(spark: SparkSession, base: str) -> DataFrame:
    return intervention.holiday_lift(residuals(spark, base))


def promo_diff_in_diff(spark: SparkSession, base: str) -> DataFrame:
    return intervention.promo_diff_in_diff(store_week_frame(spark, base))


def competitor_entry_shift(spark: SparkSession, base: str) -> DataFrame:
    return store_events.competitor_entry_shift(
        store_week_table(spark, base), tables.store_master(spark, base)
    )


def promo2_lift(spark: SparkSession, base: str) -> DataFrame:
    # Peers and participants are read from the same weeks.
    weeks = store_events.promo2_weeks(current(spark, base), tables.store_master(spark, base))
    return store_events.promo2_lift(cut_lineage(weeks))


def promo_duration_lift(spark: SparkSession, base: str) -> DataFrame:
    return store_events.promo_duration_lift(store_week_table(spark, base))


# ---------------------------------------------------------------- anomalies, sketches, models


def sales_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return anomalies.sales_anomalies(current(spark, base))


def level_shifts(spark: SparkSession, base: str) -> DataFrame:
    """Weeks where a store's sales level or trend breaks; ``kind`` tells which of the two."""
    sw = cut_lineage(store_week_frame(spark, base).select("store", "year_week", "weekly_sales"))
    levels = anomalies.level_shifts(sw).withColumn("kind", F.lit("level"))
    trends = trend_breaks.trend_breaks(sw).withColumn("kind", F.lit("trend"))
    return levels.unionByName(trends, allowMissingColumns=True)


def joint_effects(spark: SparkSession, base: str) -> DataFrame:
    """Effects of promotions and holidays on open-day sales, net of each other, of the store and of the day."""
    return joint.joint_effects(cut_lineage(joint.fit_input(current(spark, base))))


def approx_active_stores(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_active_stores(current(spark, base))


def approx_weekly_store_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_weekly_store_quantiles(store_weekly_sales(spark, base))


def store_clusters(spark: SparkSession, base: str) -> DataFrame:
    # k-means reads the features for scaling, fitting and assignment.
    return clusters.store_clusters(cut_lineage(store_features(spark, base)))


def _history(spark: SparkSession, base: str, horizon: int = 13) -> tuple[DataFrame, list]:
    """Weekly history of the stores that still trade, and the weeks to forecast."""
    sw = store_week_table(spark, base)
    origin = forecast.forecast_origin(sw).first()["origin_monday"]
    trading = forecast.trading_history(sw, tables.store_master(spark, base), origin)
    return trading, forecast.future_weeks(origin, horizon)


def store_sales_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Next 13 ISO weeks per store, promos planned as in the same weeks last year."""
    return forecast.store_sales_forecast(*_history(spark, base))


def scenario_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Next 13 ISO weeks per store if it repeats last year's calendar of daily promotions."""
    trading, weeks = _history(spark, base)
    return forecast.scenario_forecast(trading, forecast.last_year_plan(trading, weeks))


def forecast_backtest(spark: SparkSession, base: str) -> DataFrame:
    return forecast.forecast_backtest(store_week_table(spark, base))


# ---------------------------------------------------------------- streams


def stream_store_week_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Take in all deliveries that the stream has not seen yet, and return the weeks per store."""
    target = dataset_dir(spark, base, "stream_store_week")
    # The pattern fits a single delivered file as well as a folder of them.
    landing = f"{base}/store_days.parquet*"
    store_week_upsert.start(spark, landing, target, f"{target}/_checkpoint").awaitTermination()
    return store_week_upsert.read_result(spark, target)


def stream_validation_counts(spark: SparkSession, base: str) -> DataFrame:
    """Take in all deliveries that the stream has not seen yet, and return the counts per delivery."""
    target = dataset_dir(spark, base, "stream_validation_counts")
    landing = f"{base}/store_days.parquet*"
    validation_counts.start(spark, landing, target, f"{target}/_checkpoint").awaitTermination()
    return validation_counts.read_result(spark, target)
