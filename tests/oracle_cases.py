"""Each job paired with the reference SQL that states its result."""

from __future__ import annotations

from tillroll.operators import anomalies, intervention, kpis, quality, robustness, weekly
from tillroll.plans import jobs
from tillroll.sources import ingest, panel

# Values rounded to 2 places may legitimately differ by one unit in the last
# place when a double sits on a rounding boundary in one engine only.
ROUNDED = {"abs_": 0.0100001}
STATS = {"rel": 1e-7, "abs_": 1e-6}

CASES = {
    "ingest_store_days": (jobs.ingest_store_days, ingest.ACCEPTED_ROWS_SQL, {}),
    "quarantine_rejected_rows": (jobs.quarantine_rejected_rows, ingest.QUARANTINED_ROWS_SQL, {}),
    "current_store_days": (jobs.current_store_days, panel.CURRENT_STORE_DAYS_SQL, {}),
    "unmatched_corrections": (jobs.unmatched_corrections, panel.UNMATCHED_CORRECTIONS_SQL, {}),
    "batch_reconciliation": (jobs.batch_reconciliation, quality.BATCH_RECONCILIATION_SQL, {}),
    "late_arrival_report": (jobs.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL, {}),
    "publish_store_week": (jobs.publish_store_week, weekly.STORE_WEEK_SQL, STATS),
    "row_count": (jobs.row_count, quality.ROW_COUNT_SQL, {}),
    "duplicate_keys": (jobs.duplicate_keys, quality.DUPLICATE_KEYS_SQL, {}),
    "null_key_rows": (jobs.null_key_rows, quality.NULL_KEY_ROWS_SQL, {}),
    "date_range": (jobs.date_range, quality.DATE_RANGE_SQL, {}),
    "calendar_gaps": (jobs.calendar_gaps, quality.CALENDAR_GAPS_SQL, {}),
    "zero_sales_by_open": (jobs.zero_sales_by_open, quality.ZERO_SALES_BY_OPEN_SQL, {}),
    "open_zero_sales_rows": (jobs.open_zero_sales_rows, quality.OPEN_ZERO_SALES_ROWS_SQL, {}),
    "store_coverage": (jobs.store_coverage, quality.STORE_COVERAGE_SQL, {}),
    "store_gap_counts": (jobs.store_gap_counts, quality.STORE_GAP_COUNTS_SQL, {}),
    "holiday_flag_mismatch": (jobs.holiday_flag_mismatch, quality.HOLIDAY_FLAG_MISMATCH_SQL, {}),
    "store_master_conformance": (
        jobs.store_master_conformance,
        quality.STORE_MASTER_CONFORMANCE_SQL,
        {},
    ),
    "weekly_sales": (jobs.weekly_sales, weekly.WEEKLY_SALES_SQL, {}),
    "period_comparison": (jobs.period_comparison, weekly.PERIOD_COMPARISON_SQL, STATS),
    "rolling_sum_avg": (jobs.rolling_sum_avg, weekly.ROLLING_SUM_AVG_SQL, STATS),
    "week_of_year_profile": (jobs.week_of_year_profile, weekly.WEEK_OF_YEAR_PROFILE_SQL, STATS),
    "rolling_volatility": (jobs.rolling_volatility, weekly.ROLLING_VOLATILITY_SQL, ROUNDED),
    "district_weekly_sales": (jobs.district_weekly_sales, weekly.DISTRICT_WEEKLY_SALES_SQL, {}),
    "store_weekly_sales": (jobs.store_weekly_sales, weekly.STORE_WEEKLY_SALES_SQL, {}),
    "closure_impact": (jobs.closure_impact, robustness.CLOSURE_IMPACT_SQL, {}),
    "mean_vs_median": (jobs.mean_vs_median, robustness.MEAN_VS_MEDIAN_SQL, ROUNDED),
    "trimmed_mean": (jobs.trimmed_mean, robustness.TRIMMED_MEAN_SQL, ROUNDED),
    "weekly_ranks": (jobs.weekly_ranks, robustness.WEEKLY_RANKS_SQL, {}),
    "naive_lift": (jobs.naive_lift, intervention.NAIVE_LIFT_SQL, STATS),
    "naive_lift_top": (jobs.naive_lift_top, intervention.NAIVE_LIFT_TOP_SQL, STATS),
    "naive_lift_share": (jobs.naive_lift_share, intervention.NAIVE_LIFT_SHARE_SQL, ROUNDED),
    "matched_cells": (jobs.matched_cells, intervention.MATCHED_CELLS_SQL, STATS),
    "matched_cell_share": (jobs.matched_cell_share, intervention.MATCHED_CELL_SHARE_SQL, ROUNDED),
    "seasonal_baseline": (jobs.seasonal_baseline, intervention.SEASONAL_BASELINE_SQL, STATS),
    "residuals": (jobs.residuals, intervention.RESIDUALS_SQL, STATS),
    "residual_lift": (jobs.residual_lift, intervention.RESIDUAL_LIFT_SQL, STATS),
    "residual_lift_summary": (
        jobs.residual_lift_summary,
        intervention.RESIDUAL_LIFT_SUMMARY_SQL,
        STATS,
    ),
    "residual_lift_range": (jobs.residual_lift_range, intervention.RESIDUAL_LIFT_RANGE_SQL, STATS),
    "store_features": (jobs.store_features, intervention.STORE_FEATURES_SQL, STATS),
    "feature_buckets": (jobs.feature_buckets, intervention.FEATURE_BUCKETS_SQL, STATS),
    "lift_by_segment": (jobs.lift_by_segment, intervention.LIFT_BY_SEGMENT_SQL, ROUNDED),
    "headline_kpis": (jobs.headline_kpis, kpis.HEADLINE_KPIS_SQL, ROUNDED),
    "intervention_groups": (jobs.intervention_groups, intervention.INTERVENTION_GROUPS_SQL, ROUNDED),
    "lift_ranks": (jobs.lift_ranks, kpis.LIFT_RANKS_SQL, ROUNDED),
    "top_stores_by_lift": (jobs.top_stores_by_lift, kpis.TOP_STORES_BY_LIFT_SQL, ROUNDED),
    "bottom_stores_by_lift": (jobs.bottom_stores_by_lift, kpis.BOTTOM_STORES_BY_LIFT_SQL, ROUNDED),
    "lift_by_store_type": (jobs.lift_by_store_type, intervention.LIFT_BY_STORE_TYPE_SQL, ROUNDED),
    "promo_carryover": (jobs.promo_carryover, intervention.PROMO_CARRYOVER_SQL, STATS),
    "holiday_lift": (jobs.holiday_lift, intervention.HOLIDAY_LIFT_SQL, STATS),
    "promo_diff_in_diff": (jobs.promo_diff_in_diff, intervention.PROMO_DIFF_IN_DIFF_SQL, STATS),
    "sales_anomalies": (jobs.sales_anomalies, anomalies.SALES_ANOMALIES_SQL, STATS),
}
