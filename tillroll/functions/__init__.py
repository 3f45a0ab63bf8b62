"""Column expressions shared by the operators."""

from tillroll.functions.columns import (
    avg_if,
    count_true,
    exact_mean,
    iso_monday,
    iso_week,
    iso_weekday,
    moments_stddev,
    pct,
    ratio_rounded,
    round_half_up,
    stable_avg,
    sum_true,
)

__all__ = [
    "avg_if",
    "count_true",
    "exact_mean",
    "iso_monday",
    "iso_week",
    "iso_weekday",
    "moments_stddev",
    "pct",
    "ratio_rounded",
    "round_half_up",
    "stable_avg",
    "sum_true",
]
