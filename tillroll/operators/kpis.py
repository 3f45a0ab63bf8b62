"""Headline KPIs and store rankings by promotion lift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import ratio_rounded, stable_avg
from tillroll.operators.intervention import RESIDUALS_CTE
from tillroll.operators.ranking import exact_dense_ranks


def headline_kpis(lift: DataFrame) -> DataFrame:
    """Store count, mean/min/max lift and share of stores with positive lift, 2 dp.

    Stores with a NULL lift are left out; all values are NULL with no stores.
    """
    l = F.col("residual_lift")
    valid = lift.filter(l.isNotNull())
    n = F.count(F.lit(1))
    return valid.agg(
        n.alias("stores_considered"),
        F.round(stable_avg(l), 2).alias("avg_weekly_promo_lift"),
        F.round(F.min(l), 2).alias("min_weekly_promo_lift"),
        F.round(F.max(l), 2).alias("max_weekly_promo_lift"),
        ratio_rounded(F.count_if(l > 0), n, 2, scale=100).alias("pct_stores_positive_lift"),
    )


def lift_ranks(lift: DataFrame) -> DataFrame:
    """Dense ranks by unrounded lift from both ends; lift shown to 2 dp.

    Ranking on the unrounded value means stores whose lifts differ only past
    the second decimal still get different ranks.
    """
    valid = lift.filter(F.col("residual_lift").isNotNull()).select(
        "store", "promo_weeks", "nonpromo_weeks", "residual_lift"
    )
    ranked = exact_dense_ranks(valid, "residual_lift", "lift_rank_desc", "lift_rank_asc")
    return ranked.select(
        "store",
        "promo_weeks",
        "nonpromo_weeks",
        F.round("residual_lift", 2).alias("residual_lift"),
        "lift_rank_desc",
        "lift_rank_asc",
    )


def top_stores_by_lift(ranks: DataFrame, n: int = 20) -> DataFrame:
    """Stores with descending dense rank <= n, highest lift first; ties can exceed n."""
    return (
        ranks.filter(F.col("lift_rank_desc") <= n)
        .orderBy("lift_rank_desc", "store")
        .select("store", "promo_weeks", "nonpromo_weeks", "residual_lift")
    )


def bottom_stores_by_lift(ranks: DataFrame, n: int = 20) -> DataFrame:
    """Stores with ascending dense rank <= n, lowest lift first; ties can exceed n."""
    return (
        ranks.filter(F.col("lift_rank_asc") <= n)
        .orderBy("lift_rank_asc", "store")
        .select("store", "promo_weeks", "nonpromo_weeks", "residual_lift")
    )


# Reference SQL (DuckDB), used by the tests.
HEADLINE_KPIS_SQL = f"""
WITH {RESIDUALS_CTE}
SELECT count(*) AS stores_considered, round(avg(residual_lift), 2) AS avg_weekly_promo_lift,
  round(min(residual_lift), 2) AS min_weekly_promo_lift,
  round(max(residual_lift), 2) AS max_weekly_promo_lift,
  round(100.0 * count(*) FILTER (WHERE residual_lift > 0) / nullif(count(*), 0), 2)
    AS pct_stores_positive_lift
FROM lift WHERE residual_lift IS NOT NULL
"""

LIFT_RANKS_CTE = f"""
{RESIDUALS_CTE},
ranks AS (
  SELECT store, promo_weeks, nonpromo_weeks, round(residual_lift, 2) AS residual_lift,
    dense_rank() OVER (ORDER BY residual_lift DESC) AS lift_rank_desc,
    dense_rank() OVER (ORDER BY residual_lift) AS lift_rank_asc
  FROM lift WHERE residual_lift IS NOT NULL)
"""

LIFT_RANKS_SQL = f"WITH {LIFT_RANKS_CTE} SELECT * FROM ranks"

TOP_STORES_BY_LIFT_SQL = f"""
WITH {LIFT_RANKS_CTE}
SELECT store, promo_weeks, nonpromo_weeks, residual_lift FROM ranks WHERE lift_rank_desc <= 20
"""

BOTTOM_STORES_BY_LIFT_SQL = f"""
WITH {LIFT_RANKS_CTE}
SELECT store, promo_weeks, nonpromo_weeks, residual_lift FROM ranks WHERE lift_rank_asc <= 20
"""
