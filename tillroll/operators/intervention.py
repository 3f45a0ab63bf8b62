"""Promotion and holiday lift against a seasonal baseline.

The baseline of a store and ISO week number is the mean of its *clean* weeks
(no promo, no state holiday; school holidays do not matter). A store week's
residual is its sales minus that baseline; weeks whose cell has no clean week
have no baseline and drop out entirely. A store's lift is its mean promo
residual minus its mean non-promo residual. It is an association measured
against seasonality, not a causal effect.

Plan shape: the baseline is computed with a window over (store, week_of_year)
instead of joining ``store_week`` to its own aggregate, which reads the weekly
roll-up once and needs one exchange. Means that feed thresholds or ranks are
built from exact sums so they do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import exact_mean, ratio_rounded, stable_avg
from tillroll.operators.ranking import exact_ntile
from tillroll.operators.segmentation import seasonality_strength, trend_slope
from tillroll.operators.weekly import STORE_WEEK_CTE

EXACT = "decimal(38,0)"


def _is_clean(promo: str = "promo_week", holiday: str = "holiday_week") -> Column:
    return (F.col(promo) == 0) & (F.col(holiday) == 0)


def naive_lift(sw: DataFrame, min_weeks: int = 5) -> DataFrame:
    """Per store, promo-week mean minus non-promo-week mean, no seasonal control.

    Keeps stores with at least ``min_weeks`` weeks of each kind.
    """
    ws = F.col("weekly_sales")
    promo = F.col("promo_week")
    per = sw.groupBy("store").agg(
        F.count_if(promo == 1).alias("promo_weeks"),
        F.count_if(promo == 0).alias("nonpromo_weeks"),
        exact_mean(F.when(promo == 1, ws)).alias("promo_avg_weekly_sales"),
        exact_mean(F.when(promo == 0, ws)).alias("nonpromo_avg_weekly_sales"),
    )
    return per.filter(
        (F.col("promo_weeks") >= min_weeks) & (F.col("nonpromo_weeks") >= min_weeks)
    ).withColumn(
        "promo_lift", F.col("promo_avg_weekly_sales") - F.col("nonpromo_avg_weekly_sales")
    )


def naive_lift_top(sw: DataFrame, min_weeks: int = 5, limit: int = 20) -> DataFrame:
    """The ``limit`` stores with the largest naive lift (ties: smaller store; NULL last)."""
    return (
        naive_lift(sw, min_weeks)
        .orderBy(F.col("promo_lift").desc_nulls_last(), F.col("store").asc())
        .limit(limit)
    )


def naive_lift_share(sw: DataFrame, min_weeks: int = 5) -> DataFrame:
    """Count and share of eligible stores whose promo mean is strictly higher."""
    nl = naive_lift(sw, min_weeks)
    n = F.count(F.lit(1))
    higher = F.count_if(F.col("promo_avg_weekly_sales") > F.col("nonpromo_avg_weekly_sales"))
    return nl.agg(
        n.alias("stores_considered"),
        F.when(n > 0, higher).alias("stores_where_promo_gt_nonpromo"),
        ratio_rounded(higher, n, 2, scale=100).alias("pct_stores_promo_gt_nonpromo"),
    )


def matched_cells(sw: DataFrame, min_weeks: int = 2) -> DataFrame:
    """Promo against non-promo means within each store and ISO week number."""
    ws = F.col("weekly_sales")
    promo = F.col("promo_week")
    per = sw.groupBy("store", "week_of_year").agg(
        exact_mean(F.when(promo == 1, ws)).alias("promo_sales"),
        exact_mean(F.when(promo == 0, ws)).alias("non_promo_sales"),
        exact_mean(ws).alias("avg_sales"),
        F.count_if(promo == 1).alias("promo_weeks"),
        F.count_if(promo == 0).alias("nonpromo_weeks"),
    )
    return per.filter(
        (F.col("promo_weeks") >= min_weeks)
        & (F.col("nonpromo_weeks") >= min_weeks)
        & F.col("promo_sales").isNotNull()
        & F.col("non_promo_sales").isNotNull()
    )


def matched_cell_share(sw: DataFrame, min_weeks: int = 2) -> DataFrame:
    """Cells considered, cells where promo outsells non-promo, and their share."""
    cells = matched_cells(sw, min_weeks)
    n = F.count(F.lit(1))
    higher = F.count_if(F.col("promo_sales") > F.col("non_promo_sales"))
    return cells.agg(
        n.alias("store_woy_cells_considered"),
        F.when(n > 0, higher).alias("cells_where_promo_gt_nonpromo"),
        ratio_rounded(higher, n, 2, scale=100).alias("pct_cells_promo_gt_nonpromo"),
    )


def seasonal_baseline(sw: DataFrame) -> DataFrame:
    """Expected sales per (store, week_of_year) from its clean weeks."""
    return (
        sw.filter(_is_clean())
        .groupBy("store", "week_of_year")
        .agg(exact_mean("weekly_sales").alias("expected_sales"))
    )


RESIDUAL_COLUMNS = [
    "store",
    "year_week",
    "week_of_year",
    "weekly_sales",
    "promo_week",
    "holiday_week",
    "state_holiday_type",
    "school_holiday_week",
    "expected_sales",
    "residual_sales",
]


def residuals(sw: DataFrame) -> DataFrame:
    """Weekly sales minus the seasonal baseline, for store weeks that have one.

    Equivalent to an inner join of ``store_week`` with ``seasonal_baseline`` on
    (store, week_of_year), written as one window over that cell.
    """
    cell = Window.partitionBy("store", "week_of_year")
    clean = _is_clean()
    ws = F.col("weekly_sales")
    clean_sales = F.when(clean, ws)
    s = F.sum(clean_sales.cast(EXACT)).over(cell)
    c = F.count(clean_sales).over(cell)
    expected = F.try_divide(s.cast("double"), c.cast("double"))
    with_base = sw.withColumn("_clean_weeks", F.count_if(clean).over(cell)).withColumn(
        "expected_sales", expected
    )
    return (
        with_base.filter(F.col("_clean_weeks") > 0)
        .withColumn("residual_sales", ws.cast("double") - F.col("expected_sales"))
        .select(*RESIDUAL_COLUMNS)
    )


def residual_lift(res: DataFrame, min_weeks: int = 5) -> DataFrame:
    """Per store, mean promo residual minus mean non-promo residual.

    Holiday weeks count on either side. Keeps stores with at least
    ``min_weeks`` weeks of each kind.
    """
    promo = F.col("promo_week")
    r = F.col("residual_sales")
    per = res.groupBy("store").agg(
        F.count_if(promo == 1).alias("promo_weeks"),
        F.count_if(promo == 0).alias("nonpromo_weeks"),
        stable_avg(F.when(promo == 1, r)).alias("avg_residual_promo"),
        stable_avg(F.when(promo == 0, r)).alias("avg_residual_nonpromo"),
    )
    return per.filter(
        (F.col("promo_weeks") >= min_weeks) & (F.col("nonpromo_weeks") >= min_weeks)
    ).withColumn(
        "residual_lift", F.col("avg_residual_promo") - F.col("avg_residual_nonpromo")
    )


def _pct_positive(lift: Column, places: int = 2) -> Column:
    """100 * share of non-NULL lifts above 0, rounded."""
    return ratio_rounded(F.count_if(lift > 0), F.count(lift), places, scale=100)


def residual_lift_summary(lift: DataFrame) -> DataFrame:
    """Unweighted means across stores, and how many stores have positive lift."""
    n = F.count(F.lit(1))
    positive = F.count_if(F.col("residual_lift") > 0)
    return lift.agg(
        n.alias("stores_considered"),
        stable_avg("avg_residual_promo").alias("mean_residual_promo"),
        stable_avg("avg_residual_nonpromo").alias("mean_residual_nonpromo"),
        stable_avg("residual_lift").alias("mean_residual_lift"),
        positive.alias("stores_positive_lift"),
        ratio_rounded(positive, n, 2, scale=100).alias("pct_stores_positive_lift"),
    )


def residual_lift_range(lift: DataFrame) -> DataFrame:
    """Least, greatest and mean store lift, unrounded, and the store count."""
    l = F.col("residual_lift")
    return lift.agg(
        F.min(l).alias("min_lift"),
        F.max(l).alias("max_lift"),
        stable_avg(l).alias("avg_lift"),
        F.count(F.lit(1)).alias("stores"),
    )


def store_features(sw: DataFrame, min_weeks: int = 5) -> DataFrame:
    """Lift, trend slope and seasonality CV side by side for eligible stores.

    Slope and CV use all of a store's weeks, not only those with a baseline.
    The three inputs are all aggregated by store, so the joins line up on the
    same partitioning.
    """
    lift = residual_lift(residuals(sw), min_weeks).select("store", "residual_lift")
    slope = trend_slope(sw)
    cv = seasonality_strength(sw).select("store", "seasonality_cv")
    return lift.join(slope, "store").join(cv, "store").select(
        "store", "residual_lift", "trend_slope", "seasonality_cv"
    )


def feature_buckets(features: DataFrame, n: int = 3) -> DataFrame:
    """Independent equal-count buckets of trend slope and of seasonality (NULL lowest)."""
    trend = exact_ntile(
        features,
        [F.col("trend_slope").asc_nulls_first(), F.col("store").asc()],
        n,
        "trend_tercile",
    )
    return exact_ntile(
        trend,
        [F.col("seasonality_cv").asc_nulls_first(), F.col("store").asc()],
        n,
        "seasonality_tercile",
    )


TREND_LABELS = {1: "Declining (low slope)", 2: "Flat (mid slope)", 3: "Growing (high slope)"}
SEASONALITY_LABELS = {1: "Low seasonality", 2: "Medium seasonality", 3: "High seasonality"}


def _label(col: str, labels: dict[int, str]) -> Column:
    out = None
    for k, v in labels.items():
        out = F.when(F.col(col) == k, v) if out is None else out.when(F.col(col) == k, v)
    return out


def lift_by_segment(buckets: DataFrame) -> DataFrame:
    """Lift statistics per trend tercile and seasonality tercile (non-empty cells)."""
    l = F.col("residual_lift")
    agg = buckets.groupBy("trend_tercile", "seasonality_tercile").agg(
        F.count(F.lit(1)).alias("stores"),
        F.round(stable_avg(l), 2).alias("avg_residual_lift"),
        F.round(F.min(l), 2).alias("min_residual_lift"),
        F.round(F.max(l), 2).alias("max_residual_lift"),
        _pct_positive(l).alias("pct_stores_positive_lift"),
    )
    return agg.orderBy("trend_tercile", "seasonality_tercile").select(
        _label("trend_tercile", TREND_LABELS).alias("trend_bucket"),
        _label("seasonality_tercile", SEASONALITY_LABELS).alias("seasonality_bucket"),
        "stores",
        "avg_residual_lift",
        "min_residual_lift",
        "max_residual_lift",
        "pct_stores_positive_lift",
    )


GROUP_ORDER = ["Neither", "Promo only", "Holiday only", "Promo + Holiday"]


def label_interventions(res: DataFrame) -> DataFrame:
    """Name each store week's (promo_week, holiday_week) combination; others NULL."""
    p, h = F.col("promo_week"), F.col("holiday_week")
    name = (
        F.when((p == 0) & (h == 0), "Neither")
        .when((p == 1) & (h == 0), "Promo only")
        .when((p == 0) & (h == 1), "Holiday only")
        .when((p == 1) & (h == 1), "Promo + Holiday")
    )
    return res.withColumn("group_name", name)


def intervention_groups(res: DataFrame) -> DataFrame:
    """Store weeks and mean residual per promo/holiday combination, all stores."""
    return (
        label_interventions(res)
        .groupBy("group_name")
        .agg(
            F.count(F.lit(1)).alias("store_weeks"),
            F.round(stable_avg("residual_sales"), 2).alias("avg_residual"),
        )
    )


def holiday_lift(res: DataFrame, min_weeks: int = 2) -> DataFrame:
    """Per store and state-holiday type, the residual of holiday weeks without promo.

    ``holiday_lift`` is the mean residual of the store's non-promo weeks of
    that holiday type minus the mean residual of its clean weeks, so it is
    measured against the same seasonal baseline as promo lift. A NULL type is
    an unrecognised holiday code. Keeps (store, type) pairs with at least
    ``min_weeks`` such weeks.

    One aggregate per (store, holiday flag, type) carries all the sums; the
    clean mean is then read across a store's few aggregated rows.
    """
    groups = (
        res.filter(F.col("promo_week") == 0)
        .groupBy("store", "holiday_week", "state_holiday_type")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg("residual_sales").alias("_mean"),
        )
    )
    per_store = Window.partitionBy("store")
    is_clean = F.col("holiday_week") == 0
    with_clean = groups.select(
        "*",
        F.max(F.when(is_clean, F.col("_n"))).over(per_store).alias("clean_weeks"),
        F.max(F.when(is_clean, F.col("_mean"))).over(per_store).alias("_clean_mean"),
    )
    return with_clean.filter(
        (F.col("holiday_week") == 1) & (F.col("_n") >= min_weeks) & F.col("clean_weeks").isNotNull()
    ).select(
        "store",
        "state_holiday_type",
        F.col("_n").alias("holiday_weeks"),
        "clean_weeks",
        (F.col("_mean") - F.col("_clean_mean")).alias("holiday_lift"),
    )


def promo_carryover(res: DataFrame) -> DataFrame:
    """Mean residual of non-promo weeks right after a promo week against other non-promo weeks.

    "Right after" means the store's previous residual row, in week order.
    """
    prev = F.lag("promo_week").over(Window.partitionBy("store").orderBy("year_week"))
    r = F.col("residual_sales")
    flagged = res.withColumn("_prev", prev)
    nonpromo = (F.col("promo_week") == 0) & r.isNotNull()
    after = nonpromo & (F.col("_prev") == 1)
    other = nonpromo & ~F.coalesce(F.col("_prev") == 1, F.lit(False))
    per = flagged.groupBy("store").agg(
        F.count_if(after).alias("after_weeks"),
        F.count_if(other).alias("other_weeks"),
        stable_avg(F.when(after, r)).alias("_after"),
        stable_avg(F.when(other, r)).alias("_other"),
    )
    return per.filter((F.col("after_weeks") > 0) & (F.col("other_weeks") > 0)).select(
        "store", "after_weeks", "other_weeks", (F.col("_after") - F.col("_other")).alias("carryover")
    )


def promo_diff_in_diff(sw: DataFrame, cutover: int = 202227) -> DataFrame:
    """Difference-in-differences of weekly sales around ``cutover``.

    A store is treated when its share of promo weeks after the cut-over exceeds
    the share before it (compared on integers); stores lacking either period
    are left out. Group means pool the group's store weeks. Both groups always
    get a row; an empty group has 0 stores and NULL means.
    """
    post = F.col("year_week") >= cutover
    pre = ~post
    ws = F.col("weekly_sales")
    promo = F.col("promo_week") == 1
    per = sw.groupBy("store").agg(
        F.count_if(pre).alias("n_pre"),
        F.count_if(post).alias("n_post"),
        F.count_if(pre & promo).alias("p_pre"),
        F.count_if(post & promo).alias("p_post"),
        F.sum(F.when(pre, ws).cast(EXACT)).alias("s_pre"),
        F.count(F.when(pre, ws)).alias("c_pre"),
        F.sum(F.when(post, ws).cast(EXACT)).alias("s_post"),
        F.count(F.when(post, ws)).alias("c_post"),
    )
    eligible = per.filter((F.col("n_pre") > 0) & (F.col("n_post") > 0)).withColumn(
        "treated",
        F.col("p_post").cast(EXACT) * F.col("n_pre").cast(EXACT)
        > F.col("p_pre").cast(EXACT) * F.col("n_post").cast(EXACT),
    )

    def group_stats(flag: Column, prefix: str) -> list[Column]:
        def mean(s: str, c: str) -> Column:
            return F.try_divide(
                F.sum(F.when(flag, F.col(s))).cast("double"),
                F.sum(F.when(flag, F.col(c))).cast("double"),
            )

        return [
            F.count_if(flag).alias(f"{prefix}_stores"),
            mean("s_pre", "c_pre").alias(f"{prefix}_pre"),
            mean("s_post", "c_post").alias(f"{prefix}_post"),
        ]

    t = F.col("treated")
    g = eligible.agg(*group_stats(t, "t"), *group_stats(~t, "c"))
    did = (F.col("t_post") - F.col("t_pre")) - (F.col("c_post") - F.col("c_pre"))
    rows = F.array(
        F.struct(
            F.lit("treated").alias("group_name"),
            F.col("t_stores").alias("stores"),
            F.col("t_pre").alias("pre_avg"),
            F.col("t_post").alias("post_avg"),
            did.alias("did"),
        ),
        F.struct(
            F.lit("control").alias("group_name"),
            F.col("c_stores").alias("stores"),
            F.col("c_pre").alias("pre_avg"),
            F.col("c_post").alias("post_avg"),
            did.alias("did"),
        ),
    )
    return g.select(F.inline(rows))


def lift_by_store_type(lift: DataFrame, master: DataFrame) -> DataFrame:
    """Lift statistics per store type and assortment from the store master.

    Stores absent from the master drop out; codes compare trimmed and lower-cased.
    """
    ref = master.select(
        "store",
        F.lower(F.trim("store_type")).alias("store_type"),
        F.lower(F.trim("assortment")).alias("assortment"),
    )
    l = F.col("residual_lift")
    return (
        lift.join(ref, "store")
        .groupBy("store_type", "assortment")
        .agg(
            F.count(F.lit(1)).alias("stores"),
            F.round(stable_avg(l), 2).alias("avg_residual_lift"),
            _pct_positive(l).alias("pct_stores_positive_lift"),
        )
    )


# Reference SQL (DuckDB), used by the tests. Residuals use the inner join of
# store_week with its baseline rather than the window above.
NAIVE_LIFT_CTE = f"""
{STORE_WEEK_CTE},
naive AS (
  SELECT * FROM (
    SELECT store,
      count(*) FILTER (WHERE promo_week = 1) AS promo_weeks,
      count(*) FILTER (WHERE promo_week = 0) AS nonpromo_weeks,
      avg(weekly_sales) FILTER (WHERE promo_week = 1) AS promo_avg_weekly_sales,
      avg(weekly_sales) FILTER (WHERE promo_week = 0) AS nonpromo_avg_weekly_sales
    FROM sw GROUP BY store)
  WHERE promo_weeks >= 5 AND nonpromo_weeks >= 5)
"""

NAIVE_LIFT_SQL = f"""
WITH {NAIVE_LIFT_CTE}
SELECT *, promo_avg_weekly_sales - nonpromo_avg_weekly_sales AS promo_lift FROM naive
"""

NAIVE_LIFT_TOP_SQL = f"""
WITH {NAIVE_LIFT_CTE}
SELECT *, promo_avg_weekly_sales - nonpromo_avg_weekly_sales AS promo_lift FROM naive
ORDER BY promo_lift DESC NULLS LAST, store LIMIT 20
"""

NAIVE_LIFT_SHARE_SQL = f"""
WITH {NAIVE_LIFT_CTE}
SELECT count(*) AS stores_considered,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (
    WHERE promo_avg_weekly_sales > nonpromo_avg_weekly_sales) END AS stores_where_promo_gt_nonpromo,
  round(100.0 * count(*) FILTER (WHERE promo_avg_weekly_sales > nonpromo_avg_weekly_sales)
        / nullif(count(*), 0), 2) AS pct_stores_promo_gt_nonpromo
FROM naive
"""

MATCHED_CELLS_CTE = f"""
{STORE_WEEK_CTE},
cells AS (
  SELECT * FROM (
    SELECT store, week_of_year,
      avg(weekly_sales) FILTER (WHERE promo_week = 1) AS promo_sales,
      avg(weekly_sales) FILTER (WHERE promo_week = 0) AS non_promo_sales,
      avg(weekly_sales) AS avg_sales,
      count(*) FILTER (WHERE promo_week = 1) AS promo_weeks,
      count(*) FILTER (WHERE promo_week = 0) AS nonpromo_weeks
    FROM sw GROUP BY 1, 2)
  WHERE promo_weeks >= 2 AND nonpromo_weeks >= 2
    AND promo_sales IS NOT NULL AND non_promo_sales IS NOT NULL)
"""

MATCHED_CELLS_SQL = f"WITH {MATCHED_CELLS_CTE} SELECT * FROM cells"

MATCHED_CELL_SHARE_SQL = f"""
WITH {MATCHED_CELLS_CTE}
SELECT count(*) AS store_woy_cells_considered,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE promo_sales > non_promo_sales) END
    AS cells_where_promo_gt_nonpromo,
  round(100.0 * count(*) FILTER (WHERE promo_sales > non_promo_sales) / nullif(count(*), 0), 2)
    AS pct_cells_promo_gt_nonpromo
FROM cells
"""

RESIDUALS_CTE = f"""
{STORE_WEEK_CTE},
baseline AS (
  SELECT store, week_of_year, avg(weekly_sales) AS expected_sales
  FROM sw WHERE promo_week = 0 AND holiday_week = 0 GROUP BY 1, 2),
res AS (
  SELECT sw.store, sw.year_week, sw.week_of_year, sw.weekly_sales, sw.promo_week, sw.holiday_week,
    sw.state_holiday_type, sw.school_holiday_week, b.expected_sales,
    sw.weekly_sales - b.expected_sales AS residual_sales
  FROM sw JOIN baseline b ON b.store = sw.store AND b.week_of_year = sw.week_of_year),
lift AS (
  SELECT *, avg_residual_promo - avg_residual_nonpromo AS residual_lift FROM (
    SELECT store,
      count(*) FILTER (WHERE promo_week = 1) AS promo_weeks,
      count(*) FILTER (WHERE promo_week = 0) AS nonpromo_weeks,
      avg(residual_sales) FILTER (WHERE promo_week = 1) AS avg_residual_promo,
      avg(residual_sales) FILTER (WHERE promo_week = 0) AS avg_residual_nonpromo
    FROM res GROUP BY store)
  WHERE promo_weeks >= 5 AND nonpromo_weeks >= 5)
"""

SEASONAL_BASELINE_SQL = f"WITH {RESIDUALS_CTE} SELECT * FROM baseline"

RESIDUALS_SQL = f"WITH {RESIDUALS_CTE} SELECT * FROM res"

RESIDUAL_LIFT_SQL = f"WITH {RESIDUALS_CTE} SELECT * FROM lift"

RESIDUAL_LIFT_SUMMARY_SQL = f"""
WITH {RESIDUALS_CTE}
SELECT count(*) AS stores_considered, avg(avg_residual_promo) AS mean_residual_promo,
  avg(avg_residual_nonpromo) AS mean_residual_nonpromo, avg(residual_lift) AS mean_residual_lift,
  count(*) FILTER (WHERE residual_lift > 0) AS stores_positive_lift,
  round(100.0 * count(*) FILTER (WHERE residual_lift > 0) / nullif(count(*), 0), 2)
    AS pct_stores_positive_lift
FROM lift
"""

RESIDUAL_LIFT_RANGE_SQL = f"""
WITH {RESIDUALS_CTE}
SELECT min(residual_lift) AS min_lift, max(residual_lift) AS max_lift,
  avg(residual_lift) AS avg_lift, count(*) AS stores
FROM lift
"""

FEATURES_CTE = f"""
{RESIDUALS_CTE},
t AS (SELECT store, weekly_sales, row_number() OVER (PARTITION BY store ORDER BY year_week) AS t
      FROM sw),
slope AS (SELECT store, CASE WHEN count(weekly_sales) >= 2 THEN regr_slope(weekly_sales, t) END
            AS trend_slope FROM t GROUP BY store),
prof AS (SELECT store, week_of_year, avg(weekly_sales) AS v FROM sw GROUP BY 1, 2),
cv AS (SELECT store, CASE WHEN avg(v) <> 0 THEN stddev_samp(v) / avg(v) END AS seasonality_cv
       FROM prof GROUP BY store),
features AS (
  SELECT lift.store, lift.residual_lift, slope.trend_slope, cv.seasonality_cv
  FROM lift JOIN slope ON slope.store = lift.store JOIN cv ON cv.store = lift.store),
buckets AS (
  SELECT *,
    ntile(3) OVER (ORDER BY trend_slope NULLS FIRST, store) AS trend_tercile,
    ntile(3) OVER (ORDER BY seasonality_cv NULLS FIRST, store) AS seasonality_tercile
  FROM features)
"""

STORE_FEATURES_SQL = f"WITH {FEATURES_CTE} SELECT * FROM features"

FEATURE_BUCKETS_SQL = f"WITH {FEATURES_CTE} SELECT * FROM buckets"

LIFT_BY_SEGMENT_SQL = f"""
WITH {FEATURES_CTE}
SELECT
  CASE trend_tercile WHEN 1 THEN 'Declining (low slope)' WHEN 2 THEN 'Flat (mid slope)'
    WHEN 3 THEN 'Growing (high slope)' END AS trend_bucket,
  CASE seasonality_tercile WHEN 1 THEN 'Low seasonality' WHEN 2 THEN 'Medium seasonality'
    WHEN 3 THEN 'High seasonality' END AS seasonality_bucket,
  count(*) AS stores, round(avg(residual_lift), 2) AS avg_residual_lift,
  round(min(residual_lift), 2) AS min_residual_lift, round(max(residual_lift), 2) AS max_residual_lift,
  round(100.0 * count(*) FILTER (WHERE residual_lift > 0) / nullif(count(residual_lift), 0), 2)
    AS pct_stores_positive_lift
FROM buckets GROUP BY trend_tercile, seasonality_tercile
"""

INTERVENTION_GROUPS_SQL = f"""
WITH {RESIDUALS_CTE}
SELECT CASE WHEN promo_week = 0 AND holiday_week = 0 THEN 'Neither'
            WHEN promo_week = 1 AND holiday_week = 0 THEN 'Promo only'
            WHEN promo_week = 0 AND holiday_week = 1 THEN 'Holiday only'
            WHEN promo_week = 1 AND holiday_week = 1 THEN 'Promo + Holiday' END AS group_name,
  count(*) AS store_weeks, round(avg(residual_sales), 2) AS avg_residual
FROM res GROUP BY 1
"""

PROMO_CARRYOVER_SQL = f"""
WITH {RESIDUALS_CTE},
f AS (SELECT *, lag(promo_week) OVER (PARTITION BY store ORDER BY year_week) AS prev FROM res),
g AS (SELECT store, residual_sales, coalesce(prev = 1, false) AS after_promo
      FROM f WHERE promo_week = 0 AND residual_sales IS NOT NULL)
SELECT store, count(*) FILTER (WHERE after_promo) AS after_weeks,
  count(*) FILTER (WHERE NOT after_promo) AS other_weeks,
  avg(residual_sales) FILTER (WHERE after_promo) - avg(residual_sales) FILTER (WHERE NOT after_promo)
    AS carryover
FROM g GROUP BY store
HAVING count(*) FILTER (WHERE after_promo) > 0 AND count(*) FILTER (WHERE NOT after_promo) > 0
"""

PROMO_DIFF_IN_DIFF_SQL = f"""
WITH {STORE_WEEK_CTE},
s AS (
  SELECT store,
    avg(CASE WHEN promo_week = 1 THEN 1.0 ELSE 0.0 END) FILTER (WHERE year_week < 202227) AS share_pre,
    avg(CASE WHEN promo_week = 1 THEN 1.0 ELSE 0.0 END) FILTER (WHERE year_week >= 202227) AS share_post
  FROM sw GROUP BY store),
g AS (SELECT store, CASE WHEN share_post > share_pre THEN 'treated' ELSE 'control' END AS group_name
      FROM s WHERE share_pre IS NOT NULL AND share_post IS NOT NULL),
names AS (SELECT * FROM (VALUES ('treated'), ('control')) v(group_name)),
m AS (
  SELECT names.group_name, count(DISTINCT g.store) AS stores,
    avg(sw.weekly_sales) FILTER (WHERE sw.year_week < 202227) AS pre_avg,
    avg(sw.weekly_sales) FILTER (WHERE sw.year_week >= 202227) AS post_avg
  FROM names LEFT JOIN g ON g.group_name = names.group_name LEFT JOIN sw ON sw.store = g.store
  GROUP BY names.group_name)
SELECT group_name, stores, pre_avg, post_avg,
  (SELECT (t.post_avg - t.pre_avg) - (c.post_avg - c.pre_avg) FROM m t, m c
   WHERE t.group_name = 'treated' AND c.group_name = 'control') AS did
FROM m
"""

LIFT_BY_STORE_TYPE_SQL = f"""
WITH {RESIDUALS_CTE}
SELECT lower(trim(m.store_type)) AS store_type, lower(trim(m.assortment)) AS assortment,
  count(*) AS stores, round(avg(lift.residual_lift), 2) AS avg_residual_lift,
  round(100.0 * count(*) FILTER (WHERE lift.residual_lift > 0) / nullif(count(lift.residual_lift), 0), 2)
    AS pct_stores_positive_lift
FROM lift JOIN store_master m ON m.store = lift.store GROUP BY 1, 2
"""

HOLIDAY_LIFT_SQL = f"""
WITH {RESIDUALS_CTE},
g AS (SELECT store, holiday_week, state_holiday_type, count(*) AS n, avg(residual_sales) AS m
      FROM res WHERE promo_week = 0 GROUP BY 1, 2, 3),
c AS (SELECT store, n AS clean_weeks, m AS cm FROM g WHERE holiday_week = 0)
SELECT g.store, g.state_holiday_type, g.n AS holiday_weeks, c.clean_weeks, g.m - c.cm AS holiday_lift
FROM g JOIN c ON c.store = g.store
WHERE g.holiday_week = 1 AND g.n >= 2
"""
