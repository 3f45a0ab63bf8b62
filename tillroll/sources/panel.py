"""The current store-day panel: latest delivered version merged with corrections.

The feed repeats keys: exact copies, whole re-sent load days and revised rows
sent in a later delivery. Per (store, date) the panel keeps the latest
``loaded_at``, then the largest ``batch_id``, then the largest ``sales`` and
``customers``. Late manual corrections are then applied in
``(corrected_at, correction_id)`` order, each non-NULL field replacing the
current value, so the last non-NULL value of a field wins.

Plan shape: one hash exchange of the feed on (store, date) with a per-key row
limit (Spark inserts a partial ``WindowGroupLimit`` before the exchange), and a
small aggregate of the corrections on the same key. Both sides share the
(store, date) partitioning, so the join adds no exchange on the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.plans.storage import broadcast_if_small, cut_lineage, path_exists

KEY = ["store", "date"]
CORRECTABLE = ["sales", "customers", "open", "promo"]

# Which delivered version of a (store, date) wins: latest load, then largest
# batch, sales and customers (NULL lowest). Versions equal on all four but
# different elsewhere are ordered by the remaining columns the same way, so the
# choice never depends on row order.
VERSION_COLUMNS = [
    "loaded_at",
    "batch_id",
    "sales",
    "customers",
    "open",
    "promo",
    "state_holiday",
    "school_holiday",
    "district",
]


def version_order() -> list:
    """Sort order that puts the winning version of a (store, date) first."""
    return [F.col(c).desc_nulls_last() for c in VERSION_COLUMNS]

PANEL_COLUMNS = [
    "store",
    "date",
    "sales",
    "customers",
    "open",
    "promo",
    "state_holiday",
    "school_holiday",
    "district",
    "loaded_at",
    "corrected",
]

PANEL_SCHEMA = T.StructType(
    [
        T.StructField("store", T.LongType()),
        T.StructField("sales", T.LongType()),
        T.StructField("customers", T.IntegerType()),
        T.StructField("open", T.IntegerType()),
        T.StructField("promo", T.IntegerType()),
        T.StructField("state_holiday", T.StringType()),
        T.StructField("school_holiday", T.IntegerType()),
        T.StructField("district", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("corrected", T.BooleanType()),
        T.StructField("date", T.DateType()),
    ]
)


def latest_versions(store_days: DataFrame) -> DataFrame:
    """One row per (store, date): the latest delivered version.

    Rows with a NULL store or date cannot be placed in a series and are dropped.
    Exact copies collapse because only one row per key survives.
    """
    version = Window.partitionBy(*KEY).orderBy(*version_order())
    return (
        store_days.filter(F.col("store").isNotNull() & F.col("date").isNotNull())
        .withColumn("_version", F.row_number().over(version))
        .filter(F.col("_version") == 1)
        .drop("_version")
    )


def correction_values(corrections: DataFrame) -> DataFrame:
    """Per (store, date), the last non-NULL value of each corrected field.

    Copies of a correction share ``correction_id`` and ``corrected_at``, so they
    cannot change which value is last and need no separate de-duplication.
    """
    order = F.struct("corrected_at", "correction_id")
    last_values = [
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(f"_c_{c}") for c in CORRECTABLE
    ]
    return (
        corrections.filter(F.col("store").isNotNull() & F.col("date").isNotNull())
        .groupBy(*KEY)
        .agg(*last_values, F.lit(True).alias("_corrected"))
    )


def current_panel(store_days: DataFrame, corrections: DataFrame) -> DataFrame:
    """The current panel, one row per (store, date), columns ``PANEL_COLUMNS``.

    ``state_holiday`` is trimmed and lower-cased and ``district`` trimmed and
    upper-cased; every other value stays as delivered, including NULLs,
    negative or outlying sales and implausible dates.
    """
    latest = latest_versions(store_days)
    fixes = correction_values(corrections)
    merged = latest.join(fixes, KEY, "left")
    return merged.select(
        "store",
        "date",
        *[F.coalesce(F.col(f"_c_{c}"), F.col(c)).alias(c) for c in CORRECTABLE],
        F.lower(F.trim("state_holiday")).alias("state_holiday"),
        "school_holiday",
        F.upper(F.trim("district")).alias("district"),
        "loaded_at",
        F.coalesce(F.col("_corrected"), F.lit(False)).alias("corrected"),
    )


def unmatched_corrections(corrections: DataFrame, store_days: DataFrame) -> DataFrame:
    """Corrections naming a (store, date) that no feed row has, one per correction_id."""
    corrected = broadcast_if_small(cut_lineage(corrections.select(*KEY).distinct()))
    # Only keys that a correction names are kept of the feed.
    feed_keys = store_days.select(*KEY).join(corrected, KEY, "left_semi").distinct()
    return (
        corrections.join(feed_keys, KEY, "left_anti")
        .dropDuplicates(["correction_id"])
        .select("correction_id", "store", "date", "corrected_at", "reason")
    )


def read_panel_table(spark: SparkSession, path: str) -> DataFrame:
    """The panel table; rows without a store only mark dates that have been emptied."""
    rows = spark.read.schema(PANEL_SCHEMA).parquet(path).select(*PANEL_COLUMNS)
    return rows.filter(F.col("store").isNotNull())


def merge_panel(spark: SparkSession, panel: DataFrame, path: str) -> int:
    """Upsert ``panel`` into the date-partitioned panel table at ``path``.

    Only dates whose rows changed (new, revised or vanished keys) are
    rewritten, through dynamic partition overwrite, so a rerun on unchanged
    input writes nothing and leaves the table as it was. A date that has left the
    panel is overwritten with a single row without a store, which readers skip.
    Returns the number of rewritten dates.
    """
    if not path_exists(spark, path):
        panel.hint("rebalance", "date").write.mode("overwrite").partitionBy("date").parquet(path)
        return -1
    panel = cut_lineage(panel)
    current = read_panel_table(spark, path)
    cols = PANEL_COLUMNS
    same = [panel[c].eqNullSafe(current[c]) for c in cols]
    cond = same[0]
    for s in same[1:]:
        cond = cond & s
    changed = panel.join(current, cond, "left_anti").select("date")
    vanished = current.join(panel, KEY, "left_anti").select("date")
    dates = cut_lineage(changed.union(vanished).distinct())
    n_dates = dates.count()
    if n_dates == 0:
        return 0
    rewrite = panel.join(broadcast_if_small(dates), "date", "left_semi")
    emptied = dates.join(panel.select("date").distinct(), "date", "left_anti")
    rewrite = rewrite.unionByName(emptied, allowMissingColumns=True)
    (
        rewrite.hint("rebalance", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )
    return n_dates


# Reference SQL (DuckDB, tables registered as views under their own names),
# used by the tests to check the Spark jobs. CURRENT_PANEL_CTE defines the CTE
# ``panel``; it takes the last non-NULL corrected value with a window instead
# of the aggregate used above.
CURRENT_PANEL_CTE = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY store, date
        ORDER BY loaded_at DESC, batch_id DESC, sales DESC NULLS LAST, customers DESC NULLS LAST,
                 open DESC NULLS LAST, promo DESC NULLS LAST, state_holiday DESC NULLS LAST,
                 school_holiday DESC NULLS LAST, district DESC NULLS LAST
    ) AS version
    FROM store_days WHERE store IS NOT NULL AND date IS NOT NULL)
  WHERE version = 1),
corr AS (
  SELECT DISTINCT store, date,
    last_value(sales IGNORE NULLS) OVER w AS c_sales,
    last_value(customers IGNORE NULLS) OVER w AS c_customers,
    last_value(open IGNORE NULLS) OVER w AS c_open,
    last_value(promo IGNORE NULLS) OVER w AS c_promo
  FROM store_day_corrections
  WINDOW w AS (PARTITION BY store, date ORDER BY corrected_at, correction_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
panel AS (
  SELECT l.store, l.date,
    coalesce(c.c_sales, l.sales) AS sales,
    coalesce(c.c_customers, l.customers) AS customers,
    coalesce(c.c_open, l.open) AS open,
    coalesce(c.c_promo, l.promo) AS promo,
    lower(trim(l.state_holiday)) AS state_holiday,
    l.school_holiday,
    upper(trim(l.district)) AS district,
    l.loaded_at,
    c.store IS NOT NULL AS corrected
  FROM latest l LEFT JOIN corr c ON c.store = l.store AND c.date = l.date)
"""

CURRENT_STORE_DAYS_SQL = f"WITH {CURRENT_PANEL_CTE} SELECT * FROM panel"

UNMATCHED_CORRECTIONS_SQL = """
SELECT DISTINCT correction_id, store, date, corrected_at, reason
FROM store_day_corrections c
WHERE NOT EXISTS (
  SELECT 1 FROM store_days d WHERE d.store = c.store AND d.date = c.date)
"""
