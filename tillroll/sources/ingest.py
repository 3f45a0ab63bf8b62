"""Resumable, exactly-once ingestion of delivered store-day rows.

Each delivery (``batch_id``) is appended once. A row is accepted when none of
the required columns is NULL; other rows are quarantined with the names of
their NULL columns. Both land in one table, partitioned by ``outcome``
(``accepted`` / ``quarantined``) and ``date``, in a single pass over the input.

Commit protocol, so that a stop at any point neither loses nor doubles a
delivery:

1. Deliveries already listed in the commit log are skipped (anti-join on
   ``batch_id`` against the log, which is small: one row per delivery).
2. The pending rows are appended, tagged with a fresh ``ingest_run`` id.
3. One log row per delivery is appended with the same ``ingest_run``.

Readers keep only rows whose (``batch_id``, ``ingest_run``) is in the log. Rows
of a run that stopped between steps 2 and 3 are therefore invisible, and the
next run appends those deliveries again under its own id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.plans.storage import broadcast_if_small, path_exists
from tillroll.sources.tables import REQUIRED_COLUMNS, STORE_DAY_COLUMNS, STORE_DAYS_SCHEMA

ROWS_DIR = "rows"
LOG_DIR = "_committed_batches"

ROWS_SCHEMA = T.StructType(
    [f for f in STORE_DAYS_SCHEMA.fields if f.name != "date"]
    + [
        T.StructField("reason", T.StringType()),
        T.StructField("ingest_run", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
)

LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("ingest_run", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("accepted_rows", T.LongType()),
        T.StructField("quarantined_rows", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def rejection_reason(columns: list[str] = REQUIRED_COLUMNS) -> F.Column:
    """Comma-joined names of the NULL required columns, in checking order; '' if none."""
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])


def quarantine_rejected_rows(store_days: DataFrame) -> DataFrame:
    """Rows with a NULL in a required column, all input columns plus ``reason``."""
    reason = rejection_reason()
    return store_days.withColumn("reason", reason).filter(F.col("reason") != "")


def accepted_rows(store_days: DataFrame) -> DataFrame:
    """Rows with every required column present, unchanged."""
    ok = F.lit(True)
    for c in REQUIRED_COLUMNS:
        ok = ok & F.col(c).isNotNull()
    return store_days.filter(ok)


def _commit_log(spark: SparkSession, target: str) -> DataFrame:
    log_path = f"{target}/{LOG_DIR}"
    if path_exists(spark, log_path):
        return spark.read.schema(LOG_SCHEMA).parquet(log_path)
    return spark.createDataFrame([], LOG_SCHEMA)


def ingest_store_days(spark: SparkSession, delivered: DataFrame, target: str) -> str:
    """Append every not-yet-committed delivery of ``delivered`` to ``target``.

    ``delivered`` is the feed read with its declared schema. Returns the id of
    this run. Rerunning, or resuming after a stop, appends nothing twice.
    """
    run_id = uuid.uuid4().hex
    log = _commit_log(spark, target)
    done = broadcast_if_small(log.select("batch_id").distinct())
    pending = delivered.join(done, "batch_id", "left_anti").select(*STORE_DAY_COLUMNS)

    reason = rejection_reason()
    rows = (
        pending.withColumn("reason", F.when(reason != "", reason))
        .withColumn("outcome", F.when(reason == "", "accepted").otherwise("quarantined"))
        .withColumn("ingest_run", F.lit(run_id))
    )
    (
        rows.hint("rebalance", "outcome", "date")
        .write.mode("append")
        .partitionBy("outcome", "date")
        .parquet(f"{target}/{ROWS_DIR}")
    )
    stats = pending.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(reason == "").alias("accepted_rows"),
        F.count_if(reason != "").alias("quarantined_rows"),
    )
    (
        stats.withColumn("ingest_run", F.lit(run_id))
        .withColumn("committed_at", F.current_timestamp())
        .select(*LOG_SCHEMA.fieldNames())
        .coalesce(1)
        .write.mode("append")
        .parquet(f"{target}/{LOG_DIR}")
    )
    return run_id


def committed_rows(spark: SparkSession, target: str, outcome: str) -> DataFrame:
    """Rows of committed deliveries with the given outcome (partition-pruned)."""
    rows_path = f"{target}/{ROWS_DIR}"
    if not path_exists(spark, rows_path):
        return spark.createDataFrame([], ROWS_SCHEMA)
    data = spark.read.schema(ROWS_SCHEMA).parquet(rows_path).filter(F.col("outcome") == outcome)
    log = broadcast_if_small(_commit_log(spark, target).select("batch_id", "ingest_run"))
    return data.join(log, ["batch_id", "ingest_run"], "left_semi")


def read_accepted(spark: SparkSession, target: str) -> DataFrame:
    """The accepted feed rows: the eleven input columns, unchanged."""
    return committed_rows(spark, target, "accepted").select(*STORE_DAY_COLUMNS)


def read_quarantined(spark: SparkSession, target: str) -> DataFrame:
    """The quarantined feed rows with their ``reason``."""
    return committed_rows(spark, target, "quarantined").select(*STORE_DAY_COLUMNS, "reason")


def committed_batches(spark: SparkSession, target: str) -> DataFrame:
    """The commit log: one row per finished delivery."""
    return _commit_log(spark, target)


# Reference SQL (DuckDB) for what the accepted and quarantined tables hold.
ACCEPTED_ROWS_SQL = """
SELECT * FROM store_days
WHERE date IS NOT NULL AND store IS NOT NULL AND sales IS NOT NULL
  AND customers IS NOT NULL AND open IS NOT NULL AND promo IS NOT NULL
"""

QUARANTINED_ROWS_SQL = """
SELECT * FROM (
  SELECT *, concat_ws(',',
      CASE WHEN date IS NULL THEN 'date' END, CASE WHEN store IS NULL THEN 'store' END,
      CASE WHEN sales IS NULL THEN 'sales' END, CASE WHEN customers IS NULL THEN 'customers' END,
      CASE WHEN open IS NULL THEN 'open' END, CASE WHEN promo IS NULL THEN 'promo' END) AS reason
  FROM store_days)
WHERE reason <> ''
"""
