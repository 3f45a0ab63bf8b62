"""Per-store ISO-week sales maintained from the feed read as a stream.

Each micro-batch reduces its rows to the best version of every (store, date):
latest ``loaded_at``, then largest ``batch_id``, ``sales``, ``customers`` (NULL
lowest). It writes them to a folder of its own, named by the micro-batch id and
parted by week. Then it works out the weeks it touched, from the best versions over all
micro-batches, and puts them in place of the same weeks in the result table. Other
weeks are neither read nor written, and late and revised rows count wherever they fall.

A replay after a restart writes the same folder and the same weeks again: no row is
lost or counted twice, wherever a run stops. Corrections are not applied here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions import iso_week
from tillroll.plans.storage import BYTES_PER_TRIGGER
from tillroll.sources.tables import STORE_DAYS_SCHEMA

DAY_COLUMNS = ["store", "date", "sales", "customers", "batch_id", "loaded_at"]
STORED_FIELDS = [f for f in STORE_DAYS_SCHEMA.fields if f.name in DAY_COLUMNS] + [T.StructField("year_week", T.IntegerType())]
STORED_SCHEMA = T.StructType(STORED_FIELDS)
WEEK_SCHEMA = "store long, weekly_sales long, days long, year_week int"
# Files into which a micro-batch divides the days of one week.
FILES_PER_WEEK = 16


def best_version(days: DataFrame) -> DataFrame:
    """One row per (store, date): the latest delivered version.

    Rows are dealt by week and part of the stores, as they are stored and added up, so that they are shuffled once.
    """
    order = Window.partitionBy("year_week", "part", "store", "date").orderBy(
        F.col("loaded_at").desc(),
        F.col("batch_id").desc(),
        F.col("sales").desc_nulls_last(),
        F.col("customers").desc_nulls_last(),
    )
    parts = days.withColumn("part", F.pmod(F.xxhash64("store"), F.lit(FILES_PER_WEEK))).repartition("year_week", "part")
    return parts.withColumn("_v", F.row_number().over(order)).filter(F.col("_v") == 1).drop("_v")


def upsert_batch(batch: DataFrame, epoch: int, target: str) -> None:
    """Keep the best versions of one micro-batch under ``target`` and bring the weeks that it touches up to date."""
    spark = batch.sparkSession
    rows = batch.filter(F.col("store").isNotNull() & F.col("date").isNotNull()).select(*DAY_COLUMNS)
    own = f"{target}/days/epoch={epoch}"
    versions = best_version(rows.withColumn("year_week", iso_week("date"))).drop("part")
    versions.write.mode("overwrite").partitionBy("year_week").parquet(own)
    # The calendar bounds the number of weeks.
    added = spark.read.schema(STORED_SCHEMA).parquet(own)
    touched = [r["year_week"] for r in added.select("year_week").distinct().collect()]
    days = spark.read.schema(T.StructType([*STORED_FIELDS, T.StructField("epoch", T.LongType())])).parquet(f"{target}/days").filter(F.col("year_week").isin(touched))
    # Only weeks that other micro-batches have too can hold a day twice.
    shared = [r["year_week"] for r in days.filter(F.col("epoch") != epoch).select("year_week").distinct().collect()]
    again = F.col("year_week").isin(shared)
    days = added.filter(~again).unionByName(best_version(days.filter(again).drop("epoch")).drop("part")) if shared else added
    weeks = days.groupBy("store", "year_week").agg(F.sum("sales").alias("weekly_sales"), F.count(F.lit(1)).alias("days"))
    weeks.hint("rebalance", "year_week").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "year_week"
    ).parquet(f"{target}/weeks")


def start(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    max_bytes_per_trigger: int = BYTES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the upsert stream over the delivered Parquet files at ``landing``, a folder or pattern.

    With ``available_now`` the stream processes everything present, in micro-batches
    of about ``max_bytes_per_trigger``, and stops; otherwise it keeps polling for new deliveries.
    """
    feed = (
        spark.readStream.schema(STORE_DAYS_SCHEMA)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .option("recursiveFileLookup", True)
        .parquet(landing)
    )
    writer = feed.writeStream.foreachBatch(
        lambda batch, epoch: upsert_batch(batch, epoch, target)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    return writer.start()


def read_result(spark: SparkSession, target: str) -> DataFrame:
    """The result table, one row for each store and week: store, year_week, weekly_sales, days."""
    return spark.read.schema(WEEK_SCHEMA).parquet(f"{target}/weeks").select("store", "year_week", "weekly_sales", "days")


# Reference SQL (DuckDB) for the result after all deliveries, used by the tests.
STORE_WEEK_UPSERT_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY store, date
      ORDER BY loaded_at DESC, batch_id DESC, sales DESC NULLS LAST, customers DESC NULLS LAST) AS v
  FROM store_days WHERE store IS NOT NULL AND date IS NOT NULL)
SELECT store, CAST(yearweek(date) AS INTEGER) AS year_week,
       CAST(sum(sales) AS BIGINT) AS weekly_sales, count(*) AS days
FROM ranked WHERE v = 1 GROUP BY 1, 2
"""
