"""Running per-delivery validation counts from the feed read as a stream.

For every delivery (``batch_id``): rows, rows rejected for a NULL in a required
column, copies (rows minus distinct rows, all eleven columns compared with
NULL equal to NULL) and the first and last ``loaded_at``.

Each micro-batch reduces its rows to distinct rows with a multiplicity and
stores them in a folder of its own, named by the micro-batch id. The counts of its
deliveries go to another such folder, and the latest counts of a delivery are valid.
A delivery split across micro-batches is counted from all of its stored rows, so it is
still counted exactly. A replayed micro-batch overwrites its own folders instead of
adding to them, so a restart neither loses nor double counts rows. The number of
folders and files does not depend on the number of deliveries. Counts are emitted as
each micro-batch completes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.plans.storage import BYTES_PER_TRIGGER, broadcast_if_small, cut_lineage
from tillroll.sources.tables import REQUIRED_COLUMNS, STORE_DAY_COLUMNS, STORE_DAYS_SCHEMA

ROW_SCHEMA = T.StructType(
    [*STORE_DAYS_SCHEMA.fields, T.StructField("cnt", T.LongType()), T.StructField("epoch", T.LongType())]
)
COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("rows", T.LongType()),
        T.StructField("rejected_rows", T.LongType()),
        T.StructField("copy_rows", T.LongType()),
        T.StructField("first_loaded_at", T.TimestampNTZType()),
        T.StructField("last_loaded_at", T.TimestampNTZType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("epoch", T.LongType()),
    ]
)


def delivery_counts(distinct_rows: DataFrame) -> DataFrame:
    """Counts per delivery from distinct rows carrying a multiplicity ``cnt``."""
    rejected = F.lit(False)
    for c in REQUIRED_COLUMNS:
        rejected = rejected | F.col(c).isNull()
    return distinct_rows.groupBy("batch_id").agg(
        F.sum("cnt").alias("rows"),
        F.coalesce(F.sum(F.when(rejected, F.col("cnt"))), F.lit(0)).cast("bigint").alias(
            "rejected_rows"
        ),
        (F.sum("cnt") - F.count(F.lit(1))).alias("copy_rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def count_batch(spark: SparkSession, batch: DataFrame, epoch: int, target: str) -> None:
    """Store one micro-batch's distinct rows and the counts of its deliveries."""
    rows = batch.where("batch_id is not null").groupBy(*STORE_DAY_COLUMNS).agg(F.count(F.lit(1)).alias("cnt"))
    rows.write.mode("overwrite").parquet(f"{target}/rows/epoch={epoch}")
    stored = spark.read.schema(ROW_SCHEMA).parquet(f"{target}/rows")
    own, others = stored.where(F.col("epoch") == epoch), stored.where(F.col("epoch") < epoch)
    counts = cut_lineage(delivery_counts(own))
    # Deliveries come in order, so this range leaves out the files of nearly all earlier ones.
    low, high = counts.agg(F.min("batch_id"), F.max("batch_id")).first()
    others = others.where(F.col("batch_id").between(low, high))
    begun = others.select("batch_id").distinct().join(counts, "batch_id", "left_semi")
    begun = cut_lineage(begun)
    if not begun.isEmpty():
        begun = broadcast_if_small(begun)
        whole = own.unionByName(others).join(begun, "batch_id", "left_semi")
        whole = whole.groupBy(*STORE_DAY_COLUMNS).agg(F.sum("cnt").alias("cnt"))
        counts = counts.join(begun, "batch_id", "left_anti").unionByName(delivery_counts(whole))
    counts.write.mode("overwrite").parquet(f"{target}/counts/epoch={epoch}")


def start(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    max_bytes_per_trigger: int = BYTES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the counting stream over the ``landing`` folder of delivered files."""
    reader = (
        spark.readStream.schema(STORE_DAYS_SCHEMA)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .option("recursiveFileLookup", True)
    )
    writer = (
        reader.parquet(landing)
        .writeStream.foreachBatch(lambda batch, epoch: count_batch(spark, batch, epoch, target))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    return writer.start()


def read_result(spark: SparkSession, target: str) -> DataFrame:
    """The latest counts of each delivery seen so far."""
    latest = Window.partitionBy("batch_id").orderBy(F.desc("epoch"))
    counts = spark.read.schema(COUNTS_SCHEMA).parquet(f"{target}/counts").withColumn("_v", F.row_number().over(latest))
    return counts.where("_v = 1").select(
        "batch_id", "rows", "rejected_rows", "copy_rows", "first_loaded_at", "last_loaded_at"
    )


# Reference SQL (DuckDB) for the counts after all deliveries, used by the tests.
VALIDATION_COUNTS_SQL = """
WITH d AS (
  SELECT batch_id, count(*) AS n FROM (SELECT DISTINCT * FROM store_days) GROUP BY 1)
SELECT s.batch_id, count(*) AS rows,
       count(*) FILTER (WHERE date IS NULL OR store IS NULL OR sales IS NULL OR customers IS NULL
                        OR open IS NULL OR promo IS NULL) AS rejected_rows,
       count(*) - any_value(d.n) AS copy_rows,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM store_days s JOIN d USING (batch_id) GROUP BY s.batch_id
"""
