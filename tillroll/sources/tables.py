"""Declared schemas and readers for the feed tables.

The panel arrives as ``store_days``: one raw row per store, day and delivery.
Reading with a declared schema (instead of inferring one) pins column types,
lets Spark skip schema inference on large folders, and makes a delivery with a
drifting schema fail loudly rather than silently change types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STORE_DAYS_SCHEMA = T.StructType(
    [
        T.StructField("store", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("sales", T.LongType()),
        T.StructField("customers", T.IntegerType()),
        T.StructField("open", T.IntegerType()),
        T.StructField("promo", T.IntegerType()),
        T.StructField("state_holiday", T.StringType()),
        T.StructField("school_holiday", T.IntegerType()),
        T.StructField("district", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

STORE_DAY_COLUMNS = [f.name for f in STORE_DAYS_SCHEMA.fields]

# Columns a usable panel row must have; a NULL in any of them rejects the row.
REQUIRED_COLUMNS = ["date", "store", "sales", "customers", "open", "promo"]

CORRECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("correction_id", T.LongType()),
        T.StructField("store", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("sales", T.LongType()),
        T.StructField("customers", T.IntegerType()),
        T.StructField("open", T.IntegerType()),
        T.StructField("promo", T.IntegerType()),
        T.StructField("corrected_at", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
    ]
)

STORE_MASTER_SCHEMA = T.StructType(
    [
        T.StructField("store", T.LongType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("store_type", T.StringType()),
        T.StructField("assortment", T.StringType()),
        T.StructField("competition_distance_m", T.IntegerType()),
        T.StructField("competition_open_since", T.DateType()),
        T.StructField("promo2", T.IntegerType()),
        T.StructField("promo2_since", T.DateType()),
        T.StructField("promo2_interval", T.StringType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("closed_on", T.DateType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

FEED_BATCHES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("declared_rows", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("checksum", T.StringType()),
    ]
)

REGION_HOLIDAYS_SCHEMA = T.StructType(
    [
        T.StructField("district", T.StringType()),
        T.StructField("holiday_date", T.DateType()),
        T.StructField("kind", T.StringType()),
        T.StructField("holiday_code", T.StringType()),
        T.StructField("holiday_name", T.StringType()),
    ]
)

SCHEMAS = {
    "store_days": STORE_DAYS_SCHEMA,
    "store_day_corrections": CORRECTIONS_SCHEMA,
    "store_master": STORE_MASTER_SCHEMA,
    "feed_batches": FEED_BATCHES_SCHEMA,
    "region_holidays": REGION_HOLIDAYS_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one feed table from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def store_days(spark: SparkSession, base: str) -> DataFrame:
    """The delivered daily feed, every row as delivered."""
    return read_table(spark, base, "store_days")


def corrections(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "store_day_corrections")


def store_master(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "store_master")


def feed_batches(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feed_batches")


def region_holidays(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "region_holidays")
