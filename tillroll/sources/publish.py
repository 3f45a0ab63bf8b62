"""Publishing the weekly roll-up as a table and a catalog view."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.weekly import STORE_WEEK_COLUMNS


def publish_store_week(spark: SparkSession, sw: DataFrame, path: str, view: str = "store_week") -> DataFrame:
    """Write ``sw`` to ``path`` and point the view ``view`` at the written table.

    Later reports then read the materialised roll-up instead of recomputing
    it from the daily panel. Each call writes a new version in its own folder
    under ``path`` and then repoints the view, so a failed write leaves the
    version in use as it was.
    """
    version = f"{path}/version={uuid.uuid4().hex}"
    sw.select(*STORE_WEEK_COLUMNS).write.parquet(version)
    published = spark.read.parquet(version).select(*STORE_WEEK_COLUMNS)
    published.createOrReplaceTempView(view)
    return spark.table(view)
