"""Clean a document table for training and encode it.

``STAGES`` run in order. Each takes ``(spark, docs, base)``, works on all documents that the stage before
it kept, and returns what goes on. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontaminate, encoding, language, repeated_lines, similar_documents
from tillroll.llm.queries import tokenizer_file
from tillroll.plans.storage import shared_dir

# Documents that Spark hands to a Python worker at a time.
BATCH_ROWS = 500


def _small_batches(spark: SparkSession) -> None:
    """Let a Python worker hold a few megabytes of text, and not all of its partition.

    The setting stays in the session, as a stage's result is computed only when it is written.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def identify_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents in no language that the labelled documents teach."""
    _small_batches(spark)
    return language.remove_unidentified(docs, language.train(docs))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take out lines that repeat earlier ones, and documents that have no text left."""
    cleaned = repeated_lines.remove_repeated_lines(docs).where("text <> ''")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    _small_batches(spark)
    return similar_documents.remove_near_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{base}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of each document that is left, packed as little-endian unsigned 32-bit integers."""
    _small_batches(spark)
    encoded = encoding.encode_texts(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_text),
    ("encoding", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
