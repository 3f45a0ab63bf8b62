"""Corpus jobs: each reads a folder of Parquet tables and applies one operator to a whole table.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars),
``embeddings`` (vec_id, embedding), ``pages`` (page_id, url) and ``benchmark``
(item_id, text), each as ``NAME.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    decontaminate,
    encoding,
    language,
    licenses,
    nearest,
    packing,
    repeated_lines,
    repeated_passages,
    similar_documents,
    token_counts,
    url_filter,
    url_labels,
)


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 80 % or more."""
    return similar_documents.document_components(_table(spark, base, "documents"))


def license_scan(spark: SparkSession, base: str) -> DataFrame:
    """Documents that are a known licence text, and the licence notices in the others."""
    known = spark.createDataFrame(licenses.known_licenses(), "license string, text string")
    return licenses.license_matches(_table(spark, base, "documents"), known)


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Which pages to keep, judged by their web address."""
    labelled = spark.createDataFrame(url_labels.labelled_urls(), "url string, block boolean")
    return url_filter.judge_urls(_table(spark, base, "pages"), labelled=labelled)


def documents_without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """The documents without lines that repeat an earlier line of the corpus."""
    return repeated_lines.remove_repeated_lines(_table(spark, base, "documents"))


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document is benchmark text."""
    found = decontaminate.contamination(_table(spark, base, "documents"), _table(spark, base, "benchmark"))
    return found.drop("digest")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, searched in the whole table."""
    vectors = _table(spark, base, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = encoding.encode_texts(_table(spark, base, "documents"), ranks)
    return encoding.decode_texts(encoded, ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _held_out() -> Column:
    """A quarter of the documents, from which the language model never learns."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, base, "documents")
    model = language.train(docs.where(~_held_out()))
    return language.identify(docs, model).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    counts = token_counts.count_tokens(_table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def documents_without_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document repeats earlier passages, and a digest of the rest."""
    found = repeated_passages.remove_repeated_passages(_table(spark, base, "documents"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where each document lies in training sequences of 4096 tokens, with a checksum of its token ids."""
    packed = packing.pack_texts(_table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
