"""Helpers for reading the corpus, building row keys, and joining results back to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2, struct, xxhash64

from shelfcast.llm.tables import HotKeySalts, unique_column_name

MAX_DOC_ID = 2**63 - 1


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(f"{source}/documents.parquet")


def read_benchmark(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(f"{source}/benchmark.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def content_hash() -> Column:
    return sha2(text_or_empty(), 256)


def row_key() -> Column:
    """Return a key that sorts by ``doc_id``, nulls last, and distinguishes rows with the same id but different text."""
    return struct(
        coalesce(doc_id(), lit(MAX_DOC_ID)).alias("id"),
        xxhash64("doc_id", "text").alias("hash"),
    )


def hint_shuffle_hash(results: DataFrame) -> DataFrame:
    """Hint a shuffle hash join between the documents and a table with at most one small row per document.

    Each task builds a hash table from its partition of ``results`` and streams the texts, so they are never sorted.
    Without the hint, Spark would use a sort-merge join, or broadcast the table based on its compressed size, which does
    not bound its size in memory.
    """
    return results.hint("shuffle_hash")


def join_row_results(docs: DataFrame, results: DataFrame, output: str) -> DataFrame:
    """Left-join ``results``, with columns (``row_key``, result), to add ``output``. Unmatched rows get null."""
    key_col = unique_column_name(docs, "_key")
    keyed_docs = docs.withColumn(key_col, row_key()).drop(output)
    return keyed_docs.join(
        hint_shuffle_hash(results.toDF(key_col, output)), key_col, "left"
    ).drop(key_col)


def join_content_results(
    docs: DataFrame, results: DataFrame, salts: HotKeySalts, output: str
) -> DataFrame:
    """Like ``join_row_results``, but join on ``content_hash``, using ``salts`` to handle skew from duplicate texts."""
    key_col = unique_column_name(docs, "_key")
    keyed_docs = docs.withColumn(key_col, content_hash()).drop(output)
    return salts.join(
        keyed_docs, results.toDF(key_col, output), key_col, by="doc_id", how="left"
    ).drop(key_col)
