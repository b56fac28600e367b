"""Readers for the input tables. Schemas are always declared, never inferred."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from shelfcast.sources.schemas import TABLE_SCHEMAS, to_ddl


def table_path(source: str, name: str) -> str:
    """Return the path of an input table under ``source``, either a single file or a directory."""
    return f"{source}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        table_path(source, name)
    )


def stream_table(
    spark: SparkSession, source: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory unless the path is a glob, which can also match a single file.
    return reader.parquet(f"{source}/{{{name}.parquet}}")


def read_database_table(
    spark: SparkSession,
    name: str,
    url: str,
    table: str,
    connections: int,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the input table ``name`` from a JDBC ``table`` in parallel, range-partitioned on its first column."""
    columns = TABLE_SCHEMAS[name]
    key = next(iter(columns))
    options = dict(properties or {})
    bounds_query = f"(SELECT MIN({key}) AS low, MAX({key}) AS high FROM {table}) bounds"
    low, high = spark.read.jdbc(url, bounds_query, properties=options).first()
    df = spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=low or 0,
        upperBound=high or 0,
        numPartitions=connections,
        properties=options,
    )
    return df.select(
        *[col(column).cast(data_type) for column, data_type in columns.items()]
    )


def source_fingerprint(spark: SparkSession, source: str, *names: str) -> str:
    """Hash the input tables' file metadata to detect added, removed or rewritten files without opening them."""
    files = spark.read.load(
        [table_path(source, name) for name in names],
        "binaryFile",
        recursiveFileLookup=True,
    )
    checksum = F.sum(
        xxhash64("path", "length", "modificationTime").cast("decimal(28,0)")
    )
    return str(files.agg(checksum).first()[0])
