"""Readers and fingerprints for a job's raw input tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.plans.ingest import LOADED_PRODUCTS, LOADED_SALES
from shelfcast.plans.merge import LINES, MASTER
from shelfcast.sources.readers import read_table, source_fingerprint
from shelfcast.sources.warehouse import Warehouse

# Reads an input table by name.
InputReader = Callable[[str], DataFrame]


def make_source_reader(spark: SparkSession, source: str) -> InputReader:
    return partial(read_table, spark, source)


def raw_fingerprint(spark: SparkSession, source: str) -> str:
    """Fingerprint the files of the two raw tables that all layers and models depend on."""
    return source_fingerprint(spark, source, "raw_sales", "raw_products")


def stored_fingerprint(warehouse: Warehouse) -> str | None:
    """Fingerprint the raw tables used by ``make_warehouse_reader``, or return None if the warehouse has none."""
    return (
        " ".join(
            filter(
                None,
                map(warehouse.version, (LINES, MASTER, LOADED_SALES, LOADED_PRODUCTS)),
            )
        )
        or None
    )


def make_warehouse_reader(warehouse: Warehouse) -> InputReader:
    """Return a reader for stored sales and products, preferring tables merged with change logs over the CSV loads."""

    def read_sales() -> DataFrame:
        return warehouse.read(LINES if LINES in warehouse else LOADED_SALES)

    def read_products() -> DataFrame:
        # The row number is only a deduplication tiebreaker, and the merged product master has no duplicates.
        if MASTER in warehouse:
            return warehouse.read(MASTER).withColumn("unnamed_0", lit(0))
        return warehouse.read(LOADED_PRODUCTS).withColumnRenamed("line_id", "unnamed_0")

    return lambda name: {"raw_sales": read_sales, "raw_products": read_products}[name]()
