"""Data quality jobs that validate and repair the raw tables and reconcile unit totals across layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import quality, repair, staging
from shelfcast.plans.layers import (
    CLEAN_PRODUCTS,
    CLEAN_SALES,
    DAILY,
    DAILY_CITY,
    FEATURES,
    Layers,
)
from shelfcast.sources.readers import read_table
from shelfcast.sources.warehouse import Warehouse

_RECONCILED_TABLES = [CLEAN_SALES, CLEAN_PRODUCTS, DAILY, DAILY_CITY, FEATURES]


def sales_consistency_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report how many raw rows violate each consistency and integrity rule."""
    report = quality.build_consistency_report(*_read_raw_tables(spark, source))
    return Warehouse(spark, output).write_report("sales_consistency", report)


def orphan_sales(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Quarantine order lines whose product is missing from the product master."""
    orphans = quality.find_orphan_lines(*_read_raw_tables(spark, source))
    return Warehouse(spark, output).replace("quarantine.orphan_sales", orphans)


def duplicate_sales_lines(spark: SparkSession, source: str) -> DataFrame:
    """Find suspected duplicate order lines and the number of units they overcount."""
    return quality.find_duplicate_lines(read_table(spark, source, "raw_sales"))


def dedupe_product_master(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the latest record for each product, flagging products with conflicting records."""
    deduplicated_products = staging.deduplicate_products(
        read_table(spark, source, "raw_products")
    )
    return Warehouse(spark, output).replace("repaired.products", deduplicated_products)


def repair_brand_manufacturer(spark: SparkSession, source: str) -> DataFrame:
    """Impute missing brands and manufacturers from the most frequent values in the product master."""
    return repair.fill_brands(read_table(spark, source, "raw_products"))


def impute_landing_cost(spark: SparkSession, source: str) -> DataFrame:
    """Impute missing landing costs and report the method used for each line."""
    estimates = repair.estimate_missing_costs(read_table(spark, source, "raw_sales"))
    return estimates.select(
        "id",
        "product_id",
        "by_product_mean",
        "by_price_share",
        "imputed_cost",
        "method",
    )


def repaired_sales(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write cleaned order lines with imputed costs and orphan flags, and quarantine inconsistent lines."""
    warehouse = Warehouse(spark, output)
    repaired_df, inconsistent_df = repair.repair_sales(*_read_raw_tables(spark, source))
    with warehouse.transaction():
        warehouse.replace("quarantine.inconsistent_sales", inconsistent_df)
        return warehouse.replace("repaired.sales", repaired_df)


def layer_reconciliation(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the layers, then reconcile daily line counts and units from the raw table to the feature table."""
    layers = Layers.open(spark, source, output)
    layers.store(*_RECONCILED_TABLES)
    return reconcile_layers(layers.warehouse, layers.raw("raw_sales"))


def reconcile_layers(warehouse: Warehouse, raw_sales: DataFrame) -> DataFrame:
    """Reconcile the stored layers against raw sales and write a report of the unbalanced days."""
    reconciliation = quality.reconcile(
        raw_sales, *map(warehouse.read, _RECONCILED_TABLES)
    )
    with warehouse.transaction():
        audit_df = warehouse.replace("audit.reconciliation", reconciliation)
        warehouse.write_report("unbalanced_days", audit_df.filter("NOT balanced"))
    return audit_df


def _read_raw_tables(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source, "raw_sales"), read_table(
        spark, source, "raw_products"
    )
