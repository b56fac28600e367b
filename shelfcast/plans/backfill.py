"""Backfill historical sales and additional products from CSV exports into the stored layer tables.

Historical sales can shift a product's first sale date, which changes the lags, means and age in all its later rows,
and they can change any product's class. Unlike a refresh, a backfill therefore rebuilds everything downstream of the
daily facts. However, only new order lines are staged, and only the affected product-days are re-aggregated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from shelfcast.operators.joins import split_by_bloom_filter, skew_join, anti_join
from shelfcast.operators.ordering import latest_per_key
from shelfcast.operators.rollups import PRODUCT_DAY_KEYS, sales_daily, sales_daily_city
from shelfcast.operators.staging import clean_sales
from shelfcast.plans.build import stage_steps
from shelfcast.plans.ingest import load_products, load_sales
from shelfcast.plans.layers import (
    CLEAN_PRODUCTS,
    CLEAN_SALES,
    DAILY,
    DAILY_CITY,
    TABLE_DEFINITIONS,
    FEATURES,
    HISTORY_SORT_KEYS,
    SEGMENTS,
    Layers,
)
from shelfcast.plans.steps import get_lineage, record_lineage, run_steps
from shelfcast.session import materialized
from shelfcast.sources.layout import Layout
from shelfcast.sources.readers import read_table, source_fingerprint
from shelfcast.sources.warehouse import Warehouse

# Warehouse copies of the raw tables. Rows loaded from a CSV export keep their ``line_id``.
RAW_TABLES = {"raw_sales": "raw.sales", "raw_products": "raw.products"}
QUARANTINE_TABLES = {
    "raw_sales": "quarantine.sales_backfill",
    "raw_products": "quarantine.products_backfill",
}
PREVIOUS_CLASSES = "audit.classes_before_backfill"
# Order lines appended to ``raw.sales`` by the last load. Their lineage records its version before the append.
ADDED_LINES = "audit.lines_of_last_backfill"

_ROLLUPS = {DAILY: sales_daily, DAILY_CITY: sales_daily_city}
# Tables that support incremental updates. Their lineage records the ``raw.sales`` version they reflect.
_INCREMENTAL_TABLES = {CLEAN_SALES, *_ROLLUPS}


def backfill_sales_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Append the CSV exports to the stored raw tables, update all nine layer tables, and summarise by product."""
    warehouse = Warehouse(spark, output)

    def read_raw_table(name: str) -> DataFrame:
        return warehouse.read(RAW_TABLES[name])

    if RAW_TABLES["raw_sales"] not in warehouse:
        with warehouse.transaction():
            for name, target_table in RAW_TABLES.items():
                warehouse.replace(
                    target_table,
                    read_table(spark, source, name).selectExpr(
                        "*", "bigint(NULL) AS line_id"
                    ),
                )
            _refresh_tables(Layers(warehouse, read_raw_table), *TABLE_DEFINITIONS)

    def load_exports() -> None:
        warehouse.replace(
            PREVIOUS_CLASSES,
            warehouse.read(SEGMENTS).select("product_id", "abc_xyz_class"),
        )
        sales, products = (
            read_table(spark, source, name) for name in ("sales_csv", "products_csv")
        )
        previous_version = warehouse.version(RAW_TABLES["raw_sales"])
        warehouse.replace(
            ADDED_LINES,
            _append_new_records(
                warehouse, "raw_sales", "id", load_sales(warehouse, sales)
            ),
        )
        record_lineage(warehouse, ADDED_LINES, previous_version)
        _append_new_records(
            warehouse, "raw_products", "product_id", load_products(warehouse, products)
        )

    steps = {
        "load": load_exports,
        **stage_steps(warehouse, read_raw_table, None, _refresh_tables),
    }
    run_steps(
        warehouse,
        "backfill",
        steps,
        inputs=source_fingerprint(spark, source, "sales_csv", "products_csv"),
    )
    return _summarize_backfill_by_product(warehouse)


def _refresh_tables(layers: Layers, *names: str) -> None:
    """Incrementally update eligible tables that are missing only the last load, and fully rebuild the rest."""
    warehouse = layers.warehouse
    previous_version = get_lineage(warehouse, ADDED_LINES)
    current_version = warehouse.version(RAW_TABLES["raw_sales"])
    eligible_tables = [name for name in names if name in _INCREMENTAL_TABLES]
    tables_to_update = [
        name
        for name in eligible_tables
        if previous_version and get_lineage(warehouse, name) == previous_version
    ]
    if CLEAN_SALES in tables_to_update:
        warehouse.append(CLEAN_SALES, clean_sales(warehouse.read(ADDED_LINES)))
    if rollup_tables := [name for name in tables_to_update if name in _ROLLUPS]:
        _recompute_affected_rollups(warehouse, rollup_tables)
    layers.adopt(*tables_to_update)
    if tables_to_rebuild := [name for name in names if name not in tables_to_update]:
        layers.store(*tables_to_rebuild)
    for name in eligible_tables:
        if (
            name == CLEAN_SALES
            or get_lineage(warehouse, CLEAN_SALES) == current_version
        ):
            record_lineage(warehouse, name, current_version)


def _recompute_affected_rollups(warehouse: Warehouse, names: list[str]) -> None:
    """Fully re-aggregate the product-days that received new order lines, and copy all other rows unchanged."""
    affected_keys = materialized(
        clean_sales(warehouse.read(ADDED_LINES)).select(*PRODUCT_DAY_KEYS).distinct()
    )
    _, candidate_lines = split_by_bloom_filter(
        warehouse.read(CLEAN_SALES), affected_keys
    )
    affected_lines = materialized(
        skew_join(
            materialized(candidate_lines), affected_keys, PRODUCT_DAY_KEYS, "left_semi"
        )
    )
    for name in names:
        unchanged, possibly_affected = split_by_bloom_filter(
            warehouse.read(name), affected_keys
        )
        updated = unchanged.unionByName(
            anti_join(possibly_affected, affected_keys)
        ).unionByName(_ROLLUPS[name](affected_lines, whole=True))
        warehouse.replace(name, updated, Layout(order=HISTORY_SORT_KEYS), gathered=True)


def _append_new_records(
    warehouse: Warehouse, name: str, key: str, incoming: DataFrame
) -> DataFrame:
    """Append and return the first incoming record for each new ``key``, and quarantine all other incoming records."""
    existing = warehouse.read(RAW_TABLES[name])
    with_key = incoming.dropna(subset=key)
    new_records = latest_per_key(with_key, [key], "~line_id").join(
        existing, key, "left_anti"
    )
    new_records = existing.limit(0).unionByName(new_records, allowMissingColumns=True)
    appended = warehouse.append(RAW_TABLES[name], new_records.select(existing.columns))
    loaded_keys = warehouse.read(RAW_TABLES[name]).select(key, "line_id")
    duplicates = with_key.join(loaded_keys, [key, "line_id"], "left_anti").withColumn(
        "reason", lit(f"{key} already stored")
    )
    missing_key = incoming.filter(col(key).isNull()).withColumn(
        "reason", lit(f"no {key}")
    )
    warehouse.replace(QUARANTINE_TABLES[name], missing_key.unionByName(duplicates))
    return appended


def _summarize_backfill_by_product(warehouse: Warehouse) -> DataFrame:
    dfs_by_metric = {
        "master_rows": warehouse.read(CLEAN_PRODUCTS),
        "staged_lines": warehouse.read(CLEAN_SALES),
        "added_lines": clean_sales(
            warehouse.read(RAW_TABLES["raw_sales"]).filter("line_id IS NOT NULL")
        ),
        "active_days": warehouse.read(DAILY),
        "feature_rows": warehouse.read(FEATURES),
    }
    tagged_dfs = (
        df.select("product_id", lit(metric).alias("kind"))
        for metric, df in dfs_by_metric.items()
    )
    product_features = warehouse.read(FEATURES).select(
        "product_id", "sale_date", "product_age_days", "product_avg_qty"
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("product_id")
        .agg(
            *[count_if(col("kind") == metric).alias(metric) for metric in dfs_by_metric]
        )
        .join(
            warehouse.read(PREVIOUS_CLASSES).toDF("product_id", "previous_class"),
            "product_id",
            "left",
        )
        .join(warehouse.read(SEGMENTS), "product_id", "left")
        .join(
            latest_per_key(product_features, ["product_id"], "sale_date"),
            "product_id",
            "left",
        )
        .select(
            "product_id",
            *dfs_by_metric,
            "total_revenue",
            "previous_class",
            "abc_xyz_class",
            *product_features.columns[2:],
        )
    )
