"""Jobs that build the layer tables, individually or all in dependency order."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from functools import partial, reduce
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, map_from_arrays

from shelfcast.plans.inputs import (
    InputReader,
    make_source_reader,
    raw_fingerprint,
    make_warehouse_reader,
)
from shelfcast.plans.layers import (
    CLEAN_PRODUCTS,
    CLEAN_SALES,
    DAILY,
    DAILY_CITY,
    TABLE_DEFINITIONS,
    FEATURES,
    GEO_INDEX,
    HISTORY_SORT_KEYS,
    PRICES,
    PRODUCTS,
    SEGMENTS,
    Layers,
)
from shelfcast.plans.steps import Steps, run_steps
from shelfcast.sources.warehouse import Warehouse

STAGES = ["staging", "core", "feature"]
STAGE_TABLES = {
    stage: [name for name in TABLE_DEFINITIONS if name.startswith(f"{stage}.")]
    for stage in STAGES
}
# Each stage depends only on the previous stage.
STAGE_INPUTS = {
    stage: STAGE_TABLES.get(upstream, [])
    for upstream, stage in zip([None, *STAGES], STAGES)
}


class BuildStopped(RuntimeError):
    """Raised when a build reaches its ``stop_before`` table."""


def stage_products(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the product master with normalised text and defaults for missing brands and manufacturers."""
    return Layers.open(spark, source, output).store(CLEAN_PRODUCTS)


def stage_sales(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Store the valid order lines, typed and with their margins."""
    return Layers.open(spark, source, output).store(CLEAN_SALES)


def core_sales_daily(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write quantity, prices, margins, distinct counts and discounts per product and sale date."""
    return Layers.open(spark, source, output).store(CLEAN_SALES, DAILY)


def core_sales_daily_city(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write quantity, price, discount and distinct counts per product, sale date and city."""
    return Layers.open(spark, source, output).store(CLEAN_SALES, DAILY_CITY)


def core_price_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write each product's daily price, cost, margin and discount."""
    return Layers.open(spark, source, output).store(PRICES)


def core_products(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned product master with each product's lifetime sales."""
    return Layers.open(spark, source, output).store(PRODUCTS)


def abc_xyz_segments(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the revenue share (ABC) and demand variability (XYZ) classes of each product with sales."""
    return Layers.open(spark, source, output).store(DAILY, SEGMENTS)


def geo_demand_index(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write each product's daily demand per city relative to its national daily demand."""
    return Layers.open(spark, source, output).store(DAILY, DAILY_CITY, GEO_INDEX)


def ml_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the product-day table of calendar, history, price, product and segment features."""
    return Layers.open(spark, source, output).store(DAILY, PRODUCTS, SEGMENTS, FEATURES)


def build_all_layers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all nine layer tables and return their row and product counts."""
    warehouse = Warehouse(spark, output)
    run_build(
        warehouse,
        make_source_reader(spark, source),
        inputs=raw_fingerprint(spark, source),
    )
    return summarize_layer_tables(warehouse)


def resume_layer_build(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Simulate failure recovery: stop a build before its last table, resume, and report which run built each table."""
    initial_warehouse = Warehouse(spark, output)
    with suppress(BuildStopped):
        run_build(
            initial_warehouse,
            make_source_reader(spark, source),
            stop_before=FEATURES,
            inputs=raw_fingerprint(spark, source),
        )
    resumed_warehouse = Warehouse(spark, initial_warehouse.root)
    # The second run has no source path, so it can only read what the first run wrote.
    runs_by_stage = run_build(
        resumed_warehouse, make_warehouse_reader(resumed_warehouse)
    )
    run_lookup = map_from_arrays(
        lit(list(runs_by_stage)), lit(list(runs_by_stage.values()))
    )
    return summarize_layer_tables(resumed_warehouse).select(
        "layer",
        "table_name",
        run_lookup[col("layer")].alias("built_in_run"),
        "row_count",
        "product_count",
    )


def cluster_layer_tables(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write order lines, daily facts and features clustered by product and date; return each row's file and index."""
    layers = Layers.open(spark, source, output)
    quantity_col_by_table = {
        CLEAN_SALES: "quantity",
        DAILY: "total_quantity",
        FEATURES: "total_quantity",
    }
    layers.store(*quantity_col_by_table, clustered=True)
    row_locations = (
        layers[name].selectExpr(
            f"'{name.partition('.')[2]}' AS table_name",
            *HISTORY_SORT_KEYS,
            f"bigint({quantity_col}) AS units",
            "_metadata.file_path AS file_name",
            "_metadata.row_index AS file_row",
        )
        for name, quantity_col in quantity_col_by_table.items()
    )
    return reduce(DataFrame.unionByName, row_locations)


def run_build(
    warehouse: Warehouse,
    reader: InputReader,
    start_at: str | None = None,
    stop_before: str | None = None,
    inputs: str | None = None,
) -> dict[str, int]:
    """Build the pending stages, or all stages from ``start_at`` onward, and return the run that completed each.

    An interrupted build restarts from the beginning if ``inputs``, the fingerprint of the raw tables, has changed.
    """
    warehouse.require(*STAGE_INPUTS.get(start_at, []))
    return run_steps(
        warehouse,
        "build",
        stage_steps(warehouse, reader, stop_before),
        start_at,
        inputs,
    )


def stage_steps(
    warehouse: Warehouse,
    reader: InputReader,
    stop_before: str | None = None,
    store_fn: Callable[..., object] | None = None,
) -> Steps:
    """Return one step per stage that overwrites its tables. If given, ``store_fn`` replaces ``Layers.store``."""

    def build_stage(stage: str) -> None:
        warehouse.require(*STAGE_INPUTS[stage])
        tables = list(takewhile(lambda name: name != stop_before, STAGE_TABLES[stage]))
        if tables:
            (store_fn or Layers.store)(
                Layers(warehouse, reader, stored=STAGE_INPUTS[stage]), *tables
            )
        if stop_before in STAGE_TABLES[stage]:
            raise BuildStopped(f"stopped before {stop_before}")

    return {stage: partial(build_stage, stage) for stage in STAGES}


def summarize_layer_tables(warehouse: Warehouse) -> DataFrame:
    """Count the rows and distinct products in each stored layer table. Empty tables report zeros."""
    tables = (
        warehouse.read(name).select(lit(name).alias("name"), "product_id")
        for name in TABLE_DEFINITIONS
    )
    counts = (
        reduce(DataFrame.unionByName, tables)
        .groupBy("name")
        .agg(
            count("*").alias("row_count"),
            count_distinct("product_id").alias("product_count"),
        )
    )
    table_names = warehouse.spark.tvf.explode(lit(list(TABLE_DEFINITIONS))).toDF("name")
    return (
        table_names.join(counts, "name", "left")
        .fillna(0)
        .selectExpr(
            "split_part(name, '.', 1) AS layer",
            "split_part(name, '.', 2) AS table_name",
            "row_count",
            "product_count",
        )
    )
