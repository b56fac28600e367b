"""Streaming jobs for newly loaded order lines, which are append-only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_add, expr

from shelfcast.operators import next_day
from shelfcast.operators.rollups import PRODUCT_DAY_KEYS
from shelfcast.operators.staging import clean_sales, get_invalid_sales
from shelfcast.operators.time_series import DAYS_PER_WEEK
from shelfcast.plans.merge import BY_PRODUCT
from shelfcast.session import materialized
from shelfcast.sources.readers import stream_table
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.sink import (
    AVAILABLE_NOW,
    StreamTrigger,
    add_to_totals,
    run_stream,
)

STAGED_LINES = "staging.sales_streamed"
INVALID_LINES = "quarantine.sales_streamed"
CITY_WEEKLY_DEMAND = "live.city_weekly_demand"
DAILY_UNITS = "live.product_days"
PRODUCT_STATE = "live.product_state"


def stream_stage_sales(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Append valid incoming lines to a staging table exactly once, and quarantine invalid lines."""
    warehouse = Warehouse(spark, output)

    def stage_batch(batch: DataFrame) -> None:
        warehouse.append(STAGED_LINES, clean_sales(batch, keep=["id"]))
        warehouse.append(INVALID_LINES, get_invalid_sales(batch))

    run_stream(
        stream_table(spark, source, "raw_sales", pace.files_per_batch),
        warehouse,
        "stage_sales",
        stage_batch,
        pace,
    )
    return warehouse.read(STAGED_LINES)


def stream_city_weekly_demand(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain line counts, units and revenue per city over seven-day sliding windows."""
    warehouse = Warehouse(spark, output)

    def update_weekly_totals(batch: DataFrame) -> None:
        keys = ["window_start", "window_end", "city_name"]
        add_to_totals(
            warehouse,
            CITY_WEEKLY_DEMAND,
            _expand_to_weekly_windows(batch),
            keys,
            "window_start",
        )

    raw_sales = stream_table(spark, source, "raw_sales", pace.files_per_batch)
    sales = clean_sales(raw_sales).select(
        "sale_date", "city_name", "quantity", "selling_price"
    )
    run_stream(sales, warehouse, "city_weekly_demand", update_weekly_totals, pace)
    return warehouse.read(CITY_WEEKLY_DEMAND)


def stream_product_state(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each product's lag and rolling demand features for scoring.

    Each product's state row holds everything its features need, so a batch never scans the product's history.
    """
    warehouse = Warehouse(spark, output)

    def update_state(batch: DataFrame) -> None:
        deltas = materialized(
            batch.groupBy(*PRODUCT_DAY_KEYS).agg(
                F.sum("quantity").alias("total_quantity")
            )
        )
        totals = add_to_totals(
            warehouse, DAILY_UNITS, deltas, PRODUCT_DAY_KEYS, "sale_date"
        )
        daily_updates = totals.join(
            deltas.withColumnRenamed("total_quantity", "added_quantity"),
            PRODUCT_DAY_KEYS,
        )
        previous_state = (
            warehouse.read(PRODUCT_STATE, like=deltas)
            if PRODUCT_STATE in warehouse
            else None
        )
        state = next_day.update_product_state(
            previous_state, daily_updates
        ).withColumns(next_day.history_feature_columns())
        warehouse.upsert(
            PRODUCT_STATE, state.drop("recent"), ["product_id"], BY_PRODUCT
        )

    sales = clean_sales(stream_table(spark, source, "raw_sales", pace.files_per_batch))
    run_stream(
        sales.select(*PRODUCT_DAY_KEYS, "quantity"),
        warehouse,
        "product_state",
        update_state,
        pace,
    )
    return warehouse.read(PRODUCT_STATE).drop("units", "recent_days")


def _expand_to_weekly_windows(sales: DataFrame) -> DataFrame:
    """Explode daily city totals into their seven sliding windows, aggregating first to avoid duplicating lines."""
    daily_totals = sales.groupBy("sale_date", "city_name").agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("total_quantity"),
        expr("CAST(sum(selling_price * quantity) AS decimal(28,2)) AS revenue"),
    )
    return (
        daily_totals.withColumn(
            "window_start",
            expr(
                f"explode(sequence(date_sub(sale_date, {DAYS_PER_WEEK - 1}), sale_date))"
            ),
        )
        .withColumn("window_end", date_add("window_start", DAYS_PER_WEEK - 1))
        .drop("sale_date")
    )
