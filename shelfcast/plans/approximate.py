"""Approximate aggregation jobs that trade a small, known error for much less shuffling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import sketches
from shelfcast.plans.layers import CLEAN_SALES, DAILY, Layers
from shelfcast.sources.readers import read_table

MEASURES = [
    "procured_quantity",
    "unit_selling_price",
    "total_discount_amount",
    "total_weighted_landing_price",
]
PERCENTILES = [1, 5, 25, 50, 75, 95, 99]


def approx_daily_reach(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct order and customer counts per product and day."""
    return sketches.estimate_daily_distinct_counts(
        Layers.open(spark, source)[CLEAN_SALES]
    )


def approx_category_reach(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write a customer sketch per category and day, and estimate trailing 7- and 30-day distinct customer counts."""
    layers = Layers.open(spark, source, output)
    daily_sketches = sketches.build_category_day_sketches(
        layers[CLEAN_SALES], layers.master()
    )
    return sketches.estimate_rolling_distinct_customers(
        layers.warehouse.replace("summary.category_customers", daily_sketches)
    )


def approx_sales_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate percentiles of quantity, price, discount and cost over all raw order lines."""
    return sketches.estimate_percentiles(
        read_table(spark, source, "raw_sales"), MEASURES, PERCENTILES
    )


def approx_abc_classes(spark: SparkSession, source: str) -> DataFrame:
    """Assign ABC classes from revenue cut-offs, without ranking the catalog."""
    return sketches.classify_abc_by_cutoffs(Layers.open(spark, source)[DAILY])
