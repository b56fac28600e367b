"""Jobs that analyse demand by calendar period, segment, discount and category, and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import exploration, rollups, segments, time_series
from shelfcast.plans.layers import CLEAN_SALES, DAILY, FEATURES, PRODUCT_DAYS, Layers


def demand_by_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Compute mean demand per product-day with sales, by weekday and by month."""
    mean_demand = exploration.get_mean_demand_by_dimension(
        Layers.open(spark, source)[PRODUCT_DAYS], ["day_of_week", "month"]
    )
    return mean_demand.drop("product_count")


def demand_by_segment(spark: SparkSession, source: str) -> DataFrame:
    """Rank the ABC and ABC-XYZ segments by mean daily demand."""
    return exploration.rank_segments(Layers.open(spark, source)[FEATURES])


def demand_by_discount(spark: SparkSession, source: str) -> DataFrame:
    """Compare mean daily demand with and without a discount."""
    return exploration.compute_discount_lift(Layers.open(spark, source)[PRODUCT_DAYS])


def daily_demand_decomposition(spark: SparkSession, source: str) -> DataFrame:
    """Decompose total daily demand into trend, weekly seasonality and residual."""
    return time_series.decompose_total_demand(Layers.open(spark, source)[PRODUCT_DAYS])


def product_demand_decomposition(spark: SparkSession, source: str) -> DataFrame:
    """Decompose each product's daily demand into trend, weekly seasonality and residual."""
    return time_series.decompose_product_demand(Layers.open(spark, source)[DAILY])


def suspected_stockouts(
    spark: SparkSession, source: str, max_chance: float = 0.001
) -> DataFrame:
    """Find gaps in a product's sales that suggest a stockout rather than a lack of demand."""
    return time_series.detect_sales_gaps(Layers.open(spark, source)[DAILY], max_chance)


def segment_migration(spark: SparkSession, source: str) -> DataFrame:
    """Segment products by month and report which ones changed segment."""
    return segments.compute_monthly_segments(Layers.open(spark, source)[DAILY])


def category_performance_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate units, sales amounts, and product and customer counts at every level of the category hierarchy."""
    layers = Layers.open(spark, source)
    return rollups.build_category_rollup(layers[CLEAN_SALES], layers.master())
