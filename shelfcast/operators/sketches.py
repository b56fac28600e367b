"""Approximate aggregations with known error, for tables where exact computation is too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    log,
    posexplode,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)

from shelfcast.functions.classes import A_SHARE, B_SHARE
from shelfcast.functions.dates import calendar_day_window
from shelfcast.operators.joins import skew_join
from shelfcast.operators.reshape import aggregate_to_rows
from shelfcast.operators.rollups import PRODUCT_DAY_KEYS, total_revenue
from shelfcast.session import checkpoint_dataframe

# Theta sketches retain 2^13 hashes: exact up to that cardinality, with a standard error of 1.1% above it.
THETA_LOG_SIZE = 13
# HyperLogLog sketches have 2^14 registers: at most 16 KB each, with a standard error of 0.8%.
HLL_LOG_SIZE = 14
# Approximate percentiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000
# Maximum error of an approximate class boundary, as a fraction of total revenue.
SHARE_TOLERANCE = 0.004
_REVENUE_BINS = 4_096


def estimate_daily_distinct_counts(sales: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers per product-day with a single shuffle of bounded-size sketches.

    A theta sketch retains the smallest hashes, so its estimate depends only on the set of values.
    """

    def estimate_distinct(column: str) -> Column:
        return theta_sketch_estimate(theta_sketch_agg(column, THETA_LOG_SIZE))

    return sales.groupBy(*PRODUCT_DAY_KEYS).agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("total_quantity"),
        estimate_distinct("order_id").alias("approx_orders"),
        estimate_distinct("customer_key").alias("approx_customers"),
    )


def build_category_day_sketches(sales: DataFrame, master: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of customers per category and day. Sketches can be merged over any date range."""
    categories = master.select("product_id", "l1_category_id").filter(
        "l1_category_id IS NOT NULL"
    )
    return (
        skew_join(
            sales.select(*PRODUCT_DAY_KEYS, "customer_key"), categories, ["product_id"]
        )
        .groupBy("l1_category_id", "sale_date")
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("customer_key", HLL_LOG_SIZE).alias("customers"),
        )
    )


def estimate_rolling_distinct_customers(
    sketches: DataFrame, window_sizes: Sequence[int] = (7, 30)
) -> DataFrame:
    """Estimate distinct customers over trailing calendar-day windows from ``build_category_day_sketches`` output."""

    def estimate_customers(window_days: int) -> Column:
        merged_sketch = hll_union_agg("customers").over(
            calendar_day_window("l1_category_id", 1 - window_days, 0)
        )
        return hll_sketch_estimate(merged_sketch).alias(f"customers_{window_days}d")

    return sketches.select(
        "l1_category_id",
        "sale_date",
        "line_count",
        *map(estimate_customers, window_sizes),
    )


def estimate_percentiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles for multiple columns in a single pass, using mergeable summaries."""
    fractions_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    summaries = aggregate_to_rows(
        df,
        (
            {
                "column_name": f"'{name}'",
                "value_count": f"count({name})",
                "estimates": f"percentile_approx(double({name}), array({fractions_sql}), {RANK_ACCURACY})",
            }
            for name in columns
        ),
    )
    return summaries.select(
        "*", posexplode(lit(list(percentiles))).alias("position", "percentile")
    ).selectExpr(
        "column_name",
        "percentile",
        "value_count",
        "get(estimates, position) AS estimate",
    )


def classify_abc_by_cutoffs(daily: DataFrame) -> DataFrame:
    """Assign ABC classes using two revenue cutoffs estimated from histograms, avoiding a global sort of products."""
    revenues = checkpoint_dataframe(daily.groupBy("product_id").agg(total_revenue()))
    revenue = col("total_revenue")
    # A log-scale bin width of 1/64 covers every possible revenue in under 6,000 bins.
    bins = _compute_revenue_histogram(
        revenues.filter(revenue > 0), floor(log(revenue) * 64)
    )
    total = sum(bin_row.revenue for bin_row in bins)
    tolerance = SHARE_TOLERANCE * total
    a_cutoff, b_cutoff = (
        _find_revenue_cutoff(revenues, bins, share * total, tolerance)
        for share in (A_SHARE, B_SHARE)
    )
    return revenues.withColumn(
        "abc_class",
        when(revenue > a_cutoff, "A").when(revenue > b_cutoff, "B").otherwise("C"),
    )


def _compute_revenue_histogram(revenues: DataFrame, bin_expr: Column) -> list[Row]:
    """Collect the total, min and max revenue for a bounded number of bins, sorted by max revenue descending."""
    bins = revenues.groupBy(bin_expr).agg(
        F.sum("total_revenue").alias("revenue"),
        F.min("total_revenue").alias("low"),
        F.max("total_revenue").alias("high"),
    )
    return sorted(bins.collect(), key=lambda bin_row: -bin_row.high)


def _find_revenue_cutoff(
    revenues: DataFrame, bins: list[Row], target: float, tolerance: float
) -> float:
    """Find the cutoff above which product revenues sum to at most ``target``, recursively splitting coarse bins."""
    for bin_row in bins:
        if bin_row.revenue <= target:
            target -= bin_row.revenue
        elif target - bin_row.high <= tolerance or bin_row.low == bin_row.high:
            return bin_row.high
        else:
            revenue = col("total_revenue")
            sub_bin = floor(
                (revenue - bin_row.low) / (bin_row.high - bin_row.low) * _REVENUE_BINS
            )
            bin_revenues = revenues.filter(revenue.between(bin_row.low, bin_row.high))
            return _find_revenue_cutoff(
                revenues,
                _compute_revenue_histogram(bin_revenues, sub_bin),
                target,
                tolerance,
            )
    return bins[-1].high if bins else 0.0
