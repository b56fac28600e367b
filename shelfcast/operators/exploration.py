"""Exploratory analysis of product-days: demand drivers and whether prices vary enough to model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    dense_rank,
    expr,
    lit,
    log,
    log1p,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from shelfcast.functions.classes import THRESHOLD_DECIMALS
from shelfcast.functions.numeric import coalesce_zero
from shelfcast.operators.ordering import quantile_columns
from shelfcast.operators.profiling import QUARTILES

# Estimating elasticity requires more than this many distinct daily prices per product.
FEW_PRICES_THRESHOLD = 3


def get_mean_demand_by_dimension(
    product_days: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Return row count, product count and mean quantity per dimension value. Dimensions must share a data type."""
    return (
        product_days.unpivot(
            ["product_id", "total_quantity"],
            list(dimensions),
            "dimension",
            "dimension_value",
        )
        .groupBy("dimension", "dimension_value")
        .agg(
            count("*").alias("row_count"),
            count_distinct("product_id").alias("product_count"),
            avg("total_quantity").alias("mean_quantity"),
        )
    )


def rank_segments(features: DataFrame) -> DataFrame:
    """Rank the three ABC and nine ABC-XYZ segments by ascending mean demand."""
    means = get_mean_demand_by_dimension(
        features, ["abc_class", "abc_xyz_class"]
    ).withColumnRenamed("dimension_value", "segment")
    rank_window = Window.partitionBy("dimension").orderBy("mean_quantity", "segment")
    return means.withColumn("demand_rank", row_number().over(rank_window))


def compute_discount_lift(product_days: DataFrame) -> DataFrame:
    """Compute mean demand with and without a discount, and its ratio to the undiscounted mean."""
    undiscounted_mean = "max(if(dimension_value = 0, mean_quantity, NULL)) OVER (PARTITION BY dimension)"
    return get_mean_demand_by_dimension(product_days, ["has_discount"]).selectExpr(
        "dimension_value AS has_discount",
        "row_count",
        "mean_quantity",
        f"mean_quantity / {undiscounted_mean} AS ratio_to_undiscounted",
    )


def compute_promotion_uplift(
    daily: DataFrame, master: DataFrame, min_discount_rate: float
) -> DataFrame:
    """Compute per-category uplift in units on promotion days, relative to the same products' other sale days.

    Pooling all products would attribute best sellers' volume to discounts, since they are nearly always discounted.
    """
    is_promoted = f"round(discount_rate, {THRESHOLD_DECIMALS}) >= {min_discount_rate}D"
    per_product = daily.groupBy("product_id").agg(
        expr(f"count_if({is_promoted}) AS days"),
        expr(f"sum(total_quantity) FILTER (WHERE {is_promoted}) AS units"),
        expr(f"sum(total_discount) FILTER (WHERE {is_promoted}) AS discount"),
        expr(f"avg(if({is_promoted}, NULL, total_quantity)) AS usual"),
    )
    return (
        per_product.filter("days > 0 AND usual IS NOT NULL")
        .join(master.filter("l1_category_id IS NOT NULL"), "product_id")
        .groupBy("l1_category_id")
        .agg(
            count("*").alias("product_count"),
            F.sum("days").alias("promotion_days"),
            F.sum("discount").alias("discount_given"),
            F.sum("units").alias("promotion_units"),
            expr("sum(days * usual) AS usual_units"),
            expr("sum(units) / sum(days * usual) - 1 AS uplift"),
        )
    )


def summarize_price_variation(product_days: DataFrame) -> DataFrame:
    """Return a one-row summary of the number of distinct daily prices per product.

    A product has at most one price per day, so the frequency table ranked by the unpartitioned windows is bounded
    by the number of calendar days.
    """
    per_product = product_days.groupBy("product_id").agg(
        count_distinct("avg_selling_price").alias("value")
    )
    frequencies = per_product.groupBy("value").count()
    ranked = frequencies.selectExpr(
        "*",
        "sum(count) OVER (ORDER BY value) - count AS first_rank",
        "sum(count) OVER (ORDER BY value) - 1 AS last_rank",
        "sum(count) OVER () AS n",
        "sum(value * count) OVER () / sum(count) OVER () AS mean",
    )
    return ranked.agg(
        coalesce_zero(F.sum("count")).alias("product_count"),
        coalesce_zero(
            expr(f"sum(count) FILTER (WHERE value > {FEW_PRICES_THRESHOLD})")
        ).alias("varied_products"),
        F.max("mean").alias("mean_prices"),
        expr(
            "sqrt(try_divide(sum(count * pow(value - mean, 2)), sum(count) - 1)) AS stddev_prices"
        ),
        F.min("value").alias("min_prices"),
        *quantile_columns(QUARTILES),
        F.max("value").alias("max_prices"),
    )


def filter_variable_price_products(daily: DataFrame) -> DataFrame:
    """Keep products with more than ``FEW_PRICES_THRESHOLD`` distinct prices, adding log1p of price and quantity."""
    product_window = Window.partitionBy("product_id")
    return (
        daily.withColumn(
            "price_rank", dense_rank().over(product_window.orderBy("avg_selling_price"))
        )
        .withColumn("prices", F.max("price_rank").over(product_window))
        .filter(col("prices") > FEW_PRICES_THRESHOLD)
        .drop("price_rank", "prices")
        .withColumns(
            {
                "log_selling_price": log1p("avg_selling_price"),
                "log_quantity": log1p("total_quantity"),
            }
        )
    )


def sample_deterministically(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample uniformly without replacement, based on row content and independent of row order or file layout.

    Each row gets an exponential arrival time, and the earliest ``size`` are kept. For duplicates, each interarrival
    time is divided by the number of remaining copies, so at most ``size`` copies of a row need to be generated.
    """
    copies = (
        df.groupBy(*df.columns)
        .count()
        .selectExpr("*", f"explode(sequence(1, least(count, {size}))) AS copy")
    )
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), *df.columns, "copy"), 12) + 0.5
    ) / 2.0**52
    interarrival = -log(uniform) / expr("count - copy + 1")
    arrivals = copies.withColumn(
        "arrival",
        F.sum(interarrival).over(Window.partitionBy(*df.columns).orderBy("copy")),
    )
    return arrivals.orderBy("arrival", *df.columns).limit(size).select(*df.columns)
