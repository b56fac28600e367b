"""ABC-XYZ segmentation: classify products by revenue share and demand variability."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    concat,
    expr,
    lag,
    trunc,
    try_divide,
    when,
)

from shelfcast.functions.classes import abc_class, xyz_class
from shelfcast.functions.numeric import coalesce_zero, fast_round, sample_stddev_sql
from shelfcast.operators.ordering import running_total
from shelfcast.operators.rollups import total_revenue

CLASS_COLUMNS = ["abc_class", "xyz_class", "abc_xyz_class"]

# Revenue is rounded to this many decimals for ranking; ties are broken by product id.
_TIE_DECIMALS = 6


def compute_demand_statistics(
    daily: DataFrame, period_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute revenue and the mean, stddev and coefficient of variation of daily demand per product and period."""
    return (
        daily.groupBy("product_id", *period_columns)
        .agg(
            total_revenue(),
            avg("total_quantity").alias("mean_daily_qty"),
            expr(sample_stddev_sql("total_quantity")).alias("std_daily_qty"),
        )
        .withColumn("cov", coalesce_zero(try_divide("std_daily_qty", "mean_daily_qty")))
    )


def classify_abc_xyz(stats: DataFrame, period_columns: Sequence[str] = ()) -> DataFrame:
    """Add ABC-XYZ classes to ``compute_demand_statistics`` output. Cumulative share includes the current product."""
    order_by = [
        fast_round(col("total_revenue"), _TIE_DECIMALS).desc(),
        col("product_id"),
    ]
    return (
        running_total(stats, "total_revenue", order_by, period_columns)
        .select(
            *stats.columns,
            abc_class(try_divide("running_total", "grand_total")).alias("abc_class"),
            xyz_class(col("cov")).alias("xyz_class"),
        )
        .withColumn("abc_xyz_class", concat("abc_class", "xyz_class"))
    )


def abc_xyz(daily: DataFrame) -> DataFrame:
    """Assign an ABC-XYZ segment to every product with sales, based on its full history."""
    return classify_abc_xyz(compute_demand_statistics(daily))


def compute_monthly_segments(daily: DataFrame) -> DataFrame:
    """Segment products independently for each calendar month and compare with the previous month's segment."""
    period_columns = ["month_start"]
    stats = compute_demand_statistics(
        daily.withColumn("month_start", trunc("sale_date", "month")), period_columns
    )
    product_window = Window.partitionBy("product_id").orderBy("month_start")
    is_consecutive_month = lag("month_start").over(product_window) == add_months(
        "month_start", -1
    )
    return (
        classify_abc_xyz(stats, period_columns)
        .select(
            "product_id",
            "month_start",
            "total_revenue",
            "abc_xyz_class",
            when(is_consecutive_month, lag("abc_xyz_class").over(product_window)).alias(
                "previous_class"
            ),
        )
        .withColumn("moved", expr("(previous_class != abc_xyz_class) IS TRUE"))
    )
