"""Time series operators for daily demand: gap filling, weekly decomposition and price change analysis.

Each window partition holds a single series, with at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    date_sub,
    datediff,
    expr,
    lead,
    least,
    lit,
    row_number,
    sort_array,
    try_divide,
    unix_date,
    when,
)

from shelfcast.functions.classes import THRESHOLD_DECIMALS
from shelfcast.functions.dates import calendar_day_window
from shelfcast.functions.numeric import coalesce_zero, relative_change, fast_round
from shelfcast.operators.features import product_date_window

DAYS_PER_WEEK = 7
_COMPONENT_DECIMALS = 6


def min_sale_date(daily: DataFrame) -> Column:
    """Return the earliest ``sale_date`` as a scalar subquery."""
    return daily.agg(F.min("sale_date")).scalar()


def last_day(daily: DataFrame) -> Column:
    """Return the latest ``sale_date`` as a scalar subquery."""
    return daily.agg(F.max("sale_date")).scalar()


def fill_calendar(daily: DataFrame, end_date: Column) -> DataFrame:
    """Add zero-quantity rows for the dates between a product's sales, and after its last sale through ``end_date``.

    Rows are generated within each product's partition, which avoids a join with a calendar table.
    """
    gap_end = coalesce(
        date_sub(lead("sale_date").over(product_date_window()), 1), end_date
    )
    return (
        daily.select("product_id", "sale_date", "total_quantity", "avg_selling_price")
        .withColumn("idle_days", datediff(gap_end, "sale_date"))
        .withColumn("days_since_sale", expr("explode(sequence(0, idle_days))"))
        .selectExpr(
            "product_id",
            "date_add(sale_date, days_since_sale) AS sale_date",
            "if(days_since_sale = 0, total_quantity, 0) AS total_quantity",
            "avg_selling_price AS last_price",
            "days_since_sale",
        )
    )


def build_calendar_history(daily: DataFrame) -> DataFrame:
    """Compute calendar-day lags and rolling means, zero-filled from a product's first sale to the end of the data."""
    product_window = product_date_window()
    preceding_window = product_window.rowsBetween(Window.unboundedPreceding, -1)

    def rolling_mean(num_days: int) -> Column:
        """Compute the mean from a difference of cumulative sums, as Spark re-aggregates a sliding frame per row."""
        units = col("units_before") - F.lag("units_before", num_days, 0).over(
            product_window
        )
        return try_divide(units, least("days_before", lit(num_days)))

    cumulative_cols = {
        "units_before": coalesce_zero(F.sum("total_quantity").over(preceding_window)),
        "days_before": count("*").over(preceding_window),
    }
    feature_cols = {
        **{
            f"qty_lag{lag}": F.lag("total_quantity", lag).over(product_window)
            for lag in (1, 7, 28)
        },
        **{f"mean_{num_days}_days": rolling_mean(num_days) for num_days in (7, 30)},
    }
    return (
        fill_calendar(daily, last_day(daily))
        .withColumns(cumulative_cols)
        .withColumns(feature_cols)
        .drop(*cumulative_cols)
    )


def decompose(series: DataFrame, key_col: str) -> DataFrame:
    """Decompose ``observed`` per key into a centred seven-row trend, zero-sum seven-row seasonality and a residual.

    Series shorter than two seasonal periods cannot be decomposed and are dropped.
    """
    series_window = Window.partitionBy(key_col).orderBy("sale_date")
    centred_window = series_window.rowsBetween(
        -(DAYS_PER_WEEK // 2), DAYS_PER_WEEK // 2
    )
    full_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_trend = series.withColumns(
        {
            "phase": (row_number().over(series_window) - 1) % DAYS_PER_WEEK,
            "trend": when(
                count("*").over(centred_window) == DAYS_PER_WEEK,
                avg("observed").over(centred_window),
            ),
            "length": count("*").over(full_window),
        }
    ).filter(col("length") >= 2 * DAYS_PER_WEEK)
    seasonal_effects = array(
        *[
            expr(f"avg(if(phase = {p}, observed - trend, NULL))").over(full_window)
            for p in range(DAYS_PER_WEEK)
        ]
    )
    mean_effect_sql = (
        "("
        + " + ".join(f"effects[{p}]" for p in range(DAYS_PER_WEEK))
        + f") / {DAYS_PER_WEEK}"
    )
    return (
        with_trend.withColumn("effects", seasonal_effects)
        .withColumn("seasonal", expr(f"effects[phase] - {mean_effect_sql}"))
        .withColumn("residual", expr("observed - trend - seasonal"))
        .select(
            key_col,
            "sale_date",
            "observed",
            *[
                fast_round(col(name), _COMPONENT_DECIMALS).alias(name)
                for name in ("trend", "seasonal", "residual")
            ],
        )
    )


def decompose_total_demand(product_days: DataFrame) -> DataFrame:
    """Decompose total daily demand across all products. Dates without sales are not filled."""
    totals = product_days.groupBy("sale_date").agg(
        F.sum("total_quantity").alias("observed")
    )
    return decompose(totals.withColumn("series", lit("total")), "series").drop("series")


def decompose_product_demand(daily: DataFrame) -> DataFrame:
    """Decompose each product's demand, gap-filled from first to last sale so that phases align with weekdays."""
    filled = fill_calendar(daily, col("sale_date"))
    return decompose(
        filled.selectExpr("product_id", "sale_date", "total_quantity AS observed"),
        "product_id",
    )


def detect_price_changes(daily: DataFrame, min_change: float) -> DataFrame:
    """Find relative price changes of at least ``min_change``, with the units sold in the weeks before and after.

    The week after starts on the day of the change. A change is returned only if the data covers both weeks.
    """
    old_price = F.lag("avg_selling_price").over(
        Window.partitionBy("product_id").orderBy(unix_date("sale_date"))
    )
    units = F.sum("total_quantity")
    changes = daily.select(
        "product_id",
        "sale_date",
        old_price.alias("old_price"),
        col("avg_selling_price").alias("new_price"),
        relative_change(col("avg_selling_price"), old_price).alias("price_change_pct"),
        coalesce_zero(
            units.over(calendar_day_window("product_id", -DAYS_PER_WEEK, -1))
        ).alias("units_before"),
        units.over(calendar_day_window("product_id", 0, DAYS_PER_WEEK - 1)).alias(
            "units_after"
        ),
    )
    meets_threshold = (
        F.abs(fast_round(col("price_change_pct"), THRESHOLD_DECIMALS)) >= min_change
    )
    has_full_weeks = col("sale_date").between(
        date_add(min_sale_date(daily), DAYS_PER_WEEK),
        date_sub(last_day(daily), DAYS_PER_WEEK - 1),
    )
    return changes.filter(meets_threshold & has_full_weeks)


def detect_sales_gaps(daily: DataFrame, max_chance: float) -> DataFrame:
    """Find sales gaps that are improbably long given a product's prior sales frequency, and estimate the lost units.

    Only trading days (dates on which any product sold) are counted. A null ``next_sale_date`` marks an ongoing gap.
    The daily sale probability uses Laplace smoothing, so a short history provides only weak evidence.
    """
    trading_days = daily.agg(
        sort_array(collect_set("sale_date")).alias("dates")
    ).selectExpr("posexplode(dates) AS (day, sale_date)", "size(dates) AS day_count")
    product_window = product_date_window()
    cumulative_window = product_window.rowsBetween(Window.unboundedPreceding, 0)
    days_on_sale = col("day") - F.min("day").over(cumulative_window) + 1
    idle_days = coalesce(lead("day").over(product_window), "day_count") - col("day") - 1
    gaps = daily.join(broadcast(trading_days), "sale_date").select(
        "product_id",
        col("sale_date").alias("last_sale_date"),
        lead("sale_date").over(product_window).alias("next_sale_date"),
        idle_days.alias("idle_days"),
        F.pow(
            1 - (row_number().over(product_window) + 1) / (days_on_sale + 2), idle_days
        ).alias("chance"),
        (
            idle_days * F.sum("total_quantity").over(cumulative_window) / days_on_sale
        ).alias("lost_units"),
    )
    return gaps.filter(fast_round(col("chance"), THRESHOLD_DECIMALS) < max_chance)
