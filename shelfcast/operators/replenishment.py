"""Replenishment planning: reorder policy, baseline forecast, net requirements and city allocation."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    desc,
    explode,
    expr,
    greatest,
    lit,
    map_from_arrays,
    row_number,
    trim,
    try_element_at,
    when,
)

from shelfcast.functions.numeric import coalesce_zero
from shelfcast.operators.ordering import latest_per_key
from shelfcast.operators.time_series import DAYS_PER_WEEK, min_sale_date, last_day

# Percentiles of the low, median and high forecasts.
QUANTILE_PERCENTS = {"q10": 10, "q50": 50, "q90": 90}
BASELINE_DAYS = 28

# Safety stock multiplier for each ABC-XYZ segment.
SEGMENT_MULTIPLIERS = {
    "AX": 1.5,
    "AY": 1.3,
    "AZ": 1.2,
    "BX": 1.3,
    "BY": 1.2,
    "BZ": 1.1,
    "CX": 1.2,
    "CY": 1.1,
    "CZ": 1.0,
}

DEMAND_COLUMNS = ["demand_q10", "demand_q50", "demand_q90", "adjusted_demand"]
RECOMMENDATION_COLUMNS = [
    *["product_id", "prediction_date", "reorder_qty", "safety_stock"],
    *DEMAND_COLUMNS,
    *["price_elasticity", "abc_xyz", "urgency"],
]


@dataclass(frozen=True)
class ReorderPolicy:
    """Policy that orders median lead-time demand plus safety stock scaled by forecast uncertainty."""

    lead_time_days: int = 5
    # Assumed price reduction for an upcoming discount, and the elasticity below which demand uplift applies.
    discount_depth: float = 0.2
    responsive_below: float = -0.5
    # Lower bound on forecast uncertainty, as a fraction of median demand.
    min_uncertainty: float = 0.1
    multipliers: Mapping[str, float] = field(default_factory=SEGMENT_MULTIPLIERS.copy)
    default_multiplier: float = 1.2
    # If set, quantities are rounded to this many decimals before they are rounded up to whole units.
    exact_decimals: int | None = None

    def whole_units(self, quantity: Column) -> Column:
        return ceil(
            quantity
            if self.exact_decimals is None
            else F.round(quantity, self.exact_decimals)
        )


DEFAULT_POLICY = ReorderPolicy()
# Baseline quantiles are exact decimals, so round first to keep floating-point error from adding an extra unit.
BASELINE_POLICY = ReorderPolicy(exact_decimals=6)


def apply_policy(
    forecasts: DataFrame,
    upcoming_discount: Column,
    policy: ReorderPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Add reorder recommendations to forecasts with ``q10``, ``q50``, ``q90``, ``price_elasticity`` and ``abc_xyz``.

    Products with a null elasticity get no discount uplift. Urgency exceeds MEDIUM only if the forecast
    quantiles cross.
    """
    low, median, high = (col(name) for name in QUANTILE_PERCENTS)
    elasticity = col("price_elasticity")
    promo_demand = median * (1 + policy.discount_depth * F.abs(elasticity))
    adjusted_demand = when(
        upcoming_discount & (elasticity < policy.responsive_below), promo_demand
    ).otherwise(median)
    multipliers = map_from_arrays(
        lit(list(policy.multipliers)), lit(list(policy.multipliers.values()))
    )
    multiplier = coalesce(
        try_element_at(multipliers, "abc_xyz"), lit(policy.default_multiplier)
    )
    safety_stock = greatest(high - median, policy.min_uncertainty * median) * multiplier
    reorder_point = policy.lead_time_days * adjusted_demand + safety_stock
    urgency = (
        when(policy.lead_time_days * low > reorder_point, "CRITICAL")
        .when(policy.lead_time_days * median > reorder_point, "HIGH")
        .when(median > 0, "MEDIUM")
        .otherwise("LOW")
    )
    return forecasts.withColumns(
        {
            **{f"demand_{name}": col(name) for name in QUANTILE_PERCENTS},
            "adjusted_demand": adjusted_demand,
            "reorder_qty": policy.whole_units(reorder_point),
            "safety_stock": policy.whole_units(safety_stock),
            "urgency": urgency,
        }
    )


def round_demand_columns(recommendations: DataFrame) -> DataFrame:
    return recommendations.withColumns(
        {name: F.round(name, 2) for name in DEMAND_COLUMNS}
    )


def with_elasticity(products: DataFrame, elasticities: DataFrame) -> DataFrame:
    """Add the ``price_elasticity`` of each row's category, or null if it has none.

    A small stored elasticity table is broadcast; otherwise adaptive query execution splits skewed category partitions.
    """
    return products.join(
        elasticities.select("l1_category_id", "price_elasticity"),
        "l1_category_id",
        "left",
    )


def with_baseline_quantiles(df: DataFrame) -> DataFrame:
    """Replace the ``sold`` array of daily quantities with exact quantiles, zero-padding it to the baseline period."""
    padded = expr(
        f"concat(array_repeat(0L, {BASELINE_DAYS} - size(sold)), sort_array(sold))"
    )
    quantiles = {}
    for name, percent in QUANTILE_PERCENTS.items():
        lower_index, weight = divmod(percent * (BASELINE_DAYS - 1), 100)
        quantiles[name] = expr(
            f"(sold[{lower_index}] * {100 - weight}D + sold[{lower_index + 1}] * {weight}D) / 100"
        )
    return df.withColumn("sold", padded).withColumns(quantiles).drop("sold")


def compute_baseline_forecast(daily: DataFrame) -> DataFrame:
    """Compute empirical demand quantiles per product over the last four weeks, counting days without sales as 0."""
    recent_quantity = (
        f"if(datediff(last_day, sale_date) < {BASELINE_DAYS}, total_quantity, NULL)"
    )
    return with_baseline_quantiles(
        daily.withColumn("last_day", last_day(daily))
        .groupBy("product_id")
        .agg(
            expr("date_add(max(last_day), 1) AS prediction_date"),
            expr(f"collect_list({recent_quantity}) AS sold"),
        )
    )


def get_stock_on_hand(stock_counts: DataFrame) -> DataFrame:
    """Sum the latest stock count from each city per product, treating negative counts as 0."""
    valid_counts = stock_counts.dropna(
        subset=["product_id", "counted_at", "on_hand"]
    ).withColumn("city_name", trim("city_name"))
    return (
        latest_per_key(
            valid_counts, ["product_id", "city_name"], "(counted_at, count_id)"
        )
        .groupBy("product_id")
        .agg(
            expr("sum(greatest(on_hand, 0)) AS on_hand"),
            count("*").alias("cities_counted"),
        )
    )


def compute_net_requirements(plan: DataFrame, stock_counts: DataFrame) -> DataFrame:
    """Compute the reorder quantity net of stock on hand, and the days of cover at median demand."""
    return (
        plan.join(get_stock_on_hand(stock_counts), "product_id", "left")
        .fillna(0, ["on_hand", "cities_counted"])
        .selectExpr(
            "product_id",
            "reorder_qty",
            "on_hand",
            "cities_counted",
            "greatest(reorder_qty - on_hand, 0) AS net_reorder_qty",
            "try_divide(on_hand, demand_q50) AS days_of_cover",
        )
    )


def allocate_to_cities(plan: DataFrame, sales: DataFrame) -> DataFrame:
    """Allocate each order across cities in proportion to historical units sold, using the largest remainder method.

    Integer arithmetic ensures that the allocations sum exactly to the reorder quantity.
    """
    product_window = Window.partitionBy("product_id")
    priority_window = product_window.orderBy(
        desc("remainder"), desc("city_units"), asc_nulls_last("city_name")
    )
    quota_numerator = "CAST(reorder_qty AS decimal(19,0)) * city_units"
    quotas = (
        sales.groupBy("product_id", "city_name")
        .agg(F.sum("quantity").alias("city_units"))
        .join(
            plan.filter("reorder_qty > 0").select("product_id", "reorder_qty"),
            "product_id",
        )
        .withColumn("units", F.sum("city_units").over(product_window))
        .selectExpr(
            "*",
            f"{quota_numerator} DIV units AS whole",
            f"{quota_numerator} % units AS remainder",
        )
    )
    unallocated_qty = col("reorder_qty") - F.sum("whole").over(product_window)
    extra_unit = (row_number().over(priority_window) <= unallocated_qty).cast("long")
    return quotas.select(
        "product_id",
        "city_name",
        "reorder_qty",
        "city_units",
        (col("whole") + extra_unit).alias("allocated_qty"),
    )


def backtest_policy(
    daily: DataFrame, segments: DataFrame, policy: ReorderPolicy = BASELINE_POLICY
) -> DataFrame:
    """Backtest the baseline plan from every past Sunday, comparing each order with actual lead-time demand.

    Each daily row is exploded only to the few forecast origins it affects, so cost does not grow with the origin count.
    """
    lead_days = policy.lead_time_days
    origin_dates = expr(
        f"sequence(next_day(date_sub(sale_date, {lead_days + 1}), 'Sunday'), date_add(sale_date, {BASELINE_DAYS - 1}),"
        f" INTERVAL {DAYS_PER_WEEK} DAYS)"
    )
    min_origin = date_add(min_sale_date(daily), BASELINE_DAYS - 1)
    max_origin = date_sub(last_day(daily), lead_days)
    periods = (
        daily.select(
            "product_id",
            "sale_date",
            "total_quantity",
            explode(origin_dates).alias("origin_date"),
        )
        .filter(col("origin_date").between(min_origin, max_origin))
        .groupBy("origin_date", "product_id")
        .agg(
            expr(
                "collect_list(if(sale_date <= origin_date, total_quantity, NULL)) AS sold"
            ),
            coalesce_zero(
                expr("sum(total_quantity) FILTER (WHERE sale_date > origin_date)")
            ).alias("demand"),
        )
        .filter("size(sold) > 0")
    )
    return (
        compute_undiscounted_orders(with_baseline_quantiles(periods), segments, policy)
        .groupBy("origin_date", col("abc_xyz").alias("abc_xyz_class"))
        .agg(
            count("*").alias("product_count"),
            expr("count_if(demand <= reorder_qty) AS covered_count"),
            F.sum("reorder_qty").alias("ordered_units"),
            F.sum("demand").alias("demand_units"),
            expr("sum(greatest(demand - reorder_qty, 0)) AS short_units"),
        )
    )


def compute_undiscounted_orders(
    forecasts: DataFrame, segments: DataFrame, policy: ReorderPolicy = BASELINE_POLICY
) -> DataFrame:
    """Compute orders assuming no upcoming discount, which avoids fitting elasticities."""
    classes = segments.selectExpr(
        "product_id", "abc_xyz_class AS abc_xyz", "double(NULL) AS price_elasticity"
    )
    return apply_policy(forecasts.join(classes, "product_id"), lit(False), policy)
