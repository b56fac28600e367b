"""The core layer: staged order lines rolled up by product, day, city and category.

Sums are partially aggregated before the shuffle, and distinct counts shuffle on the counted value as well as the
grouping keys, so a best seller is distributed across all tasks. From the daily table on, a product has at most one
row per calendar day.

That plan suits queries that read only a few columns. When all columns are needed (``whole=True``), it is cheaper to
shuffle each line once and compute all metrics together; then only the product-days that are too large for one task
are distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    get,
    grouping_id,
    lag,
    row_number,
    size,
    try_divide,
    when,
)

from shelfcast.functions.numeric import (
    flag,
    money_mean,
    money_sum,
    money_units,
    stable_sum,
)
from shelfcast.operators.joins import build_hot_key_filter, skew_join
from shelfcast.session import is_broadcastable
from shelfcast.sources.schemas import CATEGORY_IDS

PRODUCT_DAY_KEYS = ["sale_date", "product_id"]
# Maximum number of lines per product-day for which distinct values are counted in a single task's memory.
GATHERED_LINES = 200_000

_DISTINCT_COUNT_COLUMNS = {"num_orders": "order_id", "num_customers": "customer_key"}


def sales_daily(sales: DataFrame, whole: bool = False) -> DataFrame:
    """Aggregate sales by product and day. Averages are over order lines, not weighted by quantity."""
    discount = F.sum(money_units("discount_amount"))
    revenue = F.sum(money_units("selling_price") * col("quantity"))
    agg_exprs = [
        F.sum("quantity").alias("total_quantity"),
        money_mean("selling_price").alias("avg_selling_price"),
        F.min("selling_price").cast("double").alias("min_selling_price"),
        F.max("selling_price").cast("double").alias("max_selling_price"),
        money_sum("discount_amount").alias("total_discount"),
        money_mean("landing_cost").alias("avg_landing_cost"),
        money_mean("gross_margin").alias("avg_gross_margin"),
        money_mean("margin_pct").alias("avg_margin_pct"),
        flag(discount > 0).alias("has_discount"),
        try_divide(discount, revenue).alias("discount_rate"),
    ]
    distinct_columns = {**_DISTINCT_COUNT_COLUMNS, "num_cities": "city_name"}
    return _roll_up(
        sales, PRODUCT_DAY_KEYS, agg_exprs, distinct_columns, whole
    ).selectExpr(
        "* EXCEPT (has_discount, discount_rate)", "has_discount", "discount_rate"
    )


def sales_daily_city(sales: DataFrame, whole: bool = False) -> DataFrame:
    """Aggregate sales by product, day and city, treating a null city as a separate group."""
    # Non-null keys let the joins reuse the aggregation's partitioning, avoiding another shuffle.
    sales = sales.selectExpr(
        "*", "coalesce(city_name, '') AS city", "city_name IS NULL AS no_city"
    )
    keys = [*PRODUCT_DAY_KEYS, "city", "no_city"]
    agg_exprs = [
        F.sum("quantity").alias("total_quantity"),
        money_mean("selling_price").alias("avg_selling_price"),
        money_sum("discount_amount").alias("total_discount"),
    ]
    return _roll_up(sales, keys, agg_exprs, _DISTINCT_COUNT_COLUMNS, whole).selectExpr(
        *PRODUCT_DAY_KEYS,
        "if(no_city, NULL, city) AS city_name",
        f"* EXCEPT ({', '.join(keys)})",
    )


def _roll_up(
    sales: DataFrame,
    keys: list[str],
    agg_exprs: list[Column],
    distinct_columns: Mapping[str, str],
    whole: bool,
) -> DataFrame:
    """Group by ``keys`` and compute ``agg_exprs`` plus a distinct count for each of ``distinct_columns``."""

    def aggregate_skew_safe(df: DataFrame) -> DataFrame:
        return _with_distinct_counts(
            df.groupBy(*keys).agg(*agg_exprs), df, keys, distinct_columns
        )

    def aggregate_single_shuffle(df: DataFrame) -> DataFrame:
        counts = [
            size(collect_set(column)).cast("long").alias(name)
            for name, column in distinct_columns.items()
        ]
        # Spark sorts the rows for collect_set, and compares full rows only when the first key ties.
        product_first_keys = sorted(keys, key=lambda key: key != "product_id")
        metrics = (
            df.repartition(*PRODUCT_DAY_KEYS)
            .groupBy(*product_first_keys)
            .agg(*agg_exprs, *counts)
        )
        return metrics.select(*keys, *metrics.columns[len(keys) :])

    if not whole:
        return aggregate_skew_safe(sales)
    part = (
        None
        if is_broadcastable(sales)
        else build_hot_key_filter(sales, PRODUCT_DAY_KEYS, GATHERED_LINES)
    )
    return (
        aggregate_single_shuffle(part(sales, hot=False)).unionByName(
            aggregate_skew_safe(part(sales, hot=True))
        )
        if part
        else aggregate_single_shuffle(sales)
    )


def _with_distinct_counts(
    totals: DataFrame,
    sales: DataFrame,
    keys: list[str],
    distinct_columns: Mapping[str, str],
) -> DataFrame:
    """Join the distinct count of each of ``distinct_columns`` in ``sales`` to ``totals``, which has one row per key.

    In a single aggregation, Spark would expand every row once per distinct count, padded with all the other aggregate
    columns. Computed separately, a count shuffles only the key and value, is co-partitioned with the totals, and is
    pruned from the plan if unused.
    """
    for name, column in distinct_columns.items():
        counts = sales.groupBy(*keys).agg(count_distinct(column).alias(name))
        totals = totals.join(counts.hint("merge"), keys, "left")
    return totals


def price_history(daily: DataFrame) -> DataFrame:
    """Select price, cost, margin and discount from the daily facts. This projection needs no shuffle."""
    return daily.selectExpr(
        *PRODUCT_DAY_KEYS,
        "avg_selling_price AS avg_price",
        "min_selling_price AS min_price",
        "max_selling_price AS max_price",
        "avg_landing_cost AS avg_cost",
        "avg_margin_pct AS margin_pct",
        "discount_rate",
        "has_discount",
    )


def total_revenue() -> Column:
    """Sum revenue at each day's average price. The sum is order-independent, so rankings are deterministic."""
    return stable_sum(expr("total_quantity * avg_selling_price")).alias("total_revenue")


def build_product_summary(products: DataFrame, daily: DataFrame) -> DataFrame:
    """Join each listing to its product's lifetime sales metrics, which are null if it never sold."""
    metrics = daily.groupBy("product_id").agg(
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
        count("*").alias("active_days"),
        total_revenue(),
        avg("total_quantity").alias("avg_daily_qty"),
    )
    return skew_join(products, metrics, ["product_id"], "left")


def geo_demand_index(daily: DataFrame, daily_city: DataFrame) -> DataFrame:
    """Divide a product's average daily demand in each city by its national average, using only days with sales."""
    national = daily.groupBy("product_id").agg(
        avg("total_quantity").alias("national_avg")
    )
    return (
        daily_city.groupBy("product_id", "city_name")
        .agg(avg("total_quantity").alias("city_avg"))
        .join(national, "product_id")
        .withColumn("geo_demand_index", try_divide("city_avg", "national_avg"))
    )


def build_category_rollup(sales: DataFrame, master: DataFrame) -> DataFrame:
    """Compute exact monetary totals and distinct counts at every level of the category tree.

    Products missing from ``master`` have null categories.
    """
    categories = master.select("product_id", *CATEGORY_IDS)
    product_totals = sales.groupBy("product_id").agg(
        F.sum("quantity").alias("units"),
        expr("sum(selling_price * quantity) AS revenue"),
        expr("sum(coalesce(discount_amount, 0)) AS discount"),
        F.sum("landing_cost").alias("cost"),
    )
    rollup_input = product_totals.join(categories, "product_id", "left").unionByName(
        _count_customers_by_first_seen_level(sales, categories),
        allowMissingColumns=True,
    )
    # The grouping id has one bit set for each level that is rolled up.
    level = len(CATEGORY_IDS) - bit_count(grouping_id())
    customer_counts = [
        expr(f"sum(if(new_level <= {depth}, count, 0))")
        for depth in range(len(CATEGORY_IDS) + 1)
    ]
    return (
        rollup_input.rollup(*CATEGORY_IDS)
        .agg(
            level.alias("tree_level"),
            F.sum("units").alias("units"),
            *[
                F.sum(name).cast("decimal(28,4)").alias(name)
                for name in ("revenue", "discount", "cost")
            ],
            expr("CAST(sum(revenue - discount - cost) AS decimal(28,4)) AS profit"),
            count("product_id").alias("product_count"),
            get(array(*customer_counts), level).alias("customer_count"),
        )
        .selectExpr("tree_level", "* EXCEPT (tree_level)")
    )


def _count_customers_by_first_seen_level(
    sales: DataFrame, categories: DataFrame
) -> DataFrame:
    """Count customers by leaf category and the broadest level at which that leaf is their first in tree order.

    A customer is first seen exactly once under each node, so these counts sum to distinct counts. Each window
    partition holds one row per leaf, regardless of how many purchases the customer made.
    """
    customer_window = Window.partitionBy("customer_key").orderBy(*CATEGORY_IDS)
    first_seen_level = when(row_number().over(customer_window) == 1, 0)
    for depth, name in enumerate(CATEGORY_IDS, start=1):
        first_seen_level = first_seen_level.when(
            ~col(name).eqNullSafe(lag(name).over(customer_window)), depth
        )
    purchases = sales.select("product_id", "customer_key").filter(
        "customer_key IS NOT NULL"
    )
    return (
        skew_join(purchases, categories, ["product_id"], "left")
        .drop("product_id")
        .distinct()
        .withColumn("new_level", first_seen_level)
        .groupBy(*CATEGORY_IDS, "new_level")
        .count()
    )
