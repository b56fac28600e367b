"""Build the product-day feature table and select its latest rows as forecast inputs.

History is measured in a product's sale days, not calendar days, and always excludes the current day. All windows
share one shuffle and one sort, and a window partition holds at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    datediff,
    inline,
    lead,
    stddev_samp,
    struct,
)

from shelfcast.functions.dates import calendar_columns
from shelfcast.functions.numeric import coalesce_zero, relative_change
from shelfcast.operators.joins import skew_join
from shelfcast.operators.ordering import latest_per_key
from shelfcast.operators.segments import CLASS_COLUMNS
from shelfcast.session import is_broadcastable
from shelfcast.sources.layout import repartition_by_range
from shelfcast.sources.schemas import CATEGORY_IDS

PRODUCT_ATTRIBUTE_COLUMNS = [*CATEGORY_IDS, "brand_name"]
SEGMENT_COLUMNS = [*CLASS_COLUMNS, "demand_cov"]
FEATURE_COLUMNS = [
    *[
        "sale_date",
        "product_id",
        "total_quantity",
        "product_avg_qty",
        "avg_selling_price",
        "total_discount",
    ],
    *[
        "avg_landing_cost",
        "avg_margin_pct",
        "has_discount",
        "discount_rate",
        "num_orders",
        "num_cities",
    ],
    *["day_of_week", "month", "year", "day_of_year", "week_of_year", "is_weekend"],
    *["qty_lag1", "qty_lag7", "qty_lag14", "qty_lag28", "price_lag1", "price_lag7"],
    *[
        "discount_lag1",
        "discount_rate_lag1",
        "rolling_mean_7",
        "rolling_mean_14",
        "rolling_mean_30",
    ],
    *["rolling_std_7", "rolling_std_30", "rolling_max_30", "price_change_pct"],
    *PRODUCT_ATTRIBUTE_COLUMNS,
    "product_age_days",
    *SEGMENT_COLUMNS,
]

# Above this many listings per product, the join fan-out is too large for one task.
MANY_LISTINGS = 100


def product_date_window() -> WindowSpec:
    return Window.partitionBy("product_id").orderBy("sale_date")


def add_demand_history(daily: DataFrame) -> DataFrame:
    """Add calendar, lag and rolling features to the daily facts. Missing history is filled with 0."""
    window = product_date_window()
    history_window = window.rowsBetween(Window.unboundedPreceding, -1)

    def lag(name: str, offset: int) -> Column:
        return coalesce_zero(F.lag(name, offset).over(window))

    def rolling(aggregate: Column, span: int) -> Column:
        """Aggregate over ``span`` sale days minus the current one: a span of 7 covers the previous six."""
        return coalesce_zero(aggregate.over(window.rowsBetween(1 - span, -1)))

    quantity = "total_quantity"
    price = "avg_selling_price"
    return daily.withColumns(
        {
            **calendar_columns("sale_date"),
            "product_avg_qty": coalesce_zero(avg(quantity).over(history_window)),
            **{f"qty_lag{offset}": lag(quantity, offset) for offset in (1, 7, 14, 28)},
            **{f"price_lag{offset}": lag(price, offset) for offset in (1, 7)},
            "discount_lag1": lag("has_discount", 1),
            "discount_rate_lag1": lag("discount_rate", 1),
            **{
                f"rolling_mean_{span}": rolling(avg(quantity), span)
                for span in (7, 14, 30)
            },
            **{
                f"rolling_std_{span}": rolling(stddev_samp(quantity), span)
                for span in (7, 30)
            },
            "rolling_max_30": rolling(F.max(quantity), 30),
            "price_change_pct": relative_change(col(price), F.lag(price).over(window)),
            "product_age_days": coalesce_zero(
                datediff("sale_date", F.min("sale_date").over(history_window))
            ),
        }
    )


def with_product_attributes(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join categories and brand. Unlisted products are dropped, and duplicate listings duplicate their rows."""
    listings = products.select("product_id", *PRODUCT_ATTRIBUTE_COLUMNS).dropna(
        subset="product_id"
    )
    # The skew join handles a large master. Broadcasting a small one leaves each product in one task, so repartition.
    if is_broadcastable(listings) and _has_heavily_duplicated_products(listings):
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return broadcast(listings).join(
            rows.repartition(num_partitions, "product_id", "sale_date"), "product_id"
        )
    return skew_join(listings, rows, ["product_id"])


def _has_heavily_duplicated_products(products: DataFrame) -> bool:
    return (
        not products.groupBy("product_id")
        .count()
        .filter(f"count > {MANY_LISTINGS}")
        .isEmpty()
    )


def with_segments(rows: DataFrame, segments: DataFrame) -> DataFrame:
    return rows.join(
        segments.selectExpr("product_id", *CLASS_COLUMNS, "cov AS demand_cov"),
        "product_id",
    )


def build_feature_table(
    daily: DataFrame, products: DataFrame, segments: DataFrame, clustered: bool = False
) -> DataFrame:
    """Build the feature table, range-partitioned by product and date if ``clustered``.

    Partitioning happens before the history features are added, so they are computed once and never shuffled. The
    final rows are repartitioned only when a product has too many listings for one task.
    """
    if clustered and not _has_heavily_duplicated_products(products):
        listings = products.groupBy("product_id").agg(
            collect_list(struct(*PRODUCT_ATTRIBUTE_COLUMNS)).alias("listings")
        )
        partitioned = daily.join(
            with_segments(listings, segments), "product_id"
        ).repartitionByRange("product_id")
        return (
            add_demand_history(partitioned)
            .select("*", inline("listings"))
            .select(*FEATURE_COLUMNS)
        )
    features = with_product_attributes(
        with_segments(add_demand_history(daily), segments), products
    ).select(*FEATURE_COLUMNS)
    return (
        repartition_by_range(features, ["product_id", "sale_date"])
        if clustered
        else features
    )


def build_range_partitioned_features(
    daily: DataFrame, master: DataFrame, segments: DataFrame
) -> DataFrame:
    """Build the feature table, range-partitioned by product id, from a ``master`` with one row per product.

    Rows are repartitioned before the history columns triple their width.
    """
    enriched = with_product_attributes(with_segments(daily, segments), master)
    return add_demand_history(enriched.repartitionByRange("product_id")).select(
        *FEATURE_COLUMNS
    )


def filter_warm_start_rows(features: DataFrame) -> DataFrame:
    """Keep rows whose longest lag is populated. Sale quantities are positive, so 0 always means missing history."""
    return features.filter("qty_lag28 > 0")


def get_latest_features(features: DataFrame, master: DataFrame) -> DataFrame:
    """Return each product's latest feature row, with attributes from the one-row-per-product ``master``."""
    latest = latest_per_key(
        features.drop(*PRODUCT_ATTRIBUTE_COLUMNS), ["product_id"], "sale_date"
    )
    return latest.join(
        master.select("product_id", *PRODUCT_ATTRIBUTE_COLUMNS), "product_id"
    ).select(*features.columns)


def get_latest_features_from_daily(
    daily: DataFrame, master: DataFrame, segments: DataFrame
) -> DataFrame:
    """Compute the latest features without a stored table, reusing the history sort to filter before any join."""
    history = add_demand_history(daily).withColumn(
        "next_sale", lead("sale_date").over(product_date_window())
    )
    return with_product_attributes(
        with_segments(history.filter("next_sale IS NULL"), segments), master
    ).select(*FEATURE_COLUMNS)
