"""Data quality checks for the raw tables and downstream layers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from shelfcast.functions.numeric import coalesce_zero
from shelfcast.operators.joins import skew_join
from shelfcast.operators.reshape import aggregate_to_rows
from shelfcast.operators.staging import INVALID_LINE
from shelfcast.session import materialized
from shelfcast.sources.schemas import SALES_LINE_SCHEMA

# Failure condition for each rule. Lines where the condition evaluates to null are not counted as checked.
_LINE_FAILURE_CONDITIONS = {
    "negative_quantity": "procured_quantity < 0",
    "negative_price": "unit_selling_price < 0",
    "negative_discount": "total_discount_amount < 0",
    "discount_above_price": "total_discount_amount > unit_selling_price",
    "dropped_by_staging": INVALID_LINE,
}


def count_rows_per_product(products: DataFrame) -> DataFrame:
    """Count the product master rows for each product id."""
    return products.groupBy("product_id").agg(count("*").alias("listings"))


def build_consistency_report(
    raw_sales: DataFrame, raw_products: DataFrame
) -> DataFrame:
    """Count checked and failed rows per rule. Sales are pre-aggregated by product before joining the product master."""

    def build_rule_exprs(
        rule: str, checked_sql: str, failed_sql: str
    ) -> dict[str, str]:
        return {
            "rule": f"'{rule}'",
            "checked_rows": f"coalesce(sum({checked_sql}), 0)",
            "failed_rows": f"coalesce(sum({failed_sql}), 0)",
        }

    master_counts = count_rows_per_product(raw_products)
    sales_counts = raw_sales.groupBy("product_id").agg(
        count("product_id").alias("lines"),
        *[
            expr(f"count({condition}) AS checked_{rule}")
            for rule, condition in _LINE_FAILURE_CONDITIONS.items()
        ],
        *[
            expr(f"count_if({condition}) AS failed_{rule}")
            for rule, condition in _LINE_FAILURE_CONDITIONS.items()
        ],
    )
    sales_report = aggregate_to_rows(
        sales_counts.join(master_counts, "product_id", "left"),
        [
            *[
                build_rule_exprs(rule, f"checked_{rule}", f"failed_{rule}")
                for rule in _LINE_FAILURE_CONDITIONS
            ],
            build_rule_exprs(
                "orphan_product", "lines", "if(listings IS NULL, lines, 0)"
            ),
        ],
    )
    product_report = aggregate_to_rows(
        master_counts,
        [
            build_rule_exprs(
                "missing_product_id", "listings", "if(product_id IS NULL, listings, 0)"
            ),
            build_rule_exprs(
                "repeated_product_id",
                "if(product_id IS NULL, 0, listings)",
                "if(product_id IS NULL, 0, listings - 1)",
            ),
        ],
    )
    return sales_report.unionByName(product_report).withColumn(
        "passed", expr("failed_rows = 0")
    )


def flag_orphans(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add an ``is_orphan`` flag for lines whose non-null product id is missing from the product master."""
    joined = skew_join(lines, count_rows_per_product(products), ["product_id"], "left")
    return joined.selectExpr(
        *lines.columns, "product_id IS NOT NULL AND listings IS NULL AS is_orphan"
    )


def find_orphan_lines(raw_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return lines with no product master match. Those that pass staging reach core tables, not the feature table."""
    lines = raw_sales.filter("product_id IS NOT NULL").selectExpr(
        "id",
        "date_",
        "product_id",
        "procured_quantity",
        "unit_selling_price",
        f"NOT {INVALID_LINE} AS passes_staging",
    )
    product_ids = products.select("product_id").distinct()
    return skew_join(lines, product_ids, ["product_id"], "left_anti").select(
        *lines.columns
    )


def find_duplicate_lines(raw_sales: DataFrame) -> DataFrame:
    """Return groups of duplicate lines, ignoring ids and export indexes, with each group's overcounted quantity."""
    return (
        raw_sales.groupBy(*SALES_LINE_SCHEMA)
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
        .selectExpr(
            "first_id",
            "last_id",
            "copies",
            "date_",
            "order_id",
            "product_id",
            "(copies - 1) * procured_quantity AS surplus_quantity",
        )
    )


def reconcile(
    raw_sales: DataFrame,
    staged_sales: DataFrame,
    products: DataFrame,
    daily: DataFrame,
    daily_city: DataFrame,
    features: DataFrame,
) -> DataFrame:
    """Compare daily line and unit counts across layers; check that orphan and duplicate products explain unit gaps."""
    # Only products that are missing or duplicated in the master need joining to the sales lines, and these are rare.
    sold = (
        staged_sales.select("product_id")
        .distinct()
        .join(count_rows_per_product(products), "product_id", "left")
    )
    missing_or_duplicated = materialized(sold.filter("listings IS DISTINCT FROM 1"))
    layer_metrics = [
        raw_sales.selectExpr("date_ AS sale_date", "1 AS raw_lines"),
        staged_sales.selectExpr(
            "sale_date", "1 AS staged_lines", "quantity AS staged_units"
        ),
        skew_join(staged_sales, missing_or_duplicated, ["product_id"]).selectExpr(
            "sale_date",
            "if(listings IS NULL, quantity, 0) AS orphan_units",
            "quantity * (listings - 1) AS repeated_units",
        ),
        daily.selectExpr("sale_date", "total_quantity AS daily_units"),
        daily_city.selectExpr("sale_date", "total_quantity AS city_units"),
        features.selectExpr("sale_date", "total_quantity AS feature_units"),
    ]
    line_columns = ["raw_lines", "staged_lines"]
    unit_columns = [
        "staged_units",
        "daily_units",
        "city_units",
        "feature_units",
        "orphan_units",
        "repeated_units",
    ]
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), layer_metrics
        )
        .groupBy("sale_date")
        .agg(
            *[
                coalesce_zero(F.sum(name)).alias(name)
                for name in line_columns + unit_columns
            ]
        )
        .selectExpr(
            "sale_date",
            *line_columns,
            "raw_lines - staged_lines AS dropped_lines",
            *unit_columns,
            "staged_units = daily_units AND staged_units = city_units"
            " AND feature_units = staged_units - orphan_units + repeated_units AS balanced",
        )
    )
