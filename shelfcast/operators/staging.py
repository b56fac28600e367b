"""Staging layer: validate raw rows, rename columns and cast types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, struct

from shelfcast.functions.rules import failed_rule_names, fails_sql, passes_sql
from shelfcast.functions.text import coalesce_unknown, normalize_text
from shelfcast.sources.schemas import PRODUCT_SCHEMA, PRODUCT_ATTRIBUTES

LINE_RULES = {
    "missing_date": "date_ IS NOT NULL",
    "missing_product": "product_id IS NOT NULL",
    "invalid_quantity": "procured_quantity > 0",
    "invalid_price": "unit_selling_price >= 0",
    "invalid_cost": "total_weighted_landing_price >= 0",
}
VALID_LINE = passes_sql(LINE_RULES)
INVALID_LINE = fails_sql(LINE_RULES)

_DEFAULT_TO_UNKNOWN = ("brand_name", "manufacturer_name")


def clean_products(products: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop product master rows with a null product id and normalize text columns. Duplicates are retained."""
    text_exprs = {
        name: normalize_text(name)
        for name, data_type in PRODUCT_SCHEMA.items()
        if data_type == "string"
    }
    text_exprs.update(
        {name: coalesce_unknown(text_exprs[name]) for name in _DEFAULT_TO_UNKNOWN}
    )
    return (
        products.filter("product_id IS NOT NULL")
        .withColumns(text_exprs)
        .select(*PRODUCT_SCHEMA, *keep)
    )


def deduplicate_products(raw_products: DataFrame) -> DataFrame:
    """Return the last cleaned master row per product, with the source row count and a conflicting-attributes flag."""
    attributes = struct(*PRODUCT_ATTRIBUTES)
    return (
        clean_products(raw_products, keep=["unnamed_0"])
        .groupBy("product_id")
        .agg(
            # Row numbers are unique, so all columns come from the same row, and unused columns are pruned.
            *[max_by(name, "unnamed_0").alias(name) for name in PRODUCT_ATTRIBUTES],
            count("*").alias("master_rows"),
            (F.min(attributes) != F.max(attributes)).alias("conflicting"),
        )
    )


def clean_sales(raw_sales: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return valid order lines with business column names, and monetary amounts and margins at four decimal places.

    The margin is the unit price minus the total line cost, regardless of quantity. The margin percentage is null
    if it is undefined or overflows its decimal type.
    """
    return raw_sales.filter(VALID_LINE).selectExpr(
        *keep,
        "date_ AS sale_date",
        "trim(city_name) AS city_name",
        "order_id",
        "cart_id",
        "dim_customer_key AS customer_key",
        "product_id",
        "procured_quantity AS quantity",
        "CAST(unit_selling_price AS decimal(14,4)) AS selling_price",
        "CAST(total_discount_amount AS decimal(14,4)) AS discount_amount",
        "CAST(total_weighted_landing_price AS decimal(14,4)) AS landing_cost",
        "CAST(unit_selling_price - total_weighted_landing_price AS decimal(14,4)) AS gross_margin",
        f"{_margin_ratio_sql()} AS margin_pct",
    )


def _margin_ratio_sql() -> str:
    """Build the SQL for (price - cost) / price, rounded half away from zero to four decimal places.

    Decimal division would cost as much as the rest of staging combined. For integers of this size, double division
    is precise enough to distinguish rounding ties from nearby values, so the result is the same.
    """
    price_cents = "rint(double(unit_selling_price) * 1e2)"
    cost_micros = "rint(double(total_weighted_landing_price) * 1e6)"
    margin_bps = f"try_divide({price_cents} * 1e4 - {cost_micros}, {price_cents})"
    rounded_bps = f"bigint({margin_bps} + sign({margin_bps}) / 2)"
    return f"CAST(try_cast({rounded_bps} AS decimal(8,0)) * 0.0001 AS decimal(8,4))"


def get_invalid_sales(raw_sales: DataFrame) -> DataFrame:
    """Return the lines rejected by ``clean_sales``, with the failed rules in ``reasons``."""
    return raw_sales.filter(INVALID_LINE).withColumn(
        "reasons", failed_rule_names(LINE_RULES)
    )
