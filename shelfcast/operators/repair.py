"""Impute missing values in raw data instead of dropping the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, when

from shelfcast.functions.rules import failed_rule_names, fails_sql, passes_sql
from shelfcast.functions.text import most_frequent, coalesce_unknown, normalize_text
from shelfcast.operators.joins import skew_join
from shelfcast.operators.quality import flag_orphans
from shelfcast.session import materialized

_COST_COLUMN = "total_weighted_landing_price"

REPAIRED_LINE_RULES = {
    "missing_date": "date_ IS NOT NULL",
    "missing_product": "product_id IS NOT NULL",
    "invalid_quantity": "procured_quantity >= 0",
    "invalid_discount": "total_discount_amount >= 0",
    "price_below_discount": "unit_selling_price >= total_discount_amount",
    "invalid_cost": "cost >= 0",
}


def fill_brands(raw_products: DataFrame) -> DataFrame:
    """Impute missing brands with the overall mode, and missing manufacturers with the mode for the original brand."""
    products = raw_products.filter("product_id IS NOT NULL").select(
        "unnamed_0",
        "product_id",
        normalize_text("brand_name").alias("brand"),
        normalize_text("manufacturer_name").alias("maker"),
    )
    branded_products = products.filter("brand IS NOT NULL")
    brand_mode = (
        branded_products.groupBy("brand").count().agg(most_frequent("brand")).scalar()
    )
    manufacturer_counts = (
        branded_products.filter("maker IS NOT NULL").groupBy("brand", "maker").count()
    )
    manufacturer_modes = manufacturer_counts.groupBy("brand").agg(
        most_frequent("maker").alias("usual_maker")
    )
    return skew_join(products, manufacturer_modes, ["brand"], "left").select(
        "unnamed_0",
        "product_id",
        coalesce_unknown("brand", brand_mode).alias("brand_name"),
        coalesce_unknown("maker", "usual_maker").alias("manufacturer_name"),
        isnull("brand").alias("brand_filled"),
        isnull("maker").alias("manufacturer_filled"),
    )


def estimate_missing_costs(raw_sales: DataFrame) -> DataFrame:
    """Return the lines with a null cost, adding two cost estimates and the imputed value.

    Use the product's mean cost, falling back to the unit price times the overall cost-to-price ratio.
    Both estimates come from a single pass over the lines with a valid cost.
    """
    cost_stats = materialized(
        raw_sales.filter(f"{_COST_COLUMN} >= 0")
        .groupBy("product_id")
        .agg(
            expr(f"avg(double({_COST_COLUMN})) AS by_product_mean"),
            expr(
                f"sum(double({_COST_COLUMN})) FILTER (WHERE unit_selling_price > 0) AS costs"
            ),
            expr(
                "sum(double(unit_selling_price)) FILTER (WHERE unit_selling_price > 0) AS prices"
            ),
        )
    )
    cost_to_price_ratio = cost_stats.agg(F.sum("costs") / F.sum("prices")).scalar()
    price = col("unit_selling_price")
    missing_cost_lines = raw_sales.filter(f"{_COST_COLUMN} IS NULL")
    return (
        skew_join(
            missing_cost_lines,
            cost_stats.select("product_id", "by_product_mean"),
            ["product_id"],
            "left",
        )
        .withColumn("by_price_share", when(price >= 0, price * cost_to_price_ratio))
        .withColumn("imputed_cost", coalesce("by_product_mean", "by_price_share"))
        .withColumn(
            "method",
            when(isnotnull("by_product_mean"), "product_mean")
            .when(isnotnull("by_price_share"), "price_share")
            .otherwise("drop"),
        )
    )


def repair_sales(
    raw_sales: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Impute missing costs, then split sales into cleaned valid lines and invalid lines with their ``reasons``."""
    known_cost_lines = raw_sales.filter(f"{_COST_COLUMN} IS NOT NULL").selectExpr(
        "*", f"double({_COST_COLUMN}) AS cost"
    )
    imputed_cost_lines = estimate_missing_costs(raw_sales).selectExpr(
        *raw_sales.columns, "imputed_cost AS cost"
    )
    lines = known_cost_lines.unionByName(imputed_cost_lines)
    valid = lines.filter(passes_sql(REPAIRED_LINE_RULES)).select(
        "id",
        col("date_").alias("order_date"),
        normalize_text("city_name").alias("city_name"),
        "order_id",
        "cart_id",
        "dim_customer_key",
        "procured_quantity",
        col("unit_selling_price").cast("double"),
        col("total_discount_amount").cast("double"),
        "product_id",
        col("cost").alias(_COST_COLUMN),
        isnull(_COST_COLUMN).alias("cost_imputed"),
    )
    invalid = lines.filter(fails_sql(REPAIRED_LINE_RULES)).withColumn(
        "reasons", failed_rule_names(REPAIRED_LINE_RULES)
    )
    return flag_orphans(valid, products), invalid.drop("cost")
