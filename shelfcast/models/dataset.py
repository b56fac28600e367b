"""Features, target and train/test split for the demand models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, expr, lit, log1p

# Features of the quantile models. Price and discount are same-day values, which the retailer sets.
MODEL_INPUTS = [
    "day_of_week",
    "month",
    "is_weekend",
    "week_of_year",
    "qty_lag1",
    "qty_lag7",
    "rolling_mean_7",
    "rolling_std_7",
    "avg_selling_price",
    "discount_rate",
    "has_discount",
    "price_change_pct",
    "product_avg_qty",
    "product_id",
    "l1_category_id",
    "l2_category_id",
    "product_age_days",
]
MEAN_MODEL_INPUTS = [
    name for name in MODEL_INPUTS if name not in ("has_discount", "week_of_year")
]
# All feature table columns read by any model.
MODELLING_COLUMNS = ["sale_date", *MODEL_INPUTS, "total_quantity"]
TARGET = "log_quantity"
NAIVE_FORECAST = "qty_lag7"
# The key columns of a prediction, plus the actual quantity sold.
OUTCOME_COLUMNS = ["product_id", "sale_date", "total_quantity"]

HOLDOUT_DAYS = 30
# These compare the date directly with a constant, so they are pushed down to the scan, unlike a filter on ``split``.
TRAIN = "sale_date <= cutoff"
TEST = "sale_date > cutoff"


def model_examples(features: DataFrame) -> DataFrame:
    """Select the modelling columns, fill null features with 0, and add the target, ln(1 + quantity sold)."""
    examples = features.select(*MODELLING_COLUMNS).fillna(0, MODEL_INPUTS)
    return examples.withColumn(TARGET, log1p("total_quantity"))


def time_split(features: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Return the examples with a ``split`` column. Days after ``cutoff`` are held out for out-of-time evaluation."""
    cutoff = features.agg(
        date_sub(F.max("sale_date"), holdout_days).cast("string")
    ).first()[0]
    examples = model_examples(features).withColumn("cutoff", lit(cutoff).cast("date"))
    return examples.withColumn("split", expr(f"if({TRAIN}, 'train', 'test')"))
