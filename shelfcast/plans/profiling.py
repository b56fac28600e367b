"""Column-level profiling jobs for the raw tables and the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.operators import profiling
from shelfcast.operators.features import with_segments
from shelfcast.plans.layers import (
    DAILY,
    DEMAND_FACT_COLUMNS,
    FEATURES,
    PRODUCT_DAYS,
    SEGMENTS,
    Layers,
)
from shelfcast.sources.readers import read_table

CORRELATION_MATRICES = {
    "lags": ["total_quantity", "qty_lag1", "qty_lag7", "qty_lag14", "qty_lag28"],
    "rolling": [
        "total_quantity",
        "rolling_mean_7",
        "rolling_mean_14",
        "rolling_mean_30",
    ],
}
DEMAND_FACTORS = [
    "avg_selling_price",
    "price_change_pct",
    "discount_rate",
    "demand_cov",
]


def raw_null_profile(spark: SparkSession, source: str) -> DataFrame:
    """Report the data type and missing values of every column in both raw tables."""
    sales_profile, products_profile = (
        profiling.profile_nulls(read_table(spark, source, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("raw_sales", "raw_products")
    )
    return sales_profile.unionByName(products_profile)


def sales_numeric_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute the count, range, mean and standard deviation of every numeric column in the raw sales table."""
    return profiling.profile_numeric_columns(read_table(spark, source, "raw_sales"))


def product_master_describe(spark: SparkSession, source: str) -> DataFrame:
    """Compute summary statistics for every column of the raw product master."""
    return profiling.describe(read_table(spark, source, "raw_products"))


def feature_table_describe(spark: SparkSession, source: str) -> DataFrame:
    """Compute summary statistics for every column of the feature table."""
    return profiling.describe(Layers.open(spark, source).store(DAILY, FEATURES))


def feature_histograms(spark: SparkSession, source: str, bins: int = 100) -> DataFrame:
    """Compute histograms of daily demand and demand variability."""
    return profiling.compute_histograms(
        _load_segmented_features(spark, source), ["total_quantity", "demand_cov"], bins
    )


def demand_driver_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Correlate price, price change, discount rate and variability with daily demand."""
    return profiling.compute_target_correlations(
        _load_segmented_features(spark, source), "total_quantity", DEMAND_FACTORS
    )


def lag_correlation_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Correlate demand with its lags and rolling means to identify redundant features."""
    return profiling.compute_correlation_matrices(
        Layers.open(spark, source)[PRODUCT_DAYS], CORRELATION_MATRICES
    )


def _load_segmented_features(spark: SparkSession, source: str) -> DataFrame:
    """Return feature rows with demand, price and segment columns, scanning the order lines only once."""
    layers = Layers.open(spark, source)
    layers.compute_once(DAILY, DEMAND_FACT_COLUMNS)
    return with_segments(layers[PRODUCT_DAYS], layers[SEGMENTS])
