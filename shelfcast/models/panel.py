"""Price elasticity with product and day fixed effects, solved in closed form.

Demeaning by product removes the product effects. What remains is a regression on price and one indicator per day,
whose normal equations are a sum over products, with size quadratic in the category's number of sale days.
Spark aggregates them over batches of products, so a category of any size is distributed across many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    pandas_udf,
    pmod,
    sort_array,
    xxhash64,
)

from shelfcast.models.array_sums import (
    KEYED_ARRAYS_SCHEMA,
    keyed_array,
    matrix,
    sum_arrays,
    deserialize_array,
)
from shelfcast.models.elasticity import MIN_OBSERVATIONS
from shelfcast.models.least_squares import least_norm_solution
from shelfcast.operators.joins import skew_join
from shelfcast.session import materialized

BATCH_PRODUCTS = 8_192
# Minimum residual sum of squares of log price, after removing the fixed effects, for the elasticity to be identified.
MIN_PRICE_VARIATION = 0.001


def panel_elasticities(
    daily_df: DataFrame,
    master_df: DataFrame,
    min_observations: int = MIN_OBSERVATIONS,
    batch_products: int = BATCH_PRODUCTS,
) -> DataFrame:
    """Return one row per category with enough product-days; ``elasticity`` is null if fixed effects explain the price."""
    categories_df = master_df.select("product_id", "l1_category_id").where(
        "l1_category_id IS NOT NULL"
    )
    panel_df = materialized(
        daily_df.join(categories_df, "product_id").selectExpr(
            "l1_category_id",
            "product_id",
            "unix_date(sale_date) AS day",
            "log1p(avg_selling_price) AS x",
            "log1p(total_quantity) AS y",
        )
    )
    category_sizes_df = materialized(
        panel_df.groupBy("l1_category_id")
        .agg(
            count("*").alias("n_obs"),
            count_distinct("product_id").alias("product_count"),
        )
        .where(col("n_obs") >= min_observations)
        .withColumn("batches", ceil(col("product_count") / batch_products))
    )

    def compute_batch_equations(batch: pa.Table, category: pa.Table) -> pa.Table:
        calendar = np.asarray(category["calendar"][0].values)
        day_indices = np.searchsorted(calendar, np.asarray(batch["day"]))
        equations = _normal_equations(
            np.asarray(batch["product_id"]),
            day_indices,
            len(calendar),
            matrix(batch, ["x", "y"]),
        )
        return pa.table(keyed_array(category["category"][0].as_py(), equations))

    @pandas_udf("double")
    def solve_elasticity(equations: pd.Series) -> pd.Series:
        return equations.map(
            lambda serialized: _price_slope(deserialize_array(serialized))
        )

    calendars_df = (
        panel_df.groupBy("l1_category_id")
        .agg(sort_array(collect_set("day")).alias("calendar"))
        .join(category_sizes_df, "l1_category_id")
        .selectExpr(
            "l1_category_id AS category",
            "explode(sequence(0L, batches - 1)) AS number",
            "calendar",
        )
    )
    partial_equations_df = (
        skew_join(
            panel_df,
            category_sizes_df.select("l1_category_id", "batches"),
            ["l1_category_id"],
        )
        .withColumn("batch", pmod(xxhash64("product_id"), "batches"))
        .groupBy("l1_category_id", "batch")
        .cogroup(calendars_df.groupBy("category", "number"))
        .applyInArrow(compute_batch_equations, KEYED_ARRAYS_SCHEMA)
    )
    elasticities_df = sum_arrays(partial_equations_df).select(
        col("key").alias("l1_category_id"),
        F.round(solve_elasticity("array"), 4).alias("elasticity"),
    )
    return category_sizes_df.drop("batches").join(elasticities_df, "l1_category_id")


def _normal_equations(
    product_ids: np.ndarray, day_indices: np.ndarray, num_days: int, values: np.ndarray
) -> np.ndarray:
    """Return the Gram matrix of (day indicators, x, y), demeaned by product. Requires all rows of each product."""
    _, product_indices, row_counts = np.unique(
        product_ids, return_inverse=True, return_counts=True
    )
    demeaned = np.column_stack(
        [
            column
            - (np.bincount(product_indices, column) / row_counts)[product_indices]
            for column in values.T
        ]
    )
    has_sale = np.zeros((len(row_counts), num_days))
    has_sale[product_indices, day_indices] = 1
    day_gram = np.diag(has_sale.sum(axis=0)) - (has_sale.T / row_counts) @ has_sale
    day_sums = np.column_stack(
        [np.bincount(day_indices, column, num_days) for column in demeaned.T]
    )
    return np.block([[day_gram, day_sums], [day_sums.T, demeaned.T @ demeaned]])


def _price_slope(equations: np.ndarray) -> float:
    day_effects = least_norm_solution(equations[:-2, :-2], equations[:-2, -2])
    variation, covariation = equations[-2, -2:] - day_effects @ equations[:-2, -2:]
    return covariation / variation if variation >= MIN_PRICE_VARIATION else np.nan
