"""Candidate split thresholds for trees, placed at exact quantiles of the full dataset."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    col,
    collect_list,
    count,
    floor,
    posexplode,
    sort_array,
    sqrt,
    when,
)

from shelfcast.operators.ordering import rank_values
from shelfcast.session import materialized


def find_bin_edges(
    examples_df: DataFrame,
    feature_cols: Sequence[str],
    num_bins: int,
    count_cols: Sequence[str] = ("count",),
) -> dict[int, np.ndarray]:
    """Return the lower bound of every bin except the first, per subset and feature.

    ``count_cols`` hold the number of times a row occurs in its ``subset`` and in each subsequent subset.

    A low-cardinality feature gets one bin per distinct value, however rare. Otherwise the quantiles are denser in
    both tails, where best sellers and deep discounts fall.
    """
    group_cols = ["subset", "input"]
    exploded_df = examples_df.select(
        "subset", *count_cols, posexplode(array(*feature_cols)).alias("input", "value")
    )
    counts_df = materialized(
        exploded_df.groupBy(*group_cols, "value")
        .agg(array(*map(F.sum, count_cols)).alias("counts"))
        .select(*group_cols, "value", posexplode("counts").alias("later", "count"))
        .filter("count > 0")
        .selectExpr("subset + later AS subset", "input", "value", "count")
    )
    quantile_rank = (col("first_rank") + col("count") / 2) / col("n")
    low_cardinality_bin = when(col("values") <= num_bins, col("value"))
    lower_bounds_df = (
        rank_values(counts_df, group_cols)
        .join(
            counts_df.groupBy(*group_cols).agg(count("*").alias("values")), group_cols
        )
        .groupBy(
            *group_cols,
            low_cardinality_bin.otherwise(
                floor(asin(sqrt(quantile_rank)) * (2 * num_bins / np.pi))
            ),
        )
        .agg(F.min("value").alias("low"))
    )
    edges: dict[int, np.ndarray] = {}
    for subset, feature, bounds in (
        lower_bounds_df.groupBy(*group_cols)
        .agg(sort_array(collect_list("low")))
        .collect()
    ):
        edges.setdefault(subset, np.full((len(feature_cols), num_bins - 1), np.inf))[
            feature, : len(bounds) - 1
        ] = bounds[1:]
    return edges


def encode(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Map feature values to bin indices, returning an array of shape (features, rows)."""
    return np.array(
        [
            np.searchsorted(feature_edges, column, "right")
            for feature_edges, column in zip(edges, features.T)
        ],
        np.uint8,
    )
