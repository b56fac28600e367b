"""Ridge regression of log demand with a coefficient for every product, category and calendar value.

The catalog is too large for the coefficient vector to fit on one machine. Since each row has exactly one product, the
product coefficients can be eliminated from the normal equations one product at a time. That leaves a sparse system the
size of the category tree; once it is solved, one aggregation yields the product coefficients, which stay in a DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, struct

from shelfcast.models.array_sums import matrix
from shelfcast.models.dataset import TARGET
from shelfcast.models.least_squares import ridge_solution
from shelfcast.operators.joins import skew_join
from shelfcast.session import materialized

# These features are standardised; all others are one-hot encoded.
NUMERIC_INPUTS = [
    "qty_lag1",
    "qty_lag7",
    "rolling_mean_7",
    "rolling_std_7",
    "avg_selling_price",
    "discount_rate",
    "price_change_pct",
    "product_avg_qty",
    "product_age_days",
]
# A level not seen in training has an all-zero column, so the penalty sets its coefficient to 0.
CALENDAR_LEVELS = {
    "day_of_week": range(7),
    "month": range(1, 13),
    "is_weekend": range(2),
}
CATEGORY_INPUTS = ["l1_category_id", "l2_category_id"]

# Maximum number of cells of the reduced system (about 70 per category) collected to the driver to solve it.
MAX_CELLS = 5_000_000

_CHUNK_PRODUCTS = 256
# A term is a (kind, level) pair. Kind 0 indexes the target, then the shared terms; 1 and 2 are the category features.
_CELL_KEY = ["row_kind", "row_level", "column_kind", "column_level"]
_CELLS_SCHEMA = ", ".join(f"{name} long" for name in _CELL_KEY) + ", value double"


@dataclass(frozen=True, eq=False)
class RidgeModel:
    """A fitted model: ``shared`` is the contribution of numeric and calendar features; ``effects`` are lookup tables."""

    shared: Column
    effects: Mapping[str, DataFrame]

    def transform(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the log prediction as ``output_col``. Products and categories not seen in training contribute 0."""
        df = df.withColumn(output_col, self.shared)
        for join_key, effects_df in self.effects.items():
            df = skew_join(df, effects_df, [join_key], "left")
            df = df.withColumn(
                output_col, F.expr(f"{output_col} + coalesce(effect, 0)")
            ).drop("effect")
        return df


def fit_ridge(train_df: DataFrame, penalty: float = 1.0) -> RidgeModel | None:
    """Minimise the sum of squared errors plus ``penalty`` times the squared coefficients. Return None for empty input."""
    terms = _shared_terms(train_df)
    if not terms:
        return None
    cells = (
        _reduced_equations(train_df, [TARGET, *terms], penalty)
        .limit(MAX_CELLS + 1)
        .toArrow()
    )
    if len(cells) > MAX_CELLS:
        raise ValueError(
            f"the categories make a system of more than {MAX_CELLS} cells; merge the rare ones first"
        )
    unique_terms, term_indices = np.unique(
        matrix(cells, _CELL_KEY).reshape(-1, 2), axis=0, return_inverse=True
    )
    kinds, levels = unique_terms[1:].T
    coefficients = _solve(
        *term_indices.reshape(-1, 2).T, np.asarray(cells["value"]), penalty
    )

    shared_weights = zip(levels[kinds == 0], coefficients[kinds == 0])
    shared_expr = F.expr(
        " + ".join(
            f"{weight}D * {terms[level - 1]}" for level, weight in shared_weights
        )
    )
    category_effects = {
        key: train_df.sparkSession.createDataFrame(
            pa.table({key: levels, "effect": coefficients}).filter(kinds == kind)
        )
        for kind, key in enumerate(CATEGORY_INPUTS, start=1)
    }
    product_effects_df = (
        RidgeModel(shared_expr, category_effects)
        .transform(train_df, "partial")
        .groupBy("product_id")
        .agg(F.expr(f"sum({TARGET} - partial) / (count(*) + {penalty}D) AS effect"))
    )
    return RidgeModel(
        shared_expr,
        {"product_id": materialized(product_effects_df), **category_effects},
    )


def _shared_terms(train_df: DataFrame) -> list[str]:
    """Return SQL for the intercept, standardised numeric features and calendar indicators, or [] for empty input."""
    scaling_stats = train_df.selectExpr(
        *[
            f"array(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), 1))"
            for name in NUMERIC_INPUTS
        ]
    ).first()
    if scaling_stats[0][0] is None:
        return []
    return [
        "1D",
        *[
            f"(({name} - {mean}D) / {stddev}D)"
            for name, (mean, stddev) in zip(NUMERIC_INPUTS, scaling_stats)
        ],
        *[
            f"double({name} = {level})"
            for name, levels in CALENDAR_LEVELS.items()
            for level in levels
        ],
    ]


def _solve(
    row_indices: np.ndarray, col_indices: np.ndarray, values: np.ndarray, penalty: float
) -> np.ndarray:
    """Solve for the coefficients from sparse cross products; index 0 is the target and 1 the unpenalised intercept."""
    moments = np.bincount(row_indices, values * (col_indices == 0))[1:]
    feature_mask = (row_indices > 0) & (col_indices > 0)
    penalties = penalty * (np.arange(len(moments)) > 0)
    return ridge_solution(
        row_indices[feature_mask] - 1,
        col_indices[feature_mask] - 1,
        values[feature_mask],
        penalties,
        moments,
    )


def _reduced_equations(
    train_df: DataFrame, exprs: list[str], penalty: float
) -> DataFrame:
    """Return cross products of ``exprs`` and category indicators, one row per cell, with product effects eliminated."""
    shared_terms = _terms(0, np.arange(len(exprs)))

    def compute_row_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = batch["values"].flatten().to_numpy().reshape(-1, len(exprs))
            yield _cells(shared_terms, block.T @ block)

    def compute_product_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _CHUNK_PRODUCTS):
                yield _product_cells(
                    batch["listings"].slice(start, _CHUNK_PRODUCTS),
                    shared_terms,
                    penalty,
                )

    values_df = train_df.selectExpr(f"array({', '.join(exprs)}) AS values")
    products_df = (
        train_df.groupBy("product_id", *CATEGORY_INPUTS)
        .agg(
            F.expr("array(" + ", ".join(f"sum({expr})" for expr in exprs) + ") AS sums")
        )
        .groupBy("product_id")
        .agg(collect_list(struct(*CATEGORY_INPUTS, "sums")).alias("listings"))
    )
    cells_df = values_df.mapInArrow(compute_row_cells, _CELLS_SCHEMA).union(
        products_df.mapInArrow(compute_product_cells, _CELLS_SCHEMA)
    )
    return cells_df.groupBy(*_CELL_KEY).agg(F.sum("value").alias("value"))


def _product_cells(
    products: pa.ListArray, shared_terms: np.ndarray, penalty: float
) -> pa.RecordBatch:
    """Return the cross products involving a category, minus the Schur complement correction for these products."""
    listings = products.flatten()
    num_shared = len(shared_terms)
    sums = listings.field("sums").flatten().to_numpy().reshape(-1, num_shared)
    encodings = [
        np.unique(listings.field(key), return_inverse=True) for key in CATEGORY_INPUTS
    ]
    terms = np.vstack(
        [
            shared_terms,
            *[
                _terms(kind, levels)
                for kind, (levels, _) in enumerate(encodings, start=1)
            ],
        ]
    )
    indicators = np.hstack([np.eye(len(levels))[codes] for levels, codes in encodings])

    # Column 1 is the sum of the intercept, i.e. the row count.
    totals = np.hstack([sums, indicators * sums[:, [1]]])
    category_totals = indicators.T @ totals
    cross_products = np.block(
        [
            [np.zeros((num_shared, num_shared)), category_totals[:, :num_shared].T],
            [category_totals],
        ]
    )
    product_totals = np.add.reduceat(
        totals, np.asarray(products.offsets)[:-1] - products.offsets[0].as_py()
    )
    return _cells(
        terms,
        cross_products
        - (product_totals.T / (product_totals[:, 1] + penalty)) @ product_totals,
    )


def _terms(kind: int, levels: np.ndarray) -> np.ndarray:
    return np.column_stack([np.full(len(levels), kind), levels]).astype(np.int64)


def _cells(terms: np.ndarray, cross_products: np.ndarray) -> pa.RecordBatch:
    """Return the diagonal and the nonzero off-diagonal cells in coordinate (COO) format."""
    row_indices, col_indices = np.nonzero(
        (cross_products != 0) | np.eye(len(terms), dtype=bool)
    )
    return pa.record_batch(
        [
            *terms[row_indices].T,
            *terms[col_indices].T,
            cross_products[row_indices, col_indices],
        ],
        [*_CELL_KEY, "value"],
    )
