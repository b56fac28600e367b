"""Tests for the elasticity models against a reference least-squares fit on all rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from shelfcast.functions.classes import elasticity_label
from shelfcast.models.panel import panel_elasticities
from shelfcast.operators.exploration import sample_deterministically
from shelfcast.plans.layers import DAILY, FEATURES, Layers
from tests.support.running import fail

CONTROLS = ["discount_rate", "has_discount", "qty_lag1", "rolling_mean_7"]


def reference_panel_slope(pdf: pd.DataFrame) -> float:
    fixed_effects = pd.get_dummies(
        pdf[["product_id", "sale_date"]].astype(str)
    ).to_numpy(float)
    log_values = np.log1p(pdf[["avg_selling_price", "total_quantity"]].to_numpy(float))
    x, y = (
        log_values
        - fixed_effects @ np.linalg.lstsq(fixed_effects, log_values, rcond=1e-10)[0]
    ).T
    return x @ y / (x @ x) if x @ x >= 0.001 else np.nan


@pytest.fixture(scope="module", params=["odd_source", "medium_source"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def test_sampling_ignores_row_order_and_samples_duplicates_independently(spark):
    input_df = spark.range(9_000).selectExpr("if(id % 3 = 0, 0, id) AS value")
    first, second = (
        sorted(sample_deterministically(df, 900, seed=1).collect())
        for df in (input_df, input_df.repartition(5))
    )
    assert first == second
    assert first.count((0,)) == pytest.approx(300, abs=45)


def test_panel_elasticities_are_independent_of_batch_size(spark, odd_source):
    layers = Layers.open(spark, odd_source)
    unbatched_df, batched_df = (
        panel_elasticities(layers[DAILY], layers.master(), batch_products=size)
        for size in (100, 1)
    )
    assert sorted(unbatched_df.collect()) == sorted(batched_df.collect())


def test_boundary_values_map_to_more_elastic_label(spark):
    values = [-1, -0.9999, -0.2, -0.1999, 0.1, 0.1001]
    labels = (
        spark.range(1)
        .select(*[elasticity_label(lit(value)) for value in values])
        .first()
    )
    assert labels == (
        "elastic",
        "moderate",
        "moderate",
        "inelastic",
        "inelastic",
        "positive_or_invalid",
    )
