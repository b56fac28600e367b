from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from shelfcast.models import diagnostics, trees
from shelfcast.models.dataset import MODEL_INPUTS, TARGET
from shelfcast.models.ensembles import TreeModel
from shelfcast.models.settings import TreeSettings


def test_feature_importance_permutes_within_groups_when_scored_in_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(diagnostics, "_CIRCLE_ROWS", 10)
    monkeypatch.setattr(diagnostics, "_BUNDLE_CIRCLES", 4)
    forest = trees.init_forest(1, 2)
    split_feature = MODEL_INPUTS[2]
    trees.split_leaves(forest[0], np.array([0]), 2, 0, 1)
    forest["value"][0, 2] = 1
    bin_edges = np.full((len(MODEL_INPUTS), 1), 100.0)
    model = TreeModel(
        tuple(MODEL_INPUTS),
        TreeSettings(rounds=1, quantile=0.5),
        "",
        bin_edges,
        0.0,
        forest,
        (-2,),
    )
    holdout_df = spark.range(200).selectExpr(
        *[f"double(id) AS {name}" for name in MODEL_INPUTS],
        f"id / 150 AS {TARGET}",
        "1 AS sale_date",
        "0 AS cutoff",
    )
    pdf = (
        holdout_df.withColumn("lot", xxhash64(*MODEL_INPUTS, TARGET))
        .orderBy("lot")
        .toPandas()
    )
    permuted = pdf.groupby(pdf["lot"] % 21)[split_feature].transform(np.roll, 1)
    loss, permuted_loss = (
        (pdf[TARGET] - (values >= 100)).abs().sum()
        for values in (pdf[split_feature], permuted)
    )
    importance_df = diagnostics.feature_importance(holdout_df, {"q50": model}).select(
        "feature", "loss_increase"
    )
    assert dict(importance_df.collect()) == dict.fromkeys(MODEL_INPUTS, 0) | {
        split_feature: pytest.approx(permuted_loss / loss - 1)
    }
