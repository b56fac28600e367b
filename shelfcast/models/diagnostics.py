"""Loss curves and feature importance for the quantile models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    expr,
    lit,
    pmod,
    row_number,
    try_divide,
    xxhash64,
)

from shelfcast.models.array_sums import coalesce_batches, matrix
from shelfcast.models.dataset import MODEL_INPUTS, TARGET, TEST, TRAIN
from shelfcast.models.demand import Models
from shelfcast.models.ensembles import to_numeric_inputs
from shelfcast.models.thresholds import encode
from shelfcast.operators.replenishment import QUANTILE_PERCENTS
from shelfcast.session import spread

# Features are cyclically permuted within groups of about this many holdout rows.
_CIRCLE_ROWS = 1_000
# Number of permutation groups scored in one batch.
_BUNDLE_CIRCLES = 8


def loss_curve(examples: DataFrame, models: Models) -> DataFrame:
    """Compute mean train and test pinball loss per boosting round in one pass. Round 0 is the initial constant."""

    def compute_batch_losses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in coalesce_batches(batches):
            rows = rows.sort_by("train")
            features = matrix(rows, MODEL_INPUTS)
            is_train = np.asarray(rows["train"])
            train_start = is_train.searchsorted(True)
            for name, model in models.items():
                residuals = np.asarray(rows[TARGET]).copy()
                totals = []
                for contribution in model.contributions(features):
                    residuals -= contribution
                    losses = model.settings.loss.of(residuals)
                    totals.append(
                        (losses[:train_start].sum(), losses[train_start:].sum())
                    )
                test_sums, train_sums = np.array(totals).T
                yield pa.record_batch(
                    {
                        "quantile_percent": pa.array(
                            [QUANTILE_PERCENTS[name]], pa.int32()
                        ),
                        "train_rows": [is_train.sum()],
                        "test_rows": [(~is_train).sum()],
                        "train_sums": [train_sums.tolist()],
                        "test_sums": [test_sums.tolist()],
                    }
                )

    schema = "quantile_percent int, train_rows long, test_rows long, train_sums array<double>, test_sums array<double>"
    return (
        spread(
            examples.select(
                *to_numeric_inputs(MODEL_INPUTS), TARGET, expr(TRAIN).alias("train")
            )
        )
        .mapInArrow(compute_batch_losses, schema)
        .selectExpr(
            "*", "posexplode(arrays_zip(train_sums, test_sums)) AS (boost_round, sums)"
        )
        .groupBy("quantile_percent", "boost_round")
        .agg(
            expr("try_divide(sum(sums.train_sums), sum(train_rows)) AS train_loss"),
            expr("try_divide(sum(sums.test_sums), sum(test_rows)) AS test_loss"),
        )
    )


def feature_importance(examples: DataFrame, models: Models) -> DataFrame:
    """Rank each model's features by permutation importance, the increase in holdout loss when a feature is shuffled.

    Split count and share of training gain are also reported: high gain with low permutation importance indicates
    that the model overfits on that feature.
    """

    def compute_permutation_losses(rows: pa.Table) -> pa.Table:
        """Compute losses with each feature rotated by one row in hash order, a deterministic pseudorandom shuffle."""
        rows, num_features = rows.sort_by(
            [("circle", "ascending"), ("lot", "ascending")]
        ), len(MODEL_INPUTS)
        features = matrix(rows, MODEL_INPUTS)
        target = np.asarray(rows[TARGET])
        weights = np.asarray(rows["count"])
        group_bounds = np.flatnonzero(np.diff(rows["circle"])) + 1
        permutation = np.concatenate(
            [
                np.roll(group, 1)
                for group in np.split(np.arange(len(rows)), group_bounds)
            ]
        )
        tables = []
        for name, model in models.items():
            binned = encode(features, model.edges)
            variants = binned[:, None].repeat(num_features + 1, axis=1)
            variants[np.arange(num_features), np.arange(num_features) + 1] = binned[
                :, permutation
            ]
            predictions = model.predict_binned(
                variants.reshape(num_features, -1)
            ).reshape(num_features + 1, -1)
            losses = (model.settings.loss.of(target - predictions) * weights).sum(1)
            splits = model.forest[model.forest["gain"] > 0]
            metrics = {
                "model": [name] * num_features,
                "feature": MODEL_INPUTS,
                "split_count": np.bincount(splits["input"], minlength=num_features),
                "gain": np.bincount(
                    splits["input"], splits["gain"], num_features
                ).astype(float),
                "loss": losses[:1].repeat(num_features),
                "shuffled_loss": losses[1:],
            }
            tables.append(pa.table(metrics))
        return pa.concat_tables(tables)

    schema = "model string, feature string, split_count long, gain double, loss double, shuffled_loss double"
    model_window = Window.partitionBy("model")
    rank_window = model_window.orderBy(desc("loss_increase"), desc("gain"), "feature")
    holdout = examples.filter(TEST if models else "false")
    num_groups = holdout.count() // _CIRCLE_ROWS + 1
    return (
        holdout.groupBy(*to_numeric_inputs(MODEL_INPUTS), TARGET)
        .count()
        .withColumn("lot", xxhash64(*MODEL_INPUTS, TARGET))
        .withColumn("circle", pmod("lot", lit(num_groups)))
        .groupBy(expr(f"circle DIV {_BUNDLE_CIRCLES}"))
        .applyInArrow(compute_permutation_losses, schema)
        .groupBy("model", "feature", "split_count", "gain")
        .agg(expr("try_divide(sum(shuffled_loss), sum(loss)) - 1 AS loss_increase"))
        .select(
            "model",
            "feature",
            row_number().over(rank_window).alias("importance_rank"),
            "loss_increase",
            try_divide("gain", F.sum("gain").over(model_window)).alias("gain_share"),
            "split_count",
        )
    )
