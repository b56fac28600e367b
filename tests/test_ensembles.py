from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from shelfcast.models import ensembles, split_search, trees
from shelfcast.models.array_sums import (
    KEYED_ARRAYS_SCHEMA,
    collect_sums,
    serialize_array,
)
from shelfcast.models.ensembles import fit_ensembles
from shelfcast.models.persistence import models_from_table, models_to_table
from shelfcast.models.settings import TreeSettings
from shelfcast.models.thresholds import encode
from tests.support.running import fail

FEATURE_NAMES = ["level", "noise", "useless"]
SETTINGS = TreeSettings(rounds=70, learning_rate=0.1, leaves=16, row_fraction=0.9)
MODEL_SETTINGS = {
    "mean": SETTINGS,
    "low": replace(SETTINGS, quantile=0.1),
    "high": replace(SETTINGS, quantile=0.9),
}


def sample(size: int, seed: int) -> pd.DataFrame:
    """Generate data where the target's mean depends on one feature and its variance on another."""
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame({name: rng.random(size) for name in FEATURE_NAMES})
    return pdf.assign(
        y=2 * np.sin(5 * pdf["level"]) + rng.normal(0, 0.1 + pdf["noise"])
    )


TRAIN = sample(8_000, seed=1)
TEST = sample(5_000, seed=2)


@pytest.fixture(scope="module")
def drafts() -> list:
    return []


@pytest.fixture(scope="module")
def models(spark, drafts):
    return fit_ensembles(
        spark.createDataFrame(TRAIN),
        FEATURE_NAMES,
        "y",
        MODEL_SETTINGS,
        on_progress=drafts.append,
    )


def residuals(model) -> np.ndarray:
    return TEST["y"].to_numpy() - model.predict(TEST[FEATURE_NAMES].to_numpy())


def find_best_split(
    features: np.ndarray, gradient: np.ndarray, min_rows: int
) -> tuple[float, int, float]:
    """Return the best split's gain, feature index and largest left-side value, using an exact sort-based search."""
    candidates = [(0.0, 0, 0.0)]
    for feature_idx, column in enumerate(features.T):
        order = np.argsort(column)
        n_left = np.arange(1, len(column))
        gains = (
            np.cumsum(gradient[order] - gradient.mean())[:-1] ** 2
            * len(column)
            / n_left
            / n_left[::-1]
        )
        gains *= (np.minimum(n_left, n_left[::-1]) >= min_rows) & (
            np.diff(column[order]) > 0
        )
        candidates.append((gains.max(), feature_idx, column[order[gains.argmax()]]))
    return max(candidates)


def reference_boosting_loss(settings: TreeSettings) -> float:
    """Return the holdout loss of sequential, leaf-wise boosting with unbinned features and exact leaf values."""
    pdf = pd.concat([TRAIN, TEST])
    n_train = len(TRAIN)
    features = pdf[FEATURE_NAMES].to_numpy()

    def fit_constant(values: np.ndarray) -> float:
        return (
            values.mean()
            if settings.quantile is None
            else np.quantile(values, settings.quantile)
        )

    def evaluate_leaf(row_idx: np.ndarray) -> tuple:
        train_idx = row_idx[row_idx < n_train]
        return (
            *find_best_split(
                features[train_idx],
                1.0 * settings.loss.gradient(resid[train_idx]),
                settings.min_leaf_rows,
            ),
            row_idx,
        )

    resid = pdf["y"].to_numpy() - fit_constant(TRAIN["y"])
    for _ in range(settings.rounds):
        leaves = [evaluate_leaf(np.arange(len(pdf)))]
        while len(leaves) < settings.leaves and leaves[-1][0] > 0:
            _, feature_idx, threshold, row_idx = leaves.pop()
            goes_left = features[row_idx, feature_idx] <= threshold
            leaves = sorted(
                [
                    *leaves,
                    evaluate_leaf(row_idx[goes_left]),
                    evaluate_leaf(row_idx[~goes_left]),
                ],
                key=lambda leaf: leaf[0],
            )
        for *_, row_idx in leaves:
            resid[row_idx] -= settings.learning_rate * fit_constant(
                resid[row_idx[row_idx < n_train]]
            )
    return settings.loss.of(resid[n_train:]).mean()


@pytest.mark.parametrize("name", MODEL_SETTINGS)
def test_holdout_loss_is_comparable_to_reference_boosting(models, name):
    assert MODEL_SETTINGS[name].loss.of(
        residuals(models[name])
    ).mean() < 1.05 * reference_boosting_loss(MODEL_SETTINGS[name])


@pytest.mark.parametrize("name", ["low", "high"])
def test_quantiles_are_calibrated_on_holdout_data(models, name):
    assert (residuals(models[name]) <= 0).mean() == pytest.approx(
        MODEL_SETTINGS[name].quantile, abs=0.03
    )


def test_root_split_matches_exhaustive_search(spark):
    stump = TreeSettings(rounds=1, learning_rate=1, leaves=2)
    model = fit_ensembles(
        spark.createDataFrame(TRAIN), FEATURE_NAMES, "y", {"stump": stump}
    )["stump"]
    codes = encode(TRAIN[FEATURE_NAMES].to_numpy(), model.edges)
    gain, feature_idx, split_bin = find_best_split(
        codes.T, TRAIN["y"].to_numpy(), stump.min_leaf_rows
    )
    assert model.forest[0, 0][["gain", "input", "bin"]].item() == pytest.approx(
        (gain, feature_idx, split_bin)
    )
    means = TRAIN.groupby(codes[feature_idx] > split_bin)["y"].transform("mean")
    assert model.predict(TRAIN[FEATURE_NAMES].to_numpy()) == pytest.approx(
        means, abs=1e-5
    )


def test_trees_respect_leaf_and_depth_limits(spark):
    settings = TreeSettings(rounds=3, leaves=12, max_depth=4, min_leaf_rows=300)
    model = fit_ensembles(
        spark.createDataFrame(TRAIN), FEATURE_NAMES, "y", {"limited": settings}
    )["limited"]
    for tree in model.forest:
        _, sizes = np.unique(
            trees.find_leaves(
                tree, encode(TRAIN[FEATURE_NAMES].to_numpy(), model.edges)
            ),
            return_counts=True,
        )
        assert (len(sizes), tree["depth"].max()) == (12, 4) and sizes.min() >= 300


@pytest.mark.parametrize("size", [20_000, 2_000_000])
def test_learns_25_row_groups_regardless_of_dataset_size(spark, size):
    flags = {
        f"flag{group}": expr(f"int(id DIV 25 = {group * 97})") for group in range(8)
    }
    df = spark.range(size).withColumns(
        {**flags, "a": expr("id % 1499"), "b": expr("id % 1511")}
    )
    df = df.withColumn("y", expr(f"5 * ({' + '.join(flags)})"))
    model = fit_ensembles(
        df, [*flags, "a", "b"], "y", {"mean": TreeSettings(rounds=3, learning_rate=0.8)}
    )["mean"]
    assert model.predict(np.eye(9, 10)) == pytest.approx(
        [5 * (1 - 0.2**3)] * 8 + [0], abs=0.001
    )


def test_model_is_independent_of_row_order_block_size_checkpoints_and_other_models(
    spark, models, monkeypatch
):
    monkeypatch.setattr(ensembles, "CHECKPOINT_PASSES", 11)
    monkeypatch.setattr(ensembles, "BLOCK_ROWS", 3_000)
    df = spark.createDataFrame(
        pd.concat([TEST.assign(known=False), TRAIN[::-1].assign(known=True)])
    ).repartition(3)
    model_settings = {
        "other": replace(SETTINGS, rounds=3, quantile=0.5),
        "mean": replace(SETTINGS, subset="known"),
        "without rows": replace(SETTINGS, subset="false"),
    }
    refitted = fit_ensembles(df, FEATURE_NAMES, "y", model_settings)
    assert list(refitted) == ["other", "mean"]
    assert np.array_equal(refitted["mean"].forest, models["mean"].forest)


def test_overlapping_subsets_materialize_rows_once_and_match_separate_fits(
    spark, monkeypatch
):
    def spy_materialized(df):
        materialized_dfs.append(original_materialized(df))
        return materialized_dfs[-1]

    materialized_dfs = []
    original_materialized = ensembles.materialized
    stumps = replace(SETTINGS, rounds=2, leaves=2)
    monkeypatch.setattr(ensembles, "materialized", spy_materialized)
    df = spark.createDataFrame(
        pd.concat([TRAIN[:3_000].assign(day=1), TRAIN[2_000:].assign(day=2)])
    )
    model_settings = {
        subset: replace(stumps, subset=subset) for subset in ("day <= 1", "day <= 2")
    }
    joint_models = fit_ensembles(df, FEATURE_NAMES, "y", model_settings)
    assert materialized_dfs[0].count() == len(TRAIN)
    for subset in model_settings:
        separate_model = fit_ensembles(
            df.where(subset), FEATURE_NAMES, "y", {"alone": stumps}
        )["alone"]
        assert np.array_equal(joint_models[subset].edges, separate_model.edges)
        assert np.array_equal(joint_models[subset].forest, separate_model.forest)


def test_resuming_from_checkpoint_with_many_tasks_produces_same_models(
    spark, models, drafts, monkeypatch
):
    monkeypatch.setattr(split_search, "_TASKS_PER_REDUCER", 0)
    checkpoint = models_from_table(models_to_table(spark, drafts[-2]))
    assert (
        0
        < checkpoint["mean"].tree_count
        < drafts[-1]["mean"].tree_count
        < SETTINGS.rounds
    )
    resumed = fit_ensembles(
        spark.createDataFrame(TRAIN), FEATURE_NAMES, "y", MODEL_SETTINGS, checkpoint
    )
    assert all(
        np.array_equal(resumed[name].forest, models[name].forest)
        for name in MODEL_SETTINGS
    )


def test_incremental_histograms_match_full_recomputation(
    spark, models, drafts, monkeypatch
):
    def spy_advance(blocks, tasks, pending_trees, cached_sums, waves):
        is_incremental.extend(wave.smaller is not None for wave in waves)
        return split_search.advance(blocks, tasks, pending_trees, cached_sums, waves)

    is_incremental = []
    model_settings = {name: MODEL_SETTINGS[name] for name in ("low", "high")}
    monkeypatch.setattr(ensembles, "advance", spy_advance)
    monkeypatch.setattr(ensembles, "_MIN_CARRIED_ROWS", 0)
    monkeypatch.setattr(ensembles, "BLOCK_ROWS", 3_000)
    refitted = fit_ensembles(
        spark.createDataFrame(TRAIN),
        FEATURE_NAMES,
        "y",
        model_settings,
        started=drafts[1],
    )
    assert np.mean(is_incremental) > 0.5
    assert all(
        np.array_equal(refitted[name].forest, models[name].forest)
        for name in model_settings
    )


def test_ignores_checkpoints_from_other_data_and_weights_duplicates_by_count(
    spark, models, drafts
):
    df = spark.range(300_000).selectExpr(
        "double(NULL) AS level", "0 AS noise", "0 AS useless", "sign(id % 20) AS y"
    )
    fitted = fit_ensembles(df, FEATURE_NAMES, "y", MODEL_SETTINGS, started=drafts[-1])
    predicted = {
        name: model.predict(np.zeros((1, 3)))[0] for name, model in fitted.items()
    }
    assert predicted == {"mean": pytest.approx(0.95, abs=0.01), "low": 1, "high": 1}


def test_uneven_folds_are_balanced_across_tasks_before_and_after_short_models_finish():
    settings = [
        replace(SETTINGS, rounds=rounds)
        for rounds in (800, 300, 800, 300)
        for _ in range(3)
    ]
    sizes = [270_000, 540_000, 810_000] * 4
    assignments = ensembles._assign_blocks_to_tasks(
        settings, sizes, counts=[4] * 12, tasks=12
    )
    for rounds in (300, 800):
        blocks = [
            (task, sizes[key])
            for key, config in enumerate(settings)
            if config.rounds >= rounds
            for task in assignments[key]
        ]
        assert np.ptp(np.bincount(*zip(*blocks), minlength=12)) == 0


def test_spark_scoring_matches_local_predictions(spark, models):
    df = spark.createDataFrame(TEST)
    scored = df.select(
        (df["y"] - models["mean"].prediction()).alias("residual")
    ).toPandas()
    assert np.array_equal(scored["residual"], residuals(models["mean"]))
    rmse = ensembles.validation_rmse(
        df, "y", {"mean": models["mean"]}, {"mean": "noise < 0.5"}
    )
    assert rmse["mean"] == pytest.approx(
        np.sqrt(np.mean(residuals(models["mean"])[TEST["noise"] < 0.5] ** 2))
    )


def test_partial_arrays_are_summed_by_key(spark):
    partials = [
        (i % 2, serialize_array(np.array([[1.0, i // 10]]))) for i in range(400)
    ]
    sums = collect_sums(spark.createDataFrame(partials, KEYED_ARRAYS_SCHEMA))
    assert {key: total.tolist() for key, total in sums.items()} == {
        0: [[200, 3900]],
        1: [[200, 3900]],
    }


@pytest.mark.parametrize(
    "wrong",
    [{"learning_rate": 0}, {"quantile": 1}, {"leaves": 1}, {"row_fraction": 1.5}],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        TreeSettings(**wrong)


@pytest.fixture
def kept_rows(monkeypatch) -> None:
    """Lower the thresholds so that small inputs use the large-dataset caching path."""
    monkeypatch.setattr(ensembles, "_MIN_CARRIED_ROWS", 0)
    monkeypatch.setattr(ensembles, "_MIN_KEPT_ROWS", 0)
    monkeypatch.setattr(ensembles, "BLOCK_ROWS", 3_000)


def get_cached_rdd_ids(spark) -> set[int]:
    return set(spark.sparkContext._jsc.getPersistentRDDs())


def test_cached_blocks_apply_each_tree_once_and_produce_same_models(
    spark, models, drafts, kept_rows, monkeypatch
):
    def spy_advance(blocks, tasks, pending_trees, cached_sums, waves):
        reapplied_counts.extend(
            len(pending.earlier) for pending in pending_trees.values()
        )
        cached_counts.append(len(get_cached_rdd_ids(spark) - initial_rdd_ids))
        return split_search.advance(blocks, tasks, pending_trees, cached_sums, waves)

    reapplied_counts = []
    cached_counts = []
    initial_rdd_ids = get_cached_rdd_ids(spark)
    monkeypatch.setattr(ensembles, "advance", spy_advance)
    refitted = fit_ensembles(
        spark.createDataFrame(TRAIN),
        FEATURE_NAMES,
        "y",
        MODEL_SETTINGS,
        started=drafts[2],
    )
    assert all(
        np.array_equal(refitted[name].forest, models[name].forest)
        for name in MODEL_SETTINGS
    )
    assert (
        max(reapplied_counts),
        max(cached_counts),
        get_cached_rdd_ids(spark) - initial_rdd_ids,
    ) == (0, 2, set())


def test_failed_training_unpersists_cached_blocks(
    spark, models, drafts, kept_rows, monkeypatch
):
    def fail_once_cached(*args):
        return (
            fail()
            if get_cached_rdd_ids(spark) - initial_rdd_ids
            else split_search.advance(*args)
        )

    initial_rdd_ids = get_cached_rdd_ids(spark)
    monkeypatch.setattr(ensembles, "advance", fail_once_cached)
    with pytest.raises(RuntimeError, match="made up"):
        fit_ensembles(
            spark.createDataFrame(TRAIN),
            FEATURE_NAMES,
            "y",
            MODEL_SETTINGS,
            started=drafts[2],
        )
    assert not get_cached_rdd_ids(spark) - initial_rdd_ids


def test_separate_and_shared_passes_produce_same_models(
    spark, models, drafts, kept_rows, monkeypatch
):
    def spy_advance(blocks, tasks, pending_trees, cached_sums, waves):
        models_per_pass.add(len(pending_trees))
        return split_search.advance(blocks, tasks, pending_trees, cached_sums, waves)

    models_per_pass = set()
    checkpoints = []
    initial_rdd_ids = get_cached_rdd_ids(spark)
    monkeypatch.setattr(ensembles, "advance", spy_advance)
    monkeypatch.setattr(ensembles, "_MIN_APART_ROWS", 0)
    refitted = fit_ensembles(
        spark.createDataFrame(TRAIN),
        FEATURE_NAMES,
        "y",
        MODEL_SETTINGS,
        drafts[-2],
        checkpoints.append,
    )
    assert all(
        np.array_equal(refitted[name].forest, models[name].forest)
        for name in MODEL_SETTINGS
    )
    assert (models_per_pass, get_cached_rdd_ids(spark) - initial_rdd_ids) == (
        {1},
        set(),
    )
    assert list(refitted) == list(checkpoints[0]) == list(MODEL_SETTINGS)
    assert all(
        np.array_equal(checkpoints[0][name].forest, drafts[-1][name].forest)
        for name in MODEL_SETTINGS
    )


def test_separate_passes_use_all_rows_of_uneven_subsets(spark, kept_rows, monkeypatch):
    stumps = replace(MODEL_SETTINGS["low"], rounds=2, leaves=2)
    df = spark.createDataFrame(TRAIN)
    model_settings = {
        subset: replace(stumps, subset=subset)
        for subset in ("false", "useless < 0.1", "true")
    }
    joint_models = fit_ensembles(df, FEATURE_NAMES, "y", model_settings)
    monkeypatch.setattr(ensembles, "_MIN_APART_ROWS", 0)
    separate_models = fit_ensembles(df, FEATURE_NAMES, "y", model_settings)
    assert list(separate_models) == list(joint_models) == ["useless < 0.1", "true"]
    assert all(
        np.array_equal(separate_models[name].forest, joint_models[name].forest)
        for name in joint_models
    )


def test_model_failure_stops_concurrent_training(spark, kept_rows, monkeypatch):
    def fail_quantile_models(blocks, tasks, pending_trees, cached_sums, waves):
        pass_quantiles.append(waves[0].settings.quantile)
        return (
            fail()
            if waves[0].settings.quantile
            else split_search.advance(blocks, tasks, pending_trees, cached_sums, waves)
        )

    pass_quantiles = []
    initial_rdd_ids = get_cached_rdd_ids(spark)
    monkeypatch.setattr(ensembles, "advance", fail_quantile_models)
    monkeypatch.setattr(ensembles, "_MIN_APART_ROWS", 0)
    with pytest.raises(RuntimeError, match="made up"):
        fit_ensembles(spark.createDataFrame(TRAIN), FEATURE_NAMES, "y", MODEL_SETTINGS)
    assert (
        pass_quantiles.count(None) <= 2 * ensembles.CHECKPOINT_PASSES
        and not get_cached_rdd_ids(spark) - initial_rdd_ids
    )


def test_large_inputs_are_deduplicated_only_if_duplicates_are_common_without_changing_models(
    spark, monkeypatch
):
    def spy_materialized(df):
        materialized_dfs.append(df)
        return original_materialized(df)

    materialized_dfs = []
    original_materialized = ensembles.materialized
    model_settings = {
        name: replace(MODEL_SETTINGS[name], rounds=2, leaves=2, subset="noise < 0.9")
        for name in ("mean", "low")
    }
    df = spark.createDataFrame(pd.concat([TRAIN, TRAIN[:200]]))
    with_dedup = fit_ensembles(df, FEATURE_NAMES, "y", model_settings)
    monkeypatch.setattr(ensembles, "materialized", spy_materialized)
    monkeypatch.setattr(ensembles, "_MIN_UNMERGED_ROWS", 0)
    without_dedup = fit_ensembles(df, FEATURE_NAMES, "y", model_settings)
    assert not materialized_dfs
    for name in model_settings:
        assert np.array_equal(without_dedup[name].edges, with_dedup[name].edges)
        assert np.array_equal(without_dedup[name].forest, with_dedup[name].forest)
    ensembles._init_models(
        df.union(df), FEATURE_NAMES, "y", model_settings, ensembles.BINS
    )
    assert len(materialized_dfs) == 1


def test_new_trees_reuse_root_histograms_from_previous_pass_without_changing_models(
    spark, monkeypatch
):
    def spy_advance(blocks, tasks, pending_trees, cached_sums, waves):
        new_waves = (wave for wave in waves if not wave.trees["left"].any())
        root_reuse.extend((wave.model, wave.smaller is not None) for wave in new_waves)
        return split_search.advance(blocks, tasks, pending_trees, cached_sums, waves)

    root_reuse, df = [], spark.createDataFrame(TRAIN)
    median = TreeSettings(
        rounds=15, leaves=3, max_depth=2, column_fraction=0.7, quantile=0.5
    )
    model_settings = {
        "three at a time": median,
        "one at a time": replace(median, rounds=6, learning_rate=0.3, quantile=0.9),
    }
    baseline = fit_ensembles(df, FEATURE_NAMES, "y", model_settings)
    monkeypatch.setattr(ensembles, "advance", spy_advance)
    monkeypatch.setattr(ensembles, "_MIN_CARRIED_ROWS", 0)
    refitted = fit_ensembles(df, FEATURE_NAMES, "y", model_settings)
    assert root_reuse.count((0, True)) >= 3 and root_reuse.count((1, False)) > 1
    assert all(
        np.array_equal(refitted[name].forest, baseline[name].forest)
        for name in model_settings
    )
