from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.models import split_search, trees
from shelfcast.models.array_sums import (
    coalesce_batches,
    downcast_if_lossless,
    serialize_array,
    deserialize_array,
)
from shelfcast.models.histograms import FlagCounts, GradientSums, quantize
from shelfcast.models.settings import TreeSettings

ROWS, BINS = 30_001, 32
BIN_CODES = (
    np.random.default_rng(0)
    .integers([[1], [2], [7], [32], [19], [32]], size=(6, ROWS))
    .astype(np.uint8)
)


def reference_histogram_sums(
    slots: np.ndarray, slot_count: int, values: np.ndarray
) -> np.ndarray:
    sums = np.zeros((slot_count, len(BIN_CODES), BINS), values.dtype)
    for feature_idx, codes in enumerate(BIN_CODES):
        np.add.at(sums, (slots.astype(int), feature_idx, codes), values)
    return sums


def random_forest(tree_count: int, leaf_count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    forest = trees.init_forest(tree_count, leaf_count)
    for tree in forest:
        for _ in range(leaf_count - 1):
            leaf = rng.choice(trees.leaf_indices(tree), 1)
            trees.split_leaves(
                tree, leaf, rng.integers(len(BIN_CODES)), rng.integers(BINS), 1
            )
    forest["value"] = quantize(rng.normal(size=forest.shape))
    return forest


@pytest.mark.parametrize(("scale", "amount_type"), [(1, np.int64), (10_000, complex)])
def test_gradient_sums_are_exact_when_packed_as_int64_or_complex(scale, amount_type):
    rng = np.random.default_rng(2)
    weights = rng.integers(1, 4, ROWS).astype(float)
    gradient = quantize(rng.normal(0, scale, ROWS))
    sums = GradientSums(trees.BinnedRows(BIN_CODES), weights, gradient, BINS)
    slots = rng.integers(5, size=ROWS)
    assert sums.amounts.dtype == amount_type
    expected = reference_histogram_sums(slots, 5, weights * (1 + 1j * gradient))
    assert np.array_equal(
        sums.by_slot(range(len(BIN_CODES)), slots, 5, sums.amounts), expected
    )


@pytest.mark.parametrize("single_rows", [0, 25_000, ROWS])
@pytest.mark.parametrize("share", [0, 0.01, 0.9])
def test_flag_counts_apply_row_weights_for_any_subset(single_rows, share):
    rng = np.random.default_rng(3)
    weights = np.where(np.arange(ROWS) < single_rows, 1.0, rng.integers(1, 4, ROWS))
    flags = rng.random(ROWS) < 0.3
    mask = rng.random(ROWS) < share
    counts = FlagCounts(trees.BinnedRows(BIN_CODES), weights, flags, BINS).of(
        np.flatnonzero(mask)
    )
    assert np.array_equal(counts, reference_histogram_sums(flags, 2, weights * mask))


def test_decision_path_selects_rows_in_leaf():
    [tree] = random_forest(1, 60)
    leaves = trees.leaf_indices(tree)
    leaf_by_row = trees.find_leaves(tree, BIN_CODES)
    for leaf, row_idx in zip(
        leaves,
        trees.BinnedRows(BIN_CODES).members(trees.paths_to(tree, leaves)),
        strict=True,
    ):
        assert np.array_equal(row_idx, np.flatnonzero(leaf_by_row == leaf))


@pytest.mark.parametrize("leaves", [2, 128, 300])
def test_forest_prediction_is_sum_of_tree_predictions(leaves):
    forest = random_forest(3, leaves)
    rows = trees.BinnedRows(BIN_CODES)
    assert np.array_equal(rows.total(forest), sum(map(rows.values, forest)))


def test_node_shared_by_multiple_trees_is_counted_once(monkeypatch):
    def spy_of(self, row_idx):
        row_counts.append(len(row_idx))
        return original_of(self, row_idx)

    row_counts = []
    original_of = FlagCounts.of
    forest = trees.init_forest(10, 4)
    monkeypatch.setattr(FlagCounts, "of", spy_of)
    for tree in forest:
        trees.split_leaves(tree, trees.leaf_indices(tree), 3, 9, 1)
    is_smaller_child = np.broadcast_to(np.arange(7) == 1, forest.shape)
    wave = split_search.Wave(
        0,
        TreeSettings(quantile=0.5),
        0,
        forest,
        2,
        len(BIN_CODES),
        BINS,
        True,
        is_smaller_child,
    )
    arrays = {
        "codes": BIN_CODES,
        "weights": np.ones(ROWS),
        "lots": np.zeros(0, np.uint64),
        "residuals": np.ones(ROWS),
    }
    block = pa.record_batch(
        {
            "model": [0],
            **{name: [serialize_array(array)] for name, array in arrays.items()},
        }
    )
    [sums] = split_search._task_sums(
        [block], {0: split_search.PendingTrees(forest[:0], forest[:0])}, [wave]
    )
    [left_hist] = reference_histogram_sums(np.zeros(ROWS), 1, 1 * (BIN_CODES[3] <= 9))
    assert row_counts == [left_hist[0].sum()]
    assert np.array_equal(
        deserialize_array(sums["array"][0].as_py()),
        [0 * left_hist, 0 * left_hist, left_hist, left_hist] * len(forest),
    )


def test_overlapping_row_sets_are_counted_exactly_from_set_differences(monkeypatch):
    def spy_of(self, row_idx):
        row_counts.append(len(row_idx))
        return original_of(self, row_idx)

    row_counts = []
    original_of = FlagCounts.of
    rows = trees.BinnedRows(BIN_CODES)
    monkeypatch.setattr(FlagCounts, "of", spy_of)
    weights = 1.0 + (np.arange(ROWS) > 25_000)
    flags = np.random.default_rng(5).random(ROWS) < 0.3
    paths = [((3, 20 + step, False), (5, step, True)) for step in range(6)]
    paths += [paths[0], ((3, 19, False),), ((3, 0, False),), ((3, 31, True),)]
    actual = dict(FlagCounts(rows, weights, flags, BINS).of_each(rows.marks(paths)))
    masks = [
        np.all(
            [
                (BIN_CODES[feature_idx] > split_bin) == right
                for feature_idx, split_bin, right in path
            ],
            axis=0,
        )
        for path in paths
    ]
    assert all(
        np.array_equal(actual[i], reference_histogram_sums(flags, 2, weights * mask))
        for i, mask in enumerate(masks)
    )
    assert sum(row_counts) < np.sum(masks) / 3


def test_histograms_are_shared_only_between_identical_trees_in_wave(monkeypatch):
    def spy_by_slot(*args):
        calls.append(args)
        return original_by_slot(*args)

    def compute_sums(forest):
        wave = split_search.Wave(0, TreeSettings(), 0, forest, 2, len(BIN_CODES), BINS)
        [sums] = split_search._task_sums(
            [block], {0: split_search.PendingTrees(forest[:0], forest[:0])}, [wave]
        )
        return deserialize_array(sums["array"][0].as_py())

    calls = []
    original_by_slot = GradientSums.by_slot
    forest = random_forest(2, 5)
    arrays = {
        "codes": BIN_CODES,
        "weights": np.ones(ROWS),
        "lots": np.zeros(0, np.uint64),
        "residuals": np.ones(ROWS),
    }
    block = pa.record_batch(
        {
            "model": [0],
            **{name: [serialize_array(array)] for name, array in arrays.items()},
        }
    )
    first = compute_sums(forest[:1])
    second = compute_sums(forest[1:])
    monkeypatch.setattr(GradientSums, "by_slot", spy_by_slot)
    assert (
        np.array_equal(compute_sums(forest[[0, 0, 0]]), np.concatenate([first] * 3))
        and len(calls) == 1
    )
    assert np.array_equal(compute_sums(forest), np.concatenate([first, second]))


def test_coalesces_small_batches_without_losing_rows():
    tables = list(coalesce_batches(pa.table({"row": range(25)}).to_batches(3), rows=10))
    assert list(map(len, tables)) == [12, 12, 1]
    assert pa.concat_tables(tables)["row"].to_pylist() == list(range(25))


@pytest.mark.parametrize("bins", [2, 5, 255])
def test_flag_counts_support_any_bin_count(bins):
    rng = np.random.default_rng(4)
    codes = rng.integers([[1], [2], [bins], [bins], [bins]], size=(5, ROWS)).astype(
        np.uint8
    )
    flags = rng.random(ROWS) < 0.5
    counts = FlagCounts(trees.BinnedRows(codes), np.ones(ROWS), flags, bins)
    for size in (1, 300, ROWS):
        codes_by_flag = (
            codes[:, :size][:, flags[:size] == flag] for flag in (False, True)
        )
        expected = [
            [np.bincount(feature_codes, minlength=bins) for feature_codes in group]
            for group in codes_by_flag
        ]
        assert np.array_equal(counts.of(np.arange(size)), expected)


def test_sorting_block_keeps_columns_aligned_and_groups_rows_by_leaf():
    forest = random_forest(1, 60)
    row_ids = np.arange(ROWS, dtype=np.uint64)
    wave = split_search.Wave(
        0, TreeSettings(quantile=0.5), 0, forest, None, len(BIN_CODES), BINS
    )
    arrays = {
        "codes": BIN_CODES,
        "weights": 1.0 + (row_ids % 9 == 0),
        "lots": row_ids,
        "residuals": row_ids / 4,
    }
    block = pa.record_batch(
        {
            "model": [0],
            **{name: [serialize_array(array)] for name, array in arrays.items()},
        }
    )
    sorted_block, _ = split_search._sums_and_blocks(
        [block], {0: split_search.PendingTrees(forest[:0], forest)}, [wave], sorts=True
    )
    actual = {name: deserialize_array(sorted_block[name][0].as_py()) for name in arrays}
    arrays["residuals"] -= trees.BinnedRows(BIN_CODES).total(forest)
    assert all(
        np.array_equal(actual[name][..., actual["lots"].argsort()], arrays[name])
        for name in arrays
    )
    ranks, _ = trees.BinnedRows(actual["codes"]).ranks(forest[0])
    assert (np.diff(60 * actual["weights"] + ranks) >= 0).all()


@pytest.mark.parametrize(
    ("scale", "stored_type"), [(1, np.float32), (1_000, np.float64)]
)
@pytest.mark.parametrize("quantile", [None, 0.5])
def test_blocks_are_downcast_only_when_lossless(scale, stored_type, quantile):
    def run_pass(weights, residuals):
        arrays = {
            "codes": BIN_CODES,
            "weights": weights,
            "lots": np.zeros(0, np.uint64),
            "residuals": residuals,
        }
        block = pa.record_batch(
            {
                "model": [0],
                **{name: [serialize_array(array)] for name, array in arrays.items()},
            }
        )
        cached_block, *sums = split_search._task_sums(
            [block], {0: split_search.PendingTrees(forest[:0], forest[:0])}, waves, True
        )
        return deserialize_array(cached_block["residuals"][0].as_py()), sums

    forest = random_forest(1, 8)
    residuals = quantize(np.random.default_rng(6).normal(0, scale, ROWS))
    settings = TreeSettings(quantile=quantile)
    weights = np.sort(1.0 + np.arange(ROWS) % 255)
    waves = [
        split_search.Wave(0, settings, 0, forest, levels, len(BIN_CODES), BINS)
        for levels in (None, 1)
    ]
    cached_residuals, sums = run_pass(weights, residuals)
    assert cached_residuals.dtype == stored_type and np.array_equal(
        cached_residuals, residuals
    )
    assert (
        run_pass(downcast_if_lossless(weights, np.uint8), cached_residuals)[1] == sums
    )
    assert [
        downcast_if_lossless(weights + offset, np.uint8).dtype for offset in (0, 1)
    ] == [np.uint8, float]
