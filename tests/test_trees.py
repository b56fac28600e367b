from __future__ import annotations

import numpy as np
import pytest

from shelfcast.models import trees
from shelfcast.models.losses import PinballLoss
from shelfcast.models.thresholds import encode, find_bin_edges


def test_find_leaves_matches_recursive_traversal():
    rng, [tree] = np.random.default_rng(0), trees.init_forest(1, 40)
    bin_indices = rng.integers(10, size=(5, 300), dtype=np.uint8)
    assert not trees.find_leaves(tree, bin_indices).any()
    for num_splits in (1, 1, 3, 2, 6, 4):
        leaves = rng.choice(trees.leaf_indices(tree), num_splits, replace=False)
        trees.split_leaves(
            tree,
            leaves,
            rng.integers(5, size=num_splits),
            rng.integers(9, size=num_splits),
            np.ones(num_splits),
        )

    def traverse(row: np.ndarray, node_index: int = 0) -> int:
        node = tree[node_index]
        return (
            traverse(row, node["left"] + (row[node["input"]] > node["bin"]))
            if node["gain"]
            else node_index
        )

    assert trees.find_leaves(tree, bin_indices).tolist() == [
        traverse(row) for row in bin_indices.T
    ]
    assert len(trees.leaf_indices(tree)) == 18


def test_rows_map_to_correct_positions_in_large_unsorted_leaf_array():
    rng, [tree] = np.random.default_rng(0), trees.init_forest(1, 512)
    for level in range(9):
        trees.split_leaves(tree, trees.leaf_indices(tree), level, 0, 1)
    bin_indices = rng.integers(2, size=(9, 1_001), dtype=np.uint8)
    leaves = rng.permutation(trees.leaf_indices(tree))
    assigned_leaves = leaves[trees.BinnedRows(bin_indices).places(tree, leaves)]
    assert (
        assigned_leaves.tolist()
        == (511 + 2 ** np.arange(8, -1, -1) @ bin_indices).tolist()
    )
    assert len(trees.BinnedRows(bin_indices[:, :0]).values(tree)) == 0


def test_bin_edges_isolate_rare_values_and_resolve_long_tails(spark):
    df = spark.range(50_000).selectExpr(
        "0 AS subset",
        "1L AS count",
        "if(id = 7, 0.5D, id % 2) AS rare",
        "exp(id / 5000) AS tailed",
        "3D AS constant",
    )
    feature_columns = ["rare", "tailed", "constant"]
    rare_hist, long_tail_hist, constant_hist = map(
        np.bincount,
        encode(
            df.toPandas()[feature_columns].values,
            find_bin_edges(df, feature_columns, 32)[0],
        ),
    )
    assert (rare_hist.tolist(), constant_hist.tolist()) == (
        [25_000, 1, 24_999],
        [50_000],
    )
    assert (
        len(long_tail_hist) == 32
        and long_tail_hist[-1] < 150
        and long_tail_hist.max() < 2_500
    )


@pytest.mark.parametrize("quantile", [0.1, 0.5, 0.9])
def test_best_shift_approximates_residual_quantile_and_is_zero_for_exact_fits_and_empty_leaves(
    quantile,
):
    residuals = np.random.default_rng(0).normal(0.5, 1, 600)
    loss = PinballLoss(quantile)
    leaves = np.repeat([0, 1], [len(residuals), 10])
    shifts = loss.best_shift(
        loss.statistics(
            leaves, 3, np.ones(len(leaves)), np.concatenate([residuals, np.zeros(10)])
        )
    )
    assert shifts.tolist() == [
        pytest.approx(np.quantile(residuals, quantile), rel=0.15),
        0,
        0,
    ]
