"""A random forest for large datasets, in which each Spark job grows all trees by one level.

The algorithm matches Spark ML: each tree trains on a Poisson bootstrap sample, and each node takes the best split among
a random third of the features. However, tasks aggregate rows in bulk, one tree at a time, so that the tree's histograms
stay in the CPU cache. Spark then groups the histograms by tree, and each group splits its tree's nodes.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.models.array_sums import (
    KEYED_ARRAYS_SCHEMA,
    keyed_array,
    partial_sums,
    deserialize_array,
)
from shelfcast.models.ensembles import BINS, TreeModel, build_deterministic_blocks
from shelfcast.models.settings import TreeSettings
from shelfcast.models.split_search import MIN_GAIN, iter_blocks, split_gains
from shelfcast.models.trees import BinnedRows, leaf_indices, split_leaves
from shelfcast.session import eager_shuffle_cleanup

# Each tree preallocates every possible node for its depth, so deeper trees would waste most of that space.
MAX_FOREST_DEPTH = 12

# Above this block count, histograms are aggregated in two stages.
_BLOCKS_PER_REDUCER = 256
# Rows per chunk, sized so that their histogram cell indices fit in the CPU cache.
_CACHED_ROWS = 16_384
# Lookup table from a random 16-bit value to a Poisson(1) sample count.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([2**16 / math.e / math.factorial(k) for k in range(12)]),
    np.arange(2**16) + 0.5,
)
_TIMES_DRAWN = _POISSON_LOOKUP.astype(np.uint8)
_FIRST_DRAWN = int(_POISSON_LOOKUP.searchsorted(1))


def fit_forest(
    rows: DataFrame,
    inputs: Sequence[str],
    target: str,
    tree_count: int,
    max_depth: int,
    seed: int,
) -> TreeModel | None:
    """Fit a forest averaging ``tree_count`` regression trees, each on a bootstrap sample. Return None if no rows."""
    if tree_count < 1 or not 1 <= max_depth <= MAX_FOREST_DEPTH:
        raise ValueError(
            f"a forest needs at least one tree, and a depth from 1 to {MAX_FOREST_DEPTH}"
        )
    settings = TreeSettings(
        tree_count,
        1 / tree_count,
        2**max_depth,
        max_depth,
        min_leaf_rows=1,
        seed=seed,
        wave_rate=1,
    )
    prepared = build_deterministic_blocks(rows, inputs, target, settings)
    if not prepared:
        return None
    model, blocks_df, block_count = prepared
    forest = model.forest
    for depth in range(max_depth):
        if forest["depth"].max() == depth:
            forest = _grow_level(
                _Level(forest, depth, len(inputs), settings), blocks_df, block_count
            )
    return model.finished(forest)


@dataclass(frozen=True, eq=False)
class _Level:
    """A forest and the ``depth`` of the nodes to split next."""

    forest: np.ndarray
    depth: int
    input_count: int
    settings: TreeSettings

    def nodes(self, tree_idx: int) -> np.ndarray:
        leaves = leaf_indices(self.forest[tree_idx])
        return leaves[self.forest[tree_idx]["depth"][leaves] == self.depth]

    def inputs(self, tree_idx: int) -> np.ndarray:
        """Sample the candidate split features for each of a tree's ``nodes``."""
        rng = np.random.default_rng([self.settings.seed % 2**64, tree_idx, self.depth])
        shuffled = rng.random((len(self.nodes(tree_idx)), self.input_count)).argsort(
            axis=1
        )
        return shuffled[:, : math.ceil(self.input_count / 3)]


def _grow_level(level: _Level, blocks_df: DataFrame, block_count: int) -> np.ndarray:
    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            yield from _block_sums(level, block)

    def grow_tree(
        group_key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = sum(
            deserialize_array(serialized.as_py())
            for batch in batches
            for serialized in batch["array"]
        )
        yield keyed_array(
            group_key[0].as_py(), _split_nodes(level, group_key[0].as_py(), sums)
        )

    spark = blocks_df.sparkSession
    forest = level.forest.copy()
    sums_df = blocks_df.mapInArrow(build_histograms, KEYED_ARRAYS_SCHEMA)
    sums_df = partial_sums(sums_df) if block_count > _BLOCKS_PER_REDUCER else sums_df
    tasks = min(spark.sparkContext.defaultParallelism, len(forest))
    partitioned_df = sums_df.withColumn(
        "tree", sums_df["key"].cast("int")
    ).repartitionById(tasks, "tree")
    with eager_shuffle_cleanup(spark):
        for tree_idx, tree in (
            partitioned_df.groupBy("tree")
            .applyInArrow(grow_tree, KEYED_ARRAYS_SCHEMA)
            .collect()
        ):
            forest[tree_idx] = deserialize_array(tree)
    return forest


def _block_sums(level: _Level, block: dict) -> Iterator[pa.RecordBatch]:
    """Yield each growing tree's histogram of sample count + 1j * residual sum by (node, candidate feature, bin)."""
    codes, weights, residuals = (
        deserialize_array(block[name]) for name in ("codes", "weights", "residuals")
    )
    rows = BinnedRows(codes)
    flat_codes = codes.T.ravel()
    row_stats = 1 + 1j * residuals
    block_seed = zlib.crc32(codes)
    unweighted_count = int(np.count_nonzero(weights == 1))
    for tree_idx, tree in enumerate(level.forest):
        nodes = level.nodes(tree_idx)
        features = level.inputs(tree_idx)
        if not len(nodes):
            continue
        ranks, leaves = rows.ranks(tree)
        node_ranks = leaves.argsort()[np.sort(leaves).searchsorted(nodes)]
        features_by_rank = np.zeros((features.shape[1], len(leaves)), np.intp)
        features_by_rank[:, node_ranks] = features.T
        sums = np.zeros((features.shape[1], len(leaves) * BINS), complex)
        for indices, counts in bootstrap(
            weights,
            unweighted_count,
            [level.settings.seed % 2**64, tree_idx, block_seed],
        ):
            sample_ranks = ranks.take(indices).astype(np.intp)
            cell_offsets = sample_ranks * BINS
            row_offsets = indices * len(codes)
            stats = row_stats.take(indices) * counts
            for histogram, leaf_features in zip(sums, features_by_rank):
                code_idx = leaf_features.take(sample_ranks, mode="clip")
                code_idx += row_offsets
                np.add.at(
                    histogram,
                    np.add(
                        cell_offsets, flat_codes.take(code_idx, mode="clip"), code_idx
                    ),
                    stats,
                )
        yield keyed_array(
            tree_idx,
            sums.reshape(len(sums), -1, BINS).swapaxes(0, 1).take(node_ranks, axis=0),
        )


def bootstrap(
    weights: np.ndarray, unweighted_count: int, seed: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of row indices and Poisson sample counts. The first ``unweighted_count`` rows must have weight 1."""
    rng = np.random.default_rng(seed)
    for start in range(0, unweighted_count, _CACHED_ROWS):
        bits = rng.bit_generator.random_raw(_CACHED_ROWS // 4).view(np.uint16)[
            : unweighted_count - start
        ]
        [indices] = (bits >= _FIRST_DRAWN).nonzero()
        yield indices + start, _TIMES_DRAWN.take(bits.take(indices))
    for start in range(unweighted_count, len(weights), _CACHED_ROWS):
        counts = rng.poisson(weights[start : start + _CACHED_ROWS])
        yield np.arange(start, start + len(counts)), counts


def _split_nodes(level: _Level, tree_idx: int, sums: np.ndarray) -> np.ndarray:
    """Return the tree with nodes split where gain exceeds ``MIN_GAIN``. Node values are mean residual / tree count."""
    tree = level.forest[tree_idx].copy()
    nodes = level.nodes(tree_idx)
    tree_weight = level.settings.learning_rate
    gains = split_gains(sums, level.settings.min_leaf_rows).reshape(len(nodes), -1)
    best_gains = gains.max(axis=1)
    totals = sums[:, 0].sum(axis=1)
    to_split = np.flatnonzero(best_gains > MIN_GAIN)
    candidate_idx, last_bin = np.divmod(gains[to_split].argmax(axis=1), BINS)
    split_leaves(
        tree,
        nodes[to_split],
        level.inputs(tree_idx)[to_split, candidate_idx],
        last_bin,
        best_gains[to_split],
    )
    children = tree["left"][nodes[to_split]]
    left_sums = sums[to_split, candidate_idx].cumsum(axis=1)[
        np.arange(len(to_split)), last_bin
    ]
    for node_ids, total in (
        (nodes, totals),
        (children, left_sums),
        (children + 1, totals[to_split] - left_sums),
    ):
        tree["value"][node_ids] = tree_weight * total.imag / np.maximum(total.real, 1)
    return tree
