"""Run one boosting pass over all rows as a single Spark job.

The map side routes every row through every unfinished tree and builds histograms of row counts and gradients by
(tree, leaf, feature, bin). Spark sums them across tasks. The reduce side then splits the highest-gain leaves, or sets
the leaf values of fully grown trees. Sums are exact, so the result is independent of partitioning and row order.

The quantile loss gradient changes only when a prediction crosses its target, so its histograms can be carried between
passes and updated incrementally from just those rows and the rows in the smaller child of each new split. Trees often
share their top splits, where nodes are largest, and a child shared by several trees is counted once. Large blocks also
cache their residuals between passes, and are periodically sorted by leaf so that a node's rows are stored together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.models.array_sums import (
    KEYED_ARRAYS_SCHEMA,
    keyed_array,
    downcast_if_lossless,
    serialize_array,
    partial_sums,
    deserialize_array,
)
from shelfcast.models.histograms import FlagCounts, GradientSums, quantize
from shelfcast.models.settings import TreeSettings
from shelfcast.models.trees import (
    BinnedRows,
    Path,
    path_bounds,
    leaf_indices,
    paths_to,
    split_leaves,
)
from shelfcast.session import checkpoint_dataframe, eager_shuffle_cleanup

# A block is a chunk of one model's rows as serialized arrays: bin indices, weights (duplicate counts), row hashes
# (``lots``) and residuals. Weights and residuals may be downcast by ``downcast_if_lossless``.
BLOCKS_SCHEMA = "model int, codes binary, weights binary, lots binary, residuals binary"
_ARRAY_COLUMNS = ("codes", "weights", "lots", "residuals")
_SUMS_OR_BLOCKS_SCHEMA = f"{KEYED_ARRAYS_SCHEMA}, {BLOCKS_SCHEMA}"
_STEPS_SCHEMA = "key bigint, trees binary, smaller binary, sums binary"

# Above this many map tasks, use two-stage aggregation.
_TASKS_PER_REDUCER = 256
# Rows whose gradient changed are buffered across blocks and flushed at this threshold.
_CHANGED_ROWS = 8_000
# Sorting by the leaves of this many trees divides a block into groups of a few rows.
_SORT_KEY_TREES = 5
MIN_GAIN = 1e-9


@dataclass(frozen=True, eq=False)
class Wave:
    """Trees of one model that are grown in parallel. They are fully grown when ``levels_left`` is 0 or None.

    If ``carries`` is set, the next pass reuses the histograms and takes ``smaller`` from the previous ``Step``.
    """

    model: int
    settings: TreeSettings
    first_tree: int
    trees: np.ndarray
    levels_left: int | None
    input_count: int
    bins: int
    carries: bool = False
    smaller: np.ndarray | None = None

    def grows_on(self, trees: np.ndarray) -> bool:
        """Return whether any of the updated ``trees`` gained a split in this pass and has room for more leaves."""
        return bool(
            (
                (trees["left"] != self.trees["left"]).any(axis=1)
                & (trees["left"][:, -1] == 0)
            ).any()
        )

    def draws(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.uint64]]:
        """Yield each tree with its sampled features and the hash multiplier used to sample its rows."""
        num_features = max(1, round(self.settings.column_fraction * self.input_count))
        rng = np.random.default_rng([self.settings.seed, self.first_tree])
        for tree in self.trees:
            yield tree, np.sort(
                rng.permutation(self.input_count)[:num_features]
            ), rng.integers(2**64, dtype="u8") | 1


class Step(NamedTuple):
    """A wave's trees after a pass. If serialized ``sums`` are carried, ``smaller`` flags each new split's smaller child."""

    trees: np.ndarray
    smaller: np.ndarray | None
    sums: bytes | None


class PendingTrees(NamedTuple):
    """Finished trees not yet applied to a model's stored residuals: those the previous pass used, and those it added."""

    earlier: np.ndarray
    newest: np.ndarray


class TrainingRows:
    """Manage the blocks (``BLOCKS_SCHEMA``) of one training run across passes.

    If ``kept`` is set, a pass caches them on the executors with its updated residuals, so each tree is applied only
    once. At most two versions are cached, and lost blocks are recomputed from the last checkpoint.
    """

    def __init__(self, blocks_df: DataFrame, cache_blocks: bool):
        self.blocks, self.kept = blocks_df, cache_blocks
        # Whether the next pass also sorts the rows within the blocks it caches.
        self.sorts = False
        self._versions: list[DataFrame] = []

    def sums(
        self, lacking: Mapping[int, PendingTrees], waves: Sequence[Wave]
    ) -> DataFrame:
        """Return each task's partial sums by wave, as ``KEYED_ARRAYS_SCHEMA`` rows."""
        if not (
            self.kept
            and (self.sorts or any(map(len, chain.from_iterable(lacking.values()))))
        ):
            return self.blocks.mapInArrow(
                partial(_task_sums, lacking=lacking, waves=waves), KEYED_ARRAYS_SCHEMA
            )
        self._release(but_last=1)
        process_partition = partial(
            _sums_and_blocks, lacking=lacking, waves=waves, sorts=self.sorts
        )
        combined_df = self.blocks.mapInArrow(
            process_partition, _SUMS_OR_BLOCKS_SCHEMA
        ).persist()
        self._versions.append(combined_df)
        self.blocks = combined_df.filter("model IS NOT NULL").drop("key", "array")
        return combined_df.filter("key IS NOT NULL").select("key", "array")

    def checkpoint(self, lacking: Mapping[int, np.ndarray]) -> None:
        """Apply the pending trees in ``lacking`` and checkpoint those models' blocks to shared storage."""
        blocks_df = self.blocks.filter(col("model").isin(*lacking))
        self.blocks = checkpoint_dataframe(
            apply_pending_trees(blocks_df, lacking)
            if any(map(len, lacking.values()))
            else blocks_df
        )
        self.close()

    def close(self) -> None:
        """Unpersist all cached versions."""
        self._release(but_last=0)

    def _release(self, but_last: int) -> None:
        while len(self._versions) > but_last:
            self._versions.pop(0).unpersist()


def advance(
    rows: TrainingRows,
    tasks: int,
    lacking: Mapping[int, PendingTrees],
    prev_sums: Sequence[bytes | None],
    waves: Sequence[Wave],
) -> list[Step]:
    """Advance each wave by one step. ``prev_sums`` holds each wave's previous sums, whose size is bounded by the settings."""
    spark = rows.blocks.sparkSession
    broadcast_sums = spark.sparkContext.broadcast(prev_sums)

    def reduce_wave(
        group_key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        key = group_key[0].as_py()
        wave = waves[key]
        sums = sum(
            (
                deserialize_array(serialized)
                for batch in batches
                for serialized in batch["array"].to_pylist()
            ),
            0.0,
        )
        if wave.smaller is not None:
            sums = _apply_corrections(
                wave,
                deserialize_array(broadcast_sums.value[key])
                .astype(float)
                .view(complex),
                sums,
            )
        trees, smaller_masks = (
            _split_best_leaves(wave, sums)
            if wave.levels_left
            else (_set_leaf_values(wave, sums), None)
        )
        step = {"trees": serialize_array(trees), "smaller": None, "sums": None}
        if wave.carries and wave.grows_on(trees):
            counts = np.ascontiguousarray(sums).view(float)
            step.update(
                smaller=serialize_array(smaller_masks),
                sums=serialize_array(
                    counts.astype(np.min_scalar_type(int(counts.max())))
                ),
            )
        yield pa.record_batch(
            {
                "key": [key],
                **{
                    name: pa.array([value], pa.binary()) for name, value in step.items()
                },
            }
        )

    sums_df = rows.sums(lacking, waves)
    sums_df = partial_sums(sums_df) if tasks > _TASKS_PER_REDUCER else sums_df
    # Partition round-robin to balance the large sums of older waves and the small sums of newer ones across tasks.
    partitioned_df = sums_df.withColumn(
        "wave", sums_df["key"].cast("int")
    ).repartitionById(min(tasks, len(waves)), "wave")
    try:
        with eager_shuffle_cleanup(spark):
            steps = sorted(
                partitioned_df.groupBy("wave")
                .applyInArrow(reduce_wave, _STEPS_SCHEMA)
                .collect()
            )
    finally:
        broadcast_sums.destroy()
    return [
        Step(
            deserialize_array(step.trees),
            step.smaller and deserialize_array(step.smaller),
            step.sums,
        )
        for step in steps
    ]


def reuse_root_sums(wave: Wave, prev_pass: Iterable[tuple[Wave, Step]]) -> Step | None:
    """Build a new wave's initial step from the previous pass's root histograms, which cover the same rows.

    Return None if the trees subsample rows or use a feature that those histograms do not include.
    """
    if not wave.carries or wave.settings.row_fraction < 1 or wave.trees["left"].any():
        return None
    sums_by_feature = {}
    for prev_wave, step in prev_pass:
        if (
            prev_wave.model == wave.model
            and step.sums
            and not prev_wave.trees["left"].any()
        ):
            for (_, features, _), sums in zip(
                prev_wave.draws(), deserialize_array(step.sums)
            ):
                sums_by_feature.update(zip(features, sums))
    features_by_tree = [features for _, features, _ in wave.draws()]
    if not all(
        feature in sums_by_feature for feature in chain.from_iterable(features_by_tree)
    ):
        return None
    sums = np.array(
        [
            [sums_by_feature[feature] for feature in features]
            for features in features_by_tree
        ]
    )
    return Step(wave.trees, np.zeros(wave.trees.shape, bool), serialize_array(sums))


def apply_pending_trees(
    blocks_df: DataFrame, lacking: Mapping[int, np.ndarray]
) -> DataFrame:
    """Subtract the predictions of the pending trees in ``lacking`` from each block's residuals."""

    def compute_residuals(block: dict) -> bytes:
        return serialize_array(
            deserialize_array(block["residuals"])
            - BinnedRows(deserialize_array(block["codes"])).total(
                lacking[block["model"]]
            )
        )

    def update_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        residuals = pa.array(
            [compute_residuals(block) for block in iter_blocks([batch])], pa.binary()
        )
        return batch.drop_columns("residuals").append_column("residuals", residuals)

    return blocks_df.mapInArrow(partial(map, update_batch), BLOCKS_SCHEMA)


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield from batch.slice(row_index, 1).to_pylist()


def _sums_and_blocks(
    batches: Iterable[pa.RecordBatch],
    lacking: Mapping[int, PendingTrees],
    waves: Sequence[Wave],
    sorts: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield sums and blocks as ``_SUMS_OR_BLOCKS_SCHEMA`` rows, with nulls in the other record type's columns."""
    types = {
        "key": pa.int64(),
        "array": pa.binary(),
        "model": pa.int32(),
        **dict.fromkeys(_ARRAY_COLUMNS, pa.binary()),
    }
    nulls = {name: pa.nulls(1, dtype) for name, dtype in types.items()}
    for row in _task_sums(batches, lacking, waves, keeps=True, sorts=sorts):
        yield pa.record_batch(nulls | dict(zip(row.column_names, row.columns)))


def _task_sums(
    batches: Iterable[pa.RecordBatch],
    lacking: Mapping[int, PendingTrees],
    waves: Sequence[Wave],
    keeps: bool = False,
    sorts: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Aggregate a task's blocks by wave. Blocks arrive grouped by model, so only one model's sums are in memory at a time.

    If ``keeps`` is set, the updated blocks are yielded along with the sums.
    """
    for model, blocks in groupby(iter_blocks(batches), lambda block: block["model"]):
        model_waves = {
            key: wave for key, wave in enumerate(waves) if wave.model == model
        }
        if not model_waves:
            continue
        accumulators = [
            _WaveAccumulator(key, wave)
            for key, wave in model_waves.items()
            if wave.smaller is None
        ]
        if incremental_waves := {
            key: wave for key, wave in model_waves.items() if wave.smaller is not None
        }:
            accumulators.append(_Corrections(incremental_waves))
        for stored in blocks:
            block = _Block(stored, lacking[model], model_waves[min(model_waves)])
            for accumulator in accumulators:
                accumulator.add(block)
            if keeps:
                yield block.packed(
                    _sort_key_trees(model_waves.values()) if sorts else []
                )
        for accumulator in accumulators:
            yield from accumulator.totals()


def _sort_key_trees(waves: Iterable[Wave]) -> list[np.ndarray]:
    """Return the trees whose leaves form the row sort key: one from each of the oldest waves, coarsest last."""
    return [wave.trees[0] for wave in islice(waves, _SORT_KEY_TREES)]


class _Block:
    """A deserialized block with current ``residuals`` and previous ones (``before``); ``wave`` is any wave of its model."""

    def __init__(self, stored: dict, lacking: PendingTrees, wave: Wave):
        codes, self.weights, self.lots, residuals = (
            deserialize_array(stored[name]) for name in _ARRAY_COLUMNS
        )
        self.stored = stored
        self.rows = BinnedRows(codes)
        self.settings = wave.settings
        self.bins = wave.bins
        self.before = (
            residuals - self.rows.total(lacking.earlier)
            if len(lacking.earlier)
            else residuals.astype(float)
        )
        self.residuals = self.before - self.rows.total(lacking.newest)

    @cached_property
    def gradient(self) -> GradientSums:
        return GradientSums(
            self.rows,
            self.weights,
            self.settings.loss.gradient(self.residuals),
            self.bins,
        )

    def packed(self, sort_trees: Sequence[np.ndarray]) -> pa.RecordBatch:
        """Serialize to a ``BLOCKS_SCHEMA`` row with the current residuals.

        Rows are sorted by their leaves in ``sort_trees``, if any; rows with weight > 1 stay last.
        """
        updated = {"residuals": downcast_if_lossless(self.residuals, np.float32)}
        if sort_trees:
            order = np.lexsort(
                [*(self.rows.ranks(tree)[0] for tree in sort_trees), self.weights > 1]
            )
            arrays = zip(
                _ARRAY_COLUMNS,
                (self.rows.codes, self.weights, self.lots, updated["residuals"]),
            )
            updated = {
                name: array.take(order, axis=-1) for name, array in arrays if len(array)
            }
        serialized = {
            name: [
                serialize_array(updated[name]) if name in updated else self.stored[name]
            ]
            for name in _ARRAY_COLUMNS
        }
        return pa.record_batch(
            {"model": pa.array([self.stored["model"]], pa.int32()), **serialized}
        )


def _is_sampled(lots: np.ndarray, multiplier: np.uint64, fraction: float) -> np.ndarray:
    return lots * multiplier < np.uint64(int(fraction * 2**64))


def _sampled_amounts(
    amounts: np.ndarray, lots: np.ndarray, multiplier: np.uint64, fraction: float
) -> np.ndarray:
    """Return ``amounts`` with zeros for rows outside the tree's sample."""
    return (
        amounts * _is_sampled(lots, multiplier, fraction) if fraction < 1 else amounts
    )


class _WaveAccumulator:
    """Accumulate a wave's sums from scratch within one task.

    Each tree has one row per leaf: its loss statistics, or row count + 1j * gradient sum per feature and bin.
    """

    def __init__(self, key: int, wave: Wave):
        self.key = key
        self.wave = wave
        self.draws = list(wave.draws())
        # Without row or feature sampling the trees grow identically, so compute only the first tree's sums.
        no_sampling = wave.settings.row_fraction == wave.settings.column_fraction == 1
        if no_sampling and (wave.trees == wave.trees[0]).all():
            self.draws = self.draws[:1]
        self.sums = [0] * len(self.draws)

    def add(self, block: _Block) -> None:
        for tree_index, sums in enumerate(
            self._counts(block) if self.wave.levels_left else self._statistics(block)
        ):
            self.sums[tree_index] += sums

    def totals(self) -> Iterator[pa.RecordBatch]:
        yield keyed_array(
            self.key,
            np.concatenate(self.sums * (len(self.wave.trees) // len(self.sums))),
        )

    def _statistics(self, block: _Block) -> Iterator[np.ndarray]:
        compute_leaf_stats = block.settings.loss.statistics_of(
            block.weights, block.residuals
        )
        for ranks, leaves in (block.rows.ranks(tree) for tree, _, _ in self.draws):
            yield compute_leaf_stats(ranks, len(leaves))[leaves.argsort()]

    def _counts(self, block: _Block) -> Iterator[np.ndarray]:
        rows = block.rows
        gradient = block.gradient
        fraction = block.settings.row_fraction
        if fraction == 1 and not self.wave.trees["left"].any():
            root_sums = gradient.by_slot(
                range(len(rows.codes)),
                np.zeros(rows.count, np.uint8),
                1,
                gradient.amounts,
            )
            yield from (root_sums[:, features] for _, features, _ in self.draws)
            return
        for tree, features, multiplier in self.draws:
            ranks, leaves = rows.ranks(tree)
            sampled_amounts = _sampled_amounts(
                gradient.amounts, block.lots, multiplier, fraction
            )
            yield gradient.by_slot(features, ranks, len(leaves), sampled_amounts)[
                leaves.argsort()
            ]


class _SmallerChild(NamedTuple):
    """The smaller child of a new split, with its row counts by (previous gradient, feature, bin)."""

    path: Path
    multiplier: np.uint64
    counts: np.ndarray


class _IncrementalTree(NamedTuple):
    """A tree, its sampling parameters, gradient ``changes`` by (leaf, feature, bin) and new smaller children (``sides``)."""

    nodes: np.ndarray
    inputs: np.ndarray
    multiplier: np.uint64
    changes: np.ndarray
    sides: list[_SmallerChild]


class _Corrections:
    """Accumulate one task's incremental updates to the carried histograms of all waves of a model.

    The layout for each tree, per feature and bin, is: each leaf's gradient delta, then each smaller child's row count,
    then each smaller child's gradient sum from the previous pass.
    """

    def __init__(self, waves: Mapping[int, Wave]):
        self.fraction = waves[min(waves)].settings.row_fraction
        self.sides: dict[tuple, _SmallerChild] = {}
        self.trees = {key: list(self._trees(wave)) for key, wave in waves.items()}
        self.changed: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, block: _Block) -> None:
        prev_gradient, gradient = map(
            block.settings.loss.gradient, (block.before, block.residuals)
        )
        counts = FlagCounts(block.rows, block.weights, prev_gradient, block.bins)
        children = sorted(self.sides.values(), key=lambda child: child.path)
        paths = [child.path for child in children]
        if self.fraction < 1:
            for child, row_indices in zip(children, block.rows.members(paths)):
                sampled_indices = row_indices[
                    _is_sampled(
                        block.lots[row_indices], child.multiplier, self.fraction
                    )
                ]
                np.add(child.counts, counts.of(sampled_indices), child.counts)
        else:
            for child_index, child_counts in counts.of_each(block.rows.marks(paths)):
                np.add(
                    children[child_index].counts,
                    child_counts,
                    children[child_index].counts,
                )
        changed_indices = np.flatnonzero(prev_gradient != gradient)
        deltas = block.weights[changed_indices].astype(np.int64) * np.where(
            gradient[changed_indices], 1, -1
        )
        row_hashes = (
            block.lots[changed_indices] if self.fraction < 1 else block.lots[:0]
        )
        self.changed.append(
            (block.rows.codes.take(changed_indices, axis=1), row_hashes, deltas)
        )
        if sum(len(deltas) for *_, deltas in self.changed) >= _CHANGED_ROWS:
            self._count_changed()

    def totals(self) -> Iterator[pa.RecordBatch]:
        if self.changed:
            self._count_changed()
        for key, trees in self.trees.items():
            parts = []
            for tree in trees:
                parts.append(tree.changes)
                if tree.sides:
                    counts = np.array(
                        [child.counts for child in tree.sides], np.int64
                    ).take(tree.inputs, axis=2)
                    parts += [counts.sum(axis=1), counts[:, 1]]
            max_abs = max(max(part.max(), -part.min()) for part in parts)
            yield keyed_array(
                key, np.concatenate(parts, dtype=np.min_scalar_type(-max_abs - 1))
            )

    def _trees(self, wave: Wave) -> Iterator[_IncrementalTree]:
        for (tree, features, multiplier), smaller_mask in zip(
            wave.draws(), wave.smaller
        ):
            children = []
            for path in paths_to(tree, np.flatnonzero(smaller_mask)):
                dedup_key = path_bounds(path), multiplier if self.fraction < 1 else None
                if dedup_key not in self.sides:
                    self.sides[dedup_key] = _SmallerChild(
                        path, multiplier, np.zeros((2, wave.input_count, wave.bins))
                    )
                children.append(self.sides[dedup_key])
            changes = np.zeros(
                (len(leaf_indices(tree)), len(features), wave.bins), np.int64
            )
            yield _IncrementalTree(tree, features, multiplier, changes, children)

    def _count_changed(self) -> None:
        codes, row_hashes, deltas = (
            np.concatenate(parts, axis=-1) for parts in zip(*self.changed)
        )
        rows, self.changed = BinnedRows(codes), []
        for tree in chain.from_iterable(self.trees.values()):
            _, num_features, num_bins = tree.changes.shape
            leaf_offsets = rows.places(tree.nodes, leaf_indices(tree.nodes)) * (
                num_features * num_bins
            )
            sampled_deltas = _sampled_amounts(
                deltas, row_hashes, tree.multiplier, self.fraction
            )
            changes = tree.changes.reshape(-1)
            for position, feature in enumerate(tree.inputs.tolist()):
                np.add.at(
                    changes[position * num_bins :],
                    leaf_offsets + codes[feature],
                    sampled_deltas,
                )


def _apply_corrections(
    wave: Wave, prev_sums: np.ndarray, corrections: np.ndarray
) -> np.ndarray:
    """Update the histograms to match a full recomputation. Each larger child is its parent minus its smaller sibling."""
    corrected = []
    for tree, smaller_mask in zip(wave.trees, wave.smaller):
        leaves = leaf_indices(tree)
        smaller_children = np.flatnonzero(smaller_mask)
        # Left children have odd indices.
        siblings = smaller_children + np.where(smaller_children % 2, 1, -1)
        parents = (
            tree["left"] == np.minimum(smaller_children, siblings)[:, None]
        ).argmax(axis=1)
        prev_leaves = np.union1d(
            np.setdiff1d(leaves, [smaller_children, siblings]), parents
        )
        sums = np.empty((len(tree), *prev_sums.shape[1:]), complex)
        sums[prev_leaves], prev_sums = np.split(prev_sums, [len(prev_leaves)])
        changes, row_counts, gradient_sums, corrections = np.split(
            corrections, len(leaves) + len(smaller_children) * np.arange(3)
        )
        sums[smaller_children] = row_counts + 1j * gradient_sums
        sums[siblings] = sums[parents] - sums[smaller_children]
        corrected.append(sums[leaves] + 1j * changes)
    return np.concatenate(corrected)


def _split_best_leaves(wave: Wave, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split each tree's highest-gain leaves, spreading its remaining leaf budget evenly over the remaining levels.

    Return the updated trees and masks flagging the child with fewer rows in each new split.
    """
    settings = wave.settings
    trees = wave.trees.copy()
    offset = 0
    smaller_masks = np.zeros(trees.shape, bool)
    for tree, smaller_mask, (_, features, _) in zip(trees, smaller_masks, wave.draws()):
        leaves = leaf_indices(tree)
        tree_sums = sums[offset : offset + len(leaves)]
        offset = offset + len(leaves)
        gains = split_gains(tree_sums, settings.min_leaf_rows).reshape(len(leaves), -1)
        best_gains = gains.max(axis=1) * (tree["depth"][leaves] != settings.max_depth)
        selected = np.argsort(-best_gains, kind="stable")[
            : -(-(settings.leaves - len(leaves)) // wave.levels_left)
        ]
        selected = selected[best_gains[selected] > MIN_GAIN]
        feature_positions, split_bins = np.divmod(
            gains[selected].argmax(axis=1), wave.bins
        )
        split_leaves(
            tree,
            leaves[selected],
            features[feature_positions],
            split_bins,
            best_gains[selected],
        )
        cum_counts = tree_sums[selected, feature_positions].real.cumsum(axis=1)
        smaller_mask[
            tree["left"][leaves[selected]]
            + (2 * cum_counts[np.arange(len(selected)), split_bins] > cum_counts[:, -1])
        ] = True
    return trees, smaller_masks


def split_gains(sums: np.ndarray, min_rows: int) -> np.ndarray:
    """Return the reduction in the gradient's squared error from splitting after each bin."""
    left = sums.cumsum(axis=-1)
    total_rows = left[..., -1:].real
    total_gradient = left[..., -1:].imag
    gains = np.square(left.imag * total_rows - total_gradient * left.real) / np.maximum(
        left.real * (total_rows - left.real) * total_rows, 1
    )
    return gains * ((left.real >= min_rows) & (left.real <= total_rows - min_rows))


def _set_leaf_values(wave: Wave, statistics: np.ndarray) -> np.ndarray:
    trees = wave.trees.copy()
    is_leaf = trees["left"] == np.arange(trees.shape[1])
    trees["value"][is_leaf] = quantize(
        wave.settings.learning_rate * wave.settings.loss.best_shift(statistics)
    )
    return trees
