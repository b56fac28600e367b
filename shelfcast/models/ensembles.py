"""Gradient-boosted trees for means and quantiles, with every bin edge, split and leaf value computed from all rows.

Spark ML's boosting has no quantile loss and no leaf limit, and takes one pass per tree level: 9,000 passes for three
models of 300 trees. Here tree growth is pipelined instead. Each pass (``split_search``) starts a *wave* of new trees,
grows the trees of all earlier waves by one level, and finalizes the oldest wave, adding its leaf values to the model.
Every step uses the current model's residuals, and all models share each pass, so those 900 trees take 45 passes.
On large datasets, quantile models run separate, concurrent passes, so one aggregates while another waits for splits.

Only trees and their aggregates leave the executors, and their size is determined by the settings. Training rows are
checkpointed to shared storage, so losing an executor costs only part of a few passes. The same rows produce the same
model on any cluster.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import CancelledError
from contextlib import closing
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from threading import Event, Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    expr,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.models.array_sums import (
    KEYED_ARRAYS_SCHEMA,
    collect_sums,
    coalesce_batches,
    matrix,
    downcast_if_lossless,
    serialize_array,
    to_keyed_batches,
)
from shelfcast.models.histograms import quantize
from shelfcast.models.settings import TreeSettings
from shelfcast.models.split_search import (
    BLOCKS_SCHEMA,
    PendingTrees,
    Step,
    TrainingRows,
    Wave,
    advance,
    reuse_root_sums,
)
from shelfcast.models.thresholds import encode, find_bin_edges
from shelfcast.models.trees import LAST_BIN, BinnedRows, locality_order, init_forest
from shelfcast.session import (
    checkpoint_dataframe,
    eager_shuffle_cleanup,
    materialized,
    run_concurrently,
    spread,
)

# Number of bins per feature, as in Spark ML.
BINS = 32
# Approximate maximum rows per block, and the number of blocks each task aggregates before the shuffle.
BLOCK_ROWS, BLOCKS_PER_TASK = 1_048_576, 4
CHECKPOINT_PASSES = 5

# Smaller blocks are not worth the task overhead, even if cores stay idle.
_MIN_BLOCK_ROWS = 8_192
# Cluster-independent blocks target this row count until there are enough of them to occupy this many cores.
_FIXED_BLOCK_ROWS = 150_000
_FEW_MACHINES_CORES = 24
# At or above this row count, deduplication is worth a shuffle only if total / distinct rows exceeds this ratio.
_MIN_UNMERGED_ROWS = 250_000
_MAX_UNMERGED_COPIES = 1.2
# Below this row count, recomputing histograms is faster than carrying them over to the next pass.
_MIN_CARRIED_ROWS = 50_000
# Below this many rows per core, reapplying the trees is faster than persisting the residuals.
_MIN_KEPT_ROWS = 600_000
# Below this many rows per core, the extra Spark jobs cost more than training models independently saves.
_MIN_APART_ROWS = 100_000
# Total tasks per core across independently trained models. Oversubscribed because some models are always waiting.
_TASKS_PER_CORE = 1.5
# Sentinel values in ``TreeModel.levels`` for waves that have stopped growing.
_GROWN, _FINISHED = -1, -2
# A chunk of encoded rows to be shuffled to one block of a subset.
_PIECES_SCHEMA = pa.schema(
    {"subset": pa.int32(), "part": pa.int32(), "records": pa.binary()}
)


@dataclass(frozen=True, eq=False)
class TreeModel:
    """A tree ensemble with a ``constant`` base prediction. ``checksum`` identifies the training rows.

    ``levels`` tracks the progress of each started wave, so training can be saved and resumed after any pass.
    """

    inputs: tuple[str, ...]
    settings: TreeSettings
    checksum: str
    edges: np.ndarray
    constant: float
    forest: np.ndarray
    levels: tuple[int, ...] = ()

    @property
    def tree_count(self) -> int:
        """The number of finished trees."""
        return min(
            self.levels.count(_FINISHED) * self.settings.wave_trees,
            self.settings.rounds,
        )

    def finished(self, forest: np.ndarray) -> TreeModel:
        """Return a copy of the model with ``forest`` as its trees and every wave marked finished."""
        return replace(
            self,
            forest=forest,
            levels=(_FINISHED,) * math.ceil(len(forest) / self.settings.wave_trees),
        )

    def contributions(self, inputs: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the per-row prediction contributions of the constant, then of each tree in order."""
        yield np.full(len(inputs), self.constant)
        yield from map(
            BinnedRows(encode(inputs, self.edges)).values,
            self.forest[: self.tree_count],
        )

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        return self.predict_binned(encode(inputs, self.edges))

    def predict_binned(self, codes: np.ndarray) -> np.ndarray:
        """Return predictions for rows already binned with the model's ``edges``."""
        return self.constant + BinnedRows(codes).total(self.forest[: self.tree_count])

    def prediction(self) -> Column:
        """Return a column that computes the prediction from the model's feature columns."""
        return model_outputs([self])[0]


def model_outputs(models: Sequence[TreeModel]) -> Column:
    """Return an array column of predictions. Consecutive models with the same features and edges share the binning.

    Spark's batches are coalesced first, because they are so small that tree traversal overhead would dominate.
    """
    input_cols = list(dict.fromkeys(name for model in models for name in model.inputs))

    @arrow_udf("array<double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in coalesce_batches(map(pa.RecordBatch.from_struct_array, batches)):
            outputs = []
            for _, (first, *others) in groupby(
                models, lambda model: (model.inputs, model.edges.tobytes())
            ):
                binned = BinnedRows(encode(matrix(batch, first.inputs), first.edges))
                outputs += [
                    m.constant + binned.total(m.forest[: m.tree_count])
                    for m in (first, *others)
                ]
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(models)
            yield pa.ListArray.from_arrays(offsets, np.column_stack(outputs).ravel())

    return predict(struct(*to_numeric_inputs(input_cols)))


def to_numeric_inputs(inputs: Sequence[str]) -> list[Column]:
    """Cast feature columns to double, replacing nulls with 0."""
    return [expr(f"double(coalesce({name}, 0)) AS {name}") for name in inputs]


def fit_ensembles(
    rows: DataFrame,
    inputs: Sequence[str],
    target: str,
    model_settings: Mapping[str, TreeSettings],
    started: Mapping[str, TreeModel] | None = None,
    on_progress: Callable[[dict[str, TreeModel]], None] | None = None,
    bins: int = BINS,
) -> dict[str, TreeModel]:
    """Train all models in ``model_settings`` together, with the same results as training each separately.

    Models with an empty subset are omitted. ``on_progress`` receives model checkpoints every few passes. Passing these
    back as ``started`` resumes training with an identical result; a model restarts if its rows or settings changed.
    """
    if not 2 <= bins <= LAST_BIN:
        raise ValueError(f"an input has from 2 to {LAST_BIN} bins")
    if not model_settings:
        return {}
    models, weighted_df, summaries = _init_models(
        rows, inputs, target, model_settings, bins
    )
    if not models:
        return {}
    for name, initial in models.items():
        saved = (started or {}).get(name, initial)
        models[name] = (
            saved
            if (saved.settings, saved.checksum) == (initial.settings, initial.checksum)
            else initial
        )
    reuse_sums = max(summary.size for summary in summaries) >= _MIN_CARRIED_ROWS
    # Mean models re-aggregate all rows on every pass, so reapplying their trees is comparatively cheap.
    quantile_rows = sum(
        summary.size
        for summary, model in zip(summaries, models.values())
        if model.settings.quantile
    )
    cores = rows.sparkSession.sparkContext.defaultParallelism
    persist_residuals = quantile_rows >= _MIN_KEPT_ROWS * cores
    if len(models) > 1 and quantile_rows >= _MIN_APART_ROWS * cores:
        return _train_independently(
            models, weighted_df, summaries, persist_residuals, reuse_sums, on_progress
        )
    block_tasks, tasks = _plan_shared_tasks(list(models.values()), summaries, cores)
    blocks_df = _blocks(
        weighted_df, list(models.values()), summaries, block_tasks, tasks
    )
    with closing(
        TrainingRows(_partition_blocks(blocks_df, tasks), persist_residuals)
    ) as training_rows:
        return _train_models(models, training_rows, tasks, reuse_sums, on_progress)


def build_deterministic_blocks(
    rows: DataFrame, inputs: Sequence[str], target: str, settings: TreeSettings
) -> tuple[TreeModel, DataFrame, int] | None:
    """Return an untrained model, its ``BLOCKS_SCHEMA`` blocks (one per task) and the block count, or None if no rows.

    Block assignment and row order depend only on the data, so sampling by position is reproducible on any cluster.
    """
    models, weighted_df, summaries = _init_models(
        rows, inputs, target, {"only": settings}, BINS
    )
    if not models:
        return None
    size = max(summaries[0].size, 1)
    block_count = math.ceil(
        max(size / BLOCK_ROWS, min(size / _FIXED_BLOCK_ROWS, _FEW_MACHINES_CORES))
    )
    blocks_df = _blocks(
        weighted_df,
        [models["only"]],
        summaries,
        {0: list(range(block_count))},
        block_count,
    )
    return models["only"], checkpoint_dataframe(blocks_df.drop("task")), block_count


def validation_rmse(
    rows: DataFrame,
    target: str,
    models: Mapping[str, TreeModel],
    holdout_filters: Mapping[str, str],
) -> dict[str, float]:
    """Compute each model's RMSE on its holdout rows in a single pass. All models must use the same features."""
    subsets = list(dict.fromkeys(holdout_filters.values()))
    inputs = next(iter(models.values())).inputs

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in coalesce_batches(batches):
            subset = np.asarray(batch["subset"])
            labels = np.asarray(batch["value"])
            features = matrix(batch, inputs)
            for key, (name, model) in enumerate(models.items()):
                mask = subset == subsets.index(holdout_filters[name])
                if mask.any():
                    yield key, np.array(
                        [
                            np.square(
                                labels[mask] - model.predict(features[mask])
                            ).sum(),
                            mask.sum(),
                        ]
                    )

    holdout_df = spread(
        _explode_by_subset(rows, inputs, target, subsets)
    ).sortWithinPartitions("subset")
    sums = collect_sums(
        holdout_df.mapInArrow(
            lambda batches: to_keyed_batches(sum_squared_errors(batches)),
            KEYED_ARRAYS_SCHEMA,
        )
    )
    return {
        name: math.sqrt(sums[key][0] / sums[key][1]) for key, name in enumerate(models)
    }


def _init_models(
    rows: DataFrame,
    inputs: Sequence[str],
    target: str,
    model_settings: Mapping[str, TreeSettings],
    bins: int,
) -> tuple[dict[str, TreeModel], DataFrame | None, list[Row]]:
    """Return initialized models for non-empty subsets, the weighted rows, and each model's subset summary."""
    subsets = list(
        dict.fromkeys(settings.subset for settings in model_settings.values())
    )
    row_hash = xxhash64(*inputs, "value")
    quantiles = list(
        dict.fromkeys(settings.quantile for settings in model_settings.values())
    )
    summaries = _summarize_subsets(
        _explode_by_subset(rows, inputs, target, subsets).withColumn("lot", row_hash),
        quantiles,
    )
    if not summaries:
        return {}, None, []
    is_large = max(summary.size for summary in summaries.values()) >= _MIN_UNMERGED_ROWS
    mostly_distinct = all(
        summary.rows <= _MAX_UNMERGED_COPIES * summary.size
        for summary in summaries.values()
    )
    weighted_df = _weight_rows(
        rows, inputs, target, subsets, merged=not (is_large and mostly_distinct)
    ).withColumn("lot", row_hash)
    edges = find_bin_edges(
        weighted_df.withColumn("subset", lit(0)),
        inputs,
        bins,
        list(map(_weight_column_name, range(len(subsets)))),
    )

    models = {}
    for name, settings in model_settings.items():
        if summary := summaries.get(subsets.index(settings.subset)):
            checksum = f"{summary.checksum}/{bins}"
            forest = init_forest(settings.rounds, settings.leaves)
            constant = float(
                quantize(summary.constants[quantiles.index(settings.quantile)])
            )
            models[name] = TreeModel(
                tuple(inputs),
                settings,
                checksum,
                edges[summary.subset],
                constant,
                forest,
            )
    return (
        models,
        weighted_df,
        [summaries[subsets.index(model.settings.subset)] for model in models.values()],
    )


def _explode_by_subset(
    rows: DataFrame, inputs: Sequence[str], target: str, subsets: list[str]
) -> DataFrame:
    """Select the features and the target (as ``value``), repeating each row for every ``subset`` it belongs to."""
    membership = ", ".join(
        f"if({condition}, {subset_id}, NULL)"
        for subset_id, condition in enumerate(subsets)
    )
    return rows.select(
        expr(f"explode(array({membership})) AS subset"),
        *to_numeric_inputs(inputs),
        expr(f"double({target}) AS value"),
    ).where("subset IS NOT NULL")


def _weight_column_name(subset: int) -> str:
    return f"copies_in_{subset}"


def _weight_rows(
    rows: DataFrame,
    inputs: Sequence[str],
    target: str,
    subsets: list[str],
    merged: bool,
) -> DataFrame:
    """Return rows in any subset with a weight per subset. If ``merged``, deduplicate and sum weights to save work."""
    membership = {
        _weight_column_name(subset_id): condition
        for subset_id, condition in enumerate(subsets)
    }
    weight_cols = [
        expr(f"if({condition}, 1, 0) AS {name}")
        for name, condition in membership.items()
    ]
    weighted_df = rows.select(
        *to_numeric_inputs(inputs), expr(f"double({target}) AS value"), *weight_cols
    )
    weighted_df = weighted_df.where(" OR ".join(f"{name} = 1" for name in membership))
    if not merged:
        return weighted_df
    return materialized(
        weighted_df.groupBy(*inputs, "value").agg(
            *[F.sum(name).alias(name) for name in membership]
        )
    )


def _summarize_subsets(
    examples_df: DataFrame, quantiles: list[float | None]
) -> dict[int, Row]:
    """Compute each subset's row count, approximate distinct count, checksum and exact ``quantiles`` (mean for None).

    An exact quantile stores one count per distinct value. Demand is integer-valued, so the number of distinct values
    is less than the square root of twice the units sold.
    """
    mean = "double(sum(CAST(value AS decimal(18,12)))) / count(*)"
    constants = (
        mean if q is None else f"percentile_disc({q}) WITHIN GROUP (ORDER BY value)"
        for q in quantiles
    )
    summary_df = examples_df.groupBy("subset").agg(
        F.count("*").alias("rows"),
        approx_count_distinct("lot").alias("size"),
        expr("string(sum(CAST(lot AS decimal(28,0)))) AS checksum"),
        expr(f"array({', '.join(constants)}) AS constants"),
    )
    return {summary.subset: summary for summary in summary_df.collect()}


def _block_count(
    size: int, subset_model_count: int, model_count: int, cores: int
) -> int:
    """Return the block count for a subset used by ``subset_model_count`` models, balancing large ones across cores."""
    min_blocks = math.ceil(size / BLOCK_ROWS)
    quarter_blocks = math.ceil(4 * size / BLOCK_ROWS)
    multiple = cores // math.gcd(cores, subset_model_count) if quarter_blocks > 1 else 1
    balanced = min(multiple * math.ceil(min_blocks / multiple), 4 * quarter_blocks)
    return max(balanced, min(cores // model_count, size // _MIN_BLOCK_ROWS), 1)


def _assign_blocks_to_tasks(
    settings: list[TreeSettings], sizes: list[int], counts: list[int], tasks: int
) -> dict[int, list[int]]:
    """Greedily assign each block of each model to the least-loaded task.

    Models that need the most passes are assigned first, so the load stays balanced after the others finish.
    """
    passes = [
        math.ceil(cfg.rounds / cfg.wave_trees) + cfg.planned_levels for cfg in settings
    ]
    costs = [
        cfg.wave_trees * cfg.planned_levels * size / count
        for cfg, size, count in zip(settings, sizes, counts)
    ]
    loads = [(0.0, task) for task in range(tasks)]
    block_tasks = {}
    for key in sorted(
        range(len(settings)), key=lambda key: (-passes[key], -costs[key])
    ):
        for _ in range(counts[key]):
            load, task = loads[0]
            heapq.heapreplace(loads, (load + costs[key], task))
            block_tasks.setdefault(key, []).append(task)
    return block_tasks


def _plan_shared_tasks(
    models: list[TreeModel], summaries: list[Row], cores: int
) -> tuple[dict[int, list[int]], int]:
    """Return the block-to-task assignments and the task count for models that share passes."""
    subsets = [summary.subset for summary in summaries]
    counts = [
        _block_count(summary.size, subsets.count(summary.subset), len(models), cores)
        for summary in summaries
    ]
    tasks = min(sum(counts), cores * math.ceil(sum(counts) / cores / BLOCKS_PER_TASK))
    return (
        _assign_blocks_to_tasks(
            [model.settings for model in models],
            [summary.size for summary in summaries],
            counts,
            tasks,
        ),
        tasks,
    )


def _plan_dedicated_tasks(sizes: list[int], cores: int) -> dict[int, list[int]]:
    """Return the block-to-task assignments for independently trained models. Task IDs start at 0 for each model."""
    block_tasks = {}
    for key, size in enumerate(sizes):
        tasks = math.ceil(
            max(
                _TASKS_PER_CORE * cores * size / sum(sizes),
                size / BLOCK_ROWS / BLOCKS_PER_TASK,
            )
        )
        block_tasks[key] = list(range(tasks)) * math.ceil(size / BLOCK_ROWS / tasks)
    return block_tasks


def _blocks(
    weighted_df: DataFrame,
    models: list[TreeModel],
    summaries: list[Row],
    block_tasks: dict[int, list[int]],
    tasks: int,
) -> DataFrame:
    """Pack each model's rows into ``BLOCKS_SCHEMA`` blocks with their initial residuals and assigned ``task``.

    Each subset is encoded and then shuffled in bulk only once, regardless of how many models train on it.
    """
    subsets = [summary.subset for summary in summaries]
    counts = [len(block_tasks[key]) for key in range(len(models))]
    inputs = models[0].inputs
    edges = {subset: model.edges for subset, model in zip(subsets, models)}
    model_params = [
        (model.constant, model.settings.row_fraction < 1) for model in models
    ]
    dtype = np.dtype(
        [
            ("weight", "f8"),
            ("lot", "i8"),
            ("value", "f8"),
            ("codes", "u1", (len(inputs),)),
        ]
    )

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            for subset, block_count in dict(zip(subsets, counts)).items():
                rows = batch.filter(np.asarray(batch[_weight_column_name(subset)]) > 0)
                records = np.empty(len(rows), dtype)
                records["codes"] = encode(
                    np.array([np.asarray(rows[name]) for name in inputs]).T,
                    edges[subset],
                ).T
                for field, name in {
                    "weight": _weight_column_name(subset),
                    "lot": "lot",
                    "value": "value",
                }.items():
                    records[field] = np.asarray(rows[name])
                block_ids = records["lot"] % block_count
                unique_ids, sizes = np.unique(block_ids, return_counts=True)
                chunks = np.split(records.take(block_ids.argsort()), sizes.cumsum())[
                    :-1
                ]
                columns = [
                    np.full(len(unique_ids), subset),
                    unique_ids,
                    [chunk.tobytes() for chunk in chunks],
                ]
                yield pa.record_batch(columns, schema=_PIECES_SCHEMA)

    def pack_blocks(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        subset, block_id, _ = (value.as_py() for value in group_key)
        rows = np.frombuffer(
            b"".join(
                chunk for batch in batches for chunk in batch["records"].to_pylist()
            ),
            dtype,
        )
        rows = rows.take(rows["lot"].argsort())
        codes = rows["codes"].T.copy()
        weights = rows["weight"]
        order = locality_order(codes)
        # Put unit-weight rows first so they can use the unweighted counting path.
        order = order[np.argsort(weights[order] > 1, kind="stable")]
        codes = serialize_array(codes.take(order, axis=1))
        weights = serialize_array(downcast_if_lossless(weights[order], np.uint8))
        row_hashes = rows["lot"][order].view(np.uint64)
        labels = quantize(rows["value"][order])
        for key, (constant, uses_subsampling) in enumerate(model_params):
            if subsets[key] == subset:
                block = {
                    "model": pa.array([key], pa.int32()),
                    "codes": [codes],
                    "weights": [weights],
                    "lots": [
                        serialize_array(
                            row_hashes if uses_subsampling else row_hashes[:0]
                        )
                    ],
                    "residuals": [serialize_array(labels - constant)],
                    "task": pa.array([block_tasks[key][block_id]], pa.int32()),
                }
                yield pa.record_batch(block)

    return (
        weighted_df.mapInArrow(encode_chunks, from_arrow_schema(_PIECES_SCHEMA))
        .withColumn("task", expr(f"part + subset * {max(counts)}"))
        .repartitionById(tasks, "task")
        .groupBy("subset", "part", "task")
        .applyInArrow(pack_blocks, f"{BLOCKS_SCHEMA}, task int")
    )


def _partition_blocks(blocks_df: DataFrame, tasks: int) -> DataFrame:
    """Repartition the blocks by ``task`` and checkpoint them to shared storage."""
    return checkpoint_dataframe(
        blocks_df.repartitionById(tasks, "task")
        .sortWithinPartitions("model")
        .drop("task")
    )


def _train_independently(
    models: dict[str, TreeModel],
    weighted_df: DataFrame,
    summaries: list[Row],
    persist_residuals: bool,
    reuse_sums: bool,
    on_progress: Callable[[dict[str, TreeModel]], None] | None,
) -> dict[str, TreeModel]:
    """Train the models concurrently, each with its own tasks and passes.

    Each task then allocates and sends histograms for only one model, and no model waits for another's stragglers. If
    one model fails, the others stop at their next progress report.
    """
    spark = weighted_df.sparkSession
    names = list(models)
    block_tasks = _plan_dedicated_tasks(
        [summary.size for summary in summaries], spark.sparkContext.defaultParallelism
    )
    partition_count = sum(
        {
            summary.subset: len(block_tasks[key])
            for key, summary in enumerate(summaries)
        }.values()
    )
    blocks_df = checkpoint_dataframe(
        _blocks(
            weighted_df, list(models.values()), summaries, block_tasks, partition_count
        )
    )
    latest_models = dict(models)
    unsaved = []
    lock = Lock()
    stop_event = Event()

    def report_progress(checkpoint: dict[str, TreeModel]) -> None:
        with lock:
            if stop_event.is_set():
                raise CancelledError
            latest_models.update(checkpoint)
            unsaved.extend(checkpoint)
            if on_progress and len(unsaved) >= len(models):
                unsaved.clear()
                on_progress(dict(latest_models))

    def train(key: int) -> None:
        name = names[key]
        tasks = max(block_tasks[key]) + 1
        model_blocks_df = blocks_df.where(col("model") == key).withColumn(
            "model", lit(0)
        )
        with closing(
            TrainingRows(_partition_blocks(model_blocks_df, tasks), persist_residuals)
        ) as rows:
            trained = _train_models(
                {name: models[name]}, rows, tasks, reuse_sums, report_progress
            )
        with lock:
            latest_models.update(trained)

    with eager_shuffle_cleanup(spark):
        run_concurrently(
            spark, [partial(train, key) for key in block_tasks], stop_event
        )
    return latest_models


def _train_models(
    models: dict[str, TreeModel],
    rows: TrainingRows,
    tasks: int,
    reuse_sums: bool,
    on_progress: Callable[[dict[str, TreeModel]], None] | None,
) -> dict[str, TreeModel]:
    """Run passes until all trees are finished. Unless ``rows.kept``, stored residuals update only at checkpoints."""
    names, passes = list(models), 0
    # Per model, the number of trees reflected in the stored residuals and in the residuals the previous pass used.
    stored_counts = prev_counts = [0] * len(models)
    prev_steps: dict[tuple[int, int], Step] = {}
    steps: list[tuple[Wave, Step]] = []

    def get_pending_trees() -> dict[int, PendingTrees]:
        return {
            key: PendingTrees(
                model.forest[stored_counts[key] : prev_counts[key]],
                model.forest[prev_counts[key] : model.tree_count],
            )
            for key, model in enumerate(models.values())
            if model.tree_count < model.settings.rounds
        }

    while waves := [
        wave
        for key, model in enumerate(models.values())
        for wave in _pending_waves(key, model, reuse_sums)
    ]:
        if passes % CHECKPOINT_PASSES == 0:
            if passes and on_progress:
                on_progress(dict(models))
            if not prev_steps:
                prev_counts = [model.tree_count for model in models.values()]
            trees_to_apply = {
                key: trees.earlier for key, trees in get_pending_trees().items()
            }
            if any(map(len, trees_to_apply.values())) or (passes and rows.kept):
                rows.checkpoint(trees_to_apply)
                stored_counts = prev_counts
        rows.sorts = (passes + 1) % CHECKPOINT_PASSES == 0
        reusable_steps = [
            prev_steps.get((wave.model, wave.first_tree)) if wave.levels_left else None
            for wave in waves
        ]
        reusable_steps = [
            step or reuse_root_sums(wave, steps)
            for wave, step in zip(waves, reusable_steps)
        ]
        waves = [
            replace(wave, smaller=step and step.smaller)
            for wave, step in zip(waves, reusable_steps)
        ]
        prev_sums = [step and step.sums for step in reusable_steps]
        steps = list(
            zip(
                waves,
                advance(rows, tasks, get_pending_trees(), prev_sums, waves),
                strict=True,
            )
        )
        prev_steps = {
            (wave.model, wave.first_tree): step for wave, step in steps if step.sums
        }
        prev_counts = [model.tree_count for model in models.values()]
        stored_counts = prev_counts if rows.kept else stored_counts
        for key, group in groupby(steps, lambda step: step[0].model):
            models[names[key]] = _apply_steps(
                models[names[key]], ((wave, step.trees) for wave, step in group)
            )
        passes += 1
    return models


def _pending_waves(key: int, model: TreeModel, reuse_sums: bool) -> Iterator[Wave]:
    """Yield the next pass's waves: the oldest unfinished one if fully grown, all growing ones, and a new one."""
    settings, (input_count, edge_count) = model.settings, model.edges.shape
    for first_tree, level in zip(
        range(0, settings.rounds, settings.wave_trees), (*model.levels, 0)
    ):
        if level >= 0 or first_tree == model.tree_count:
            levels_left = (
                max(settings.planned_levels - level, 1) if level >= 0 else None
            )
            trees = model.forest[first_tree : first_tree + settings.wave_trees]
            retain_sums = (
                reuse_sums and settings.quantile is not None and levels_left is not None
            )
            yield Wave(
                key,
                settings,
                first_tree,
                trees,
                levels_left,
                input_count,
                edge_count + 1,
                retain_sums,
            )


def _apply_steps(
    model: TreeModel, steps: Iterable[tuple[Wave, np.ndarray]]
) -> TreeModel:
    """Return a copy of the model updated with the trees and wave progress from one pass."""
    levels = dict(enumerate(model.levels))
    forest = model.forest.copy()
    for wave, trees in steps:
        forest[wave.first_tree : wave.first_tree + len(trees)] = trees
        wave_idx = wave.first_tree // model.settings.wave_trees
        if wave.grows_on(trees):
            levels[wave_idx] = levels.get(wave_idx, 0) + 1
        else:
            levels[wave_idx] = _GROWN if wave.levels_left else _FINISHED
    return replace(model, forest=forest, levels=tuple(levels.values()))
