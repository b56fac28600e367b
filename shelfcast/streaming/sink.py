"""Exactly-once streaming sink for warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast.functions.numeric import coalesce_zero
from shelfcast.operators.joins import null_safe_join, anti_join
from shelfcast.sources.layout import Layout
from shelfcast.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamTrigger:
    """Trigger settings: run until stopped if ``interval`` is set (e.g. "1 minute"), otherwise until caught up."""

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = StreamTrigger()


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply: Callable[[DataFrame], object],
    trigger: StreamTrigger = AVAILABLE_NOW,
) -> None:
    """Call ``apply`` on each micro-batch; ``name`` identifies the stream's checkpoint and progress in the warehouse."""
    progress_key = f"stream {name}"
    writer = stream.writeStream.foreachBatch(
        partial(publish_batch, warehouse, progress_key, apply)
    )
    writer = (
        writer.trigger(processingTime=trigger.interval)
        if trigger.interval
        else writer.trigger(availableNow=True)
    )
    query = writer.option(
        "checkpointLocation", f"{warehouse.root}/_streams/{name}"
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if warehouse.note(progress_key) is None:
        # No input files have arrived yet. Process an empty batch so readers find empty tables rather than missing ones.
        apply(warehouse.spark.createDataFrame([], stream.schema))


def publish_batch(
    warehouse: Warehouse,
    progress: str,
    apply: Callable[[DataFrame], object],
    batch: DataFrame,
    number: int,
) -> None:
    """Commit the writes made by ``apply`` and the batch ID ``number`` in a single transaction.

    Spark may replay the last batch after a restart; the stored batch ID is used to skip it if already committed.
    """
    if number <= warehouse.note(progress, -1):
        return
    with warehouse.transaction():
        apply(batch)
        warehouse.set_note(progress, number)


def add_to_totals(
    warehouse: Warehouse, table: str, deltas: DataFrame, keys: Sequence[str], date: str
) -> DataFrame:
    """Add ``deltas`` to the stored totals by key, upsert the result and return the totals of the affected keys.

    Deltas may be negative. The first non-key column is a row count, and a key is deleted when its count reaches 0.
    Totals are partitioned by week of the ``date`` key column, and only affected partitions are read and rewritten.
    """
    measure_types = {
        name: data_type for name, data_type in deltas.dtypes if name not in keys
    }
    net_deltas = deltas.groupBy(*keys).agg(
        *[coalesce_zero(F.sum(name)).alias(f"added_{name}") for name in measure_types]
    )
    existing_totals = (
        warehouse.read(table, like=deltas) if table in warehouse else deltas.limit(0)
    )
    totals = null_safe_join(net_deltas, existing_totals, keys, "left").selectExpr(
        *keys,
        *[
            f"CAST(coalesce({name}, 0) + added_{name} AS {measure_types[name]}) AS {name}"
            for name in measure_types
        ],
    )
    return warehouse.upsert(
        table,
        totals,
        keys,
        Layout(weeks_of=date, order=keys),
        delete_where=f"{[*measure_types][0]} = 0",
    )


def deduplicate_batch(
    warehouse: Warehouse, table: str, batch: DataFrame, key: str
) -> DataFrame:
    """Return the distinct rows whose ``key`` is not yet in ``table``. Rows sharing a key are assumed identical.

    Spark's streaming deduplication would keep every key in state indefinitely and send all duplicates to one task.
    Keys are mostly increasing, so filtering on the batch's minimum key lets the scan skip nearly all of the table.
    """
    if table not in warehouse:
        return batch.distinct()
    existing_keys = (
        warehouse.read(table)
        .select(key)
        .filter(col(key) >= batch.agg(F.min(key)).scalar())
    )
    return anti_join(batch.distinct(), existing_keys)
