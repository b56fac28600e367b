"""Output table storage with atomic commits.

Overwriting a Parquet directory in place exposes partial results and loses the old data if the job fails. Instead, each
write goes to a new directory ``<root>/<layer>/<table>/<id>``, and a numbered JSON manifest in ``<root>/_commits`` lists
the current directories. Tables remain plain Parquet: updates are copy-on-write and replace only the affected
partitions. Files are never deleted. A warehouse supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import copy
import hashlib
import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from shelfcast.operators.joins import split_by_bloom_filter, anti_join
from shelfcast.session import (
    PARQUET_OPTIONS,
    TASK_BYTES,
    estimate_size_bytes,
    materialized,
    new_scratch_path,
    small_input_splits,
)
from shelfcast.sources.files import Folder
from shelfcast.sources.layout import PARTITION_COLUMN, UNPARTITIONED_LAYOUT, Layout

# Compact after this many small appends to keep reads fast.
MAX_SMALL_PARTS = 16


class MissingTableError(LookupError):
    """Raised when a job requires a table that has not been published."""


class Warehouse:
    """The tables under a root directory, named ``layer.table``, as of the latest commit when opened."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_path(spark)).rstrip("/")
        self._commits = Folder(spark, f"{self.root}/_commits")
        self._in_transaction = False
        manifests = self._commits.names()
        self._state = (
            json.loads(self._commits.read(manifests[-1]))
            if manifests
            else {"n": 0, "tables": {}, "notes": {}}
        )

    def __contains__(self, name: str) -> bool:
        return name in self._state["tables"]

    def table_names(self) -> list[str]:
        return sorted(self._state["tables"])

    def require(self, *names: str) -> None:
        missing = [name for name in names if name not in self]
        if missing:
            raise MissingTableError(f"{self.root} has no table {', '.join(missing)}")

    def version(self, name: str) -> str | None:
        """Return a version hash that changes with every write, or None if the table does not exist."""
        metadata = self._state["tables"].get(name)
        return (
            metadata
            and hashlib.sha256(" ".join(metadata["parts"]).encode()).hexdigest()
        )

    def folders(self, name: str) -> list[str]:
        """Return the data directories of the current table version."""
        self.require(name)
        return [self._path(name, part) for part in self._state["tables"][name]["parts"]]

    def superseded_folders(self, name: str) -> list[str]:
        """Return paths left by old versions and failed writes, safe to delete once no running job uses the table."""
        self.require(name)
        current_parts = set(self._state["tables"][name]["parts"])
        write_ids = Folder(self.spark, self._path(name, "")).names()
        all_parts = (
            part
            for write_id in write_ids
            for part in self._partitions(name, write_id) or [write_id]
        )
        return [
            self._path(name, part) for part in all_parts if part not in current_parts
        ]

    def read(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally pruning to the partitions that may contain the IDs or dates in ``like``."""
        self.require(name)
        return self._load(
            name,
            (
                self._state["tables"][name]["parts"]
                if like is None
                else self._parts_like(name, like)
            ),
        )

    def note(self, name: str, default: Any = None) -> Any:
        """Return a small JSON metadata value committed with the tables, such as a job's progress."""
        return copy.deepcopy(self._state["notes"].get(name, default))

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all writes in the context atomically. Uncommitted writes are visible only to this instance."""
        if self._in_transaction:
            yield
            return
        previous_state = copy.deepcopy(self._state)
        self._in_transaction = True
        try:
            yield
            self._state["n"] += 1
            self._commits.create(
                f"{self._state['n']:012d}.json", json.dumps(self._state)
            )
        except BaseException:
            self._state = previous_state
            raise
        finally:
            self._in_transaction = False

    def set_note(self, name: str, value: Any) -> None:
        with self.transaction():
            self._state["notes"][name] = json.loads(json.dumps(value))

    def replace(
        self,
        name: str,
        rows: DataFrame,
        layout: Layout = UNPARTITIONED_LAYOUT,
        file_format: str = "parquet",
        gathered: bool = False,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and read it back. Set ``gathered`` to skip shuffling pre-partitioned rows."""
        with self.transaction():
            metadata = self._declare(name, rows, layout, file_format)
            metadata["parts"] = self._write(
                name, rows, gathered or self._layout(name).is_gathered(rows)
            )
        return self.read(name)

    def write_report(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a human-readable report as CSV with a header."""
        return self.replace(f"report.{name}", rows, file_format="csv")

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` and return them as stored. Consecutive small appends are compacted into one directory."""
        with self.transaction():
            parts = self._existing(name, rows, UNPARTITIONED_LAYOUT)["parts"]
            new_parts = self._write(name, rows)
            parts.extend(new_parts)
            if len(parts) >= MAX_SMALL_PARTS:
                recent_df = self._load(name, parts[-MAX_SMALL_PARTS:])
                if estimate_size_bytes(recent_df) <= MAX_SMALL_PARTS * TASK_BYTES:
                    parts[-MAX_SMALL_PARTS:] = self._write(name, recent_df)
        return self._load(name, new_parts)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        layout: Layout = UNPARTITIONED_LAYOUT,
        clear: DataFrame | None = None,
        delete_where: str = "false",
    ) -> DataFrame:
        """Upsert ``rows`` on ``keys`` and return the change set, including deleted keys.

        Existing rows are also deleted for keys in ``clear`` and keys of rows matching ``delete_where``. Only
        partitions that may contain the changed keys are read and rewritten. ``layout`` applies to new tables.
        """
        changes = rows.withColumn("_cleared", expr(delete_where))
        if clear is not None:
            changes = changes.unionByName(
                clear.select(*keys, lit(True).alias("_cleared")),
                allowMissingColumns=True,
            )
        changes = materialized(changes)
        changed_keys = changes.select(*keys)
        upserts = changes.filter("NOT _cleared").drop("_cleared")
        with self.transaction():
            metadata = self._existing(name, upserts, layout)
            affected_parts = self._parts_like(name, changed_keys)
            if affected_parts or not upserts.isEmpty():
                new_parts = self._rewrite(
                    name, self._load(name, affected_parts), changed_keys, upserts
                )
                metadata["parts"] = sorted(
                    set(metadata["parts"]).difference(affected_parts).union(new_parts)
                )
        return changes.drop("_cleared")

    def compact(self, name: str) -> None:
        """Compact a table by rewriting its accumulated files in a single write."""
        with self.transaction():
            self._state["tables"][name]["parts"] = self._write(name, self.read(name))

    def _declare(
        self, name: str, rows: DataFrame, layout: Layout, file_format: str = "parquet"
    ) -> dict:
        layout = asdict(layout.fitted_to(rows))
        metadata = {
            "schema": rows.schema.jsonValue(),
            "format": file_format,
            "layout": layout,
            "parts": [],
        }
        self._state["tables"][name] = metadata
        return metadata

    def _existing(self, name: str, rows: DataFrame, layout: Layout) -> dict:
        """Return the table's metadata after validating the schema of ``rows``. Declare the table if missing or empty."""
        metadata = self._state["tables"].get(name)
        if not metadata or not metadata["parts"]:
            return self._declare(name, rows, layout)
        stored = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromJson(metadata["schema"])
        }
        if stored != dict(rows.dtypes):
            raise ValueError(
                f"{name} has the columns {stored}, not {dict(rows.dtypes)}"
            )
        return metadata

    def _layout(self, name: str) -> Layout:
        return Layout(**self._state["tables"][name]["layout"])

    def _parts_like(self, name: str, rows: DataFrame) -> list[str]:
        """Return partitions that may contain the IDs or dates in ``rows``, collecting only one label per partition."""
        parts = self._state["tables"][name]["parts"]
        layout = self._layout(name)
        pruning_columns = [
            column for column in layout.columns if column in rows.columns
        ]
        if not parts or not pruning_columns:
            return parts if parts and not rows.isEmpty() else []
        target_labels = set(
            map(
                tuple, rows.select(*layout.labels(pruning_columns)).distinct().collect()
            )
        )

        def parse_labels(part: str) -> tuple[str, ...]:
            labels_by_column = dict(
                zip(layout.columns, part.rpartition("=")[2].split("_"))
            )
            return tuple(labels_by_column[column] for column in pruning_columns)

        return [part for part in parts if parse_labels(part) in target_labels]

    def _path(self, name: str, part: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}/{part}"

    def _partitions(self, name: str, write_id: str) -> list[str]:
        entries = Folder(self.spark, self._path(name, write_id)).names()
        return [
            f"{write_id}/{entry}"
            for entry in entries
            if entry.startswith(f"{PARTITION_COLUMN}=")
        ]

    def _load(self, name: str, parts: list[str]) -> DataFrame:
        metadata = self._state["tables"][name]
        schema = StructType.fromJson(metadata["schema"])
        if not parts:
            # limit(0) tells the optimizer that the table is empty, so it can eliminate joins against it.
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.load(
            [self._path(name, part) for part in parts],
            metadata["format"],
            schema,
            header=True,
        )

    def _rewrite(
        self, name: str, stored: DataFrame, changed_keys: DataFrame, upserts: DataFrame
    ) -> list[str]:
        """Write ``upserts`` and the ``stored`` rows that do not match ``changed_keys`` to new directories.

        Unaffected rows are copied without a shuffle. If files have become too small, all rows are repartitioned.
        """
        layout = self._layout(name)
        if not layout.is_gathered(stored):
            return self._write(
                name, anti_join(stored, changed_keys).unionByName(upserts)
            )
        unchanged_df, candidate_matches = split_by_bloom_filter(stored, changed_keys)
        false_positives = anti_join(candidate_matches, changed_keys)
        if layout.is_gathered(upserts):
            remaining_df = upserts.unionByName(layout.gathered(false_positives))
        else:
            remaining_df = layout.gathered(upserts.unionByName(false_positives))
        return self._write(name, unchanged_df.unionByName(remaining_df), gathered=True)

    def _write(self, name: str, rows: DataFrame, gathered: bool = False) -> list[str]:
        """Write rows in the table's layout and return the new directories. Skip the shuffle if ``gathered``."""
        write_id = f"{self._state['n'] + 1:06d}-{uuid.uuid4().hex[:8]}"
        layout = self._layout(name)
        writer = layout.arranged(rows if gathered else layout.gathered(rows)).write
        file_format = self._state["tables"][name]["format"]
        writer = writer.format(file_format).options(
            **PARQUET_OPTIONS if file_format == "parquet" else {"header": True}
        )
        with small_input_splits(self.spark) if gathered else nullcontext():
            writer.save(
                self._path(name, write_id),
                partitionBy=PARTITION_COLUMN if layout.columns else None,
            )
        return self._partitions(name, write_id) if layout.columns else [write_id]
