"""Partitioning and sort order of stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    approx_percentile,
    avg,
    col,
    concat_ws,
    expr,
    spark_partition_id,
    xxhash64,
)

from shelfcast.session import is_broadcastable, small_input_splits

PARTITION_COLUMN = "partition_label"
# ID ranges wrap around at this limit, which bounds a table's partition count (per week, if partitioned by date).
MAX_RANGES = 4096
# Skip the shuffle before a write if the output files would average at least this many rows.
MIN_FILE_ROWS = 30_000


def repartition_by_range(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition by ``order``, salting with a row hash so that a hot key can span several partitions."""
    return rows.repartitionByRange(*order, xxhash64(*rows.columns))


@dataclass(frozen=True)
class Layout:
    """A table layout partitioned by ranges of the ID column ``ranges_of`` and weeks of the date column ``weeks_of``.

    Each file is sorted by ``order``. If ``clustered``, files are also range-partitioned by it, which costs a shuffle.
    """

    ranges_of: str | None = None
    weeks_of: str | None = None
    order: Sequence[str] = ()
    clustered: bool = False
    range_width: int = 1 << 20

    @property
    def columns(self) -> list[str]:
        return [name for name in (self.ranges_of, self.weeks_of) if name]

    def fitted_to(self, rows: DataFrame) -> Layout:
        """Return a layout with ranges widened for sparse IDs, so that each still holds about ``range_width`` IDs."""
        if not self.ranges_of:
            return self
        id_col = col(self.ranges_of)
        percentiles, id_count = rows.agg(
            approx_percentile(id_col, [0.1, 0.9], 100), approx_count_distinct(id_col)
        ).first()
        id_spacing = (percentiles[1] - percentiles[0]) // id_count if id_count else 0
        return replace(
            self, range_width=min(self.range_width * max(id_spacing, 1), 2**62)
        )

    def labels(self, columns: Sequence[str]) -> list[Column]:
        """Return an expression for each column's component of the partition label."""
        partition_exprs = {
            self.ranges_of: f"pmod({self.ranges_of} DIV {self.range_width}, {MAX_RANGES})",
            self.weeks_of: f"unix_date({self.weeks_of}) DIV 7",
        }
        return [
            expr(f"coalesce(string({partition_exprs[name]}), 'none')").alias(name)
            for name in columns
        ]

    def is_gathered(self, rows: DataFrame) -> bool:
        """Return whether rows are already colocated by table partition well enough to skip the shuffle."""
        if not self.columns or is_broadcastable(rows):
            return False
        with small_input_splits(rows.sparkSession):
            file_row_counts = rows.groupBy(
                spark_partition_id(), *self.labels(self.columns)
            ).count()
            return (file_row_counts.agg(avg("count")).first()[0] or 0) >= MIN_FILE_ROWS

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Repartition rows by partition label or range. Adaptive execution splits large partitions across tasks."""
        if self.columns:
            return (
                self._labelled(rows)
                .hint("rebalance", PARTITION_COLUMN)
                .drop(PARTITION_COLUMN)
            )
        return repartition_by_range(rows, self.order) if self.clustered else rows

    def _labelled(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            PARTITION_COLUMN, concat_ws("_", *self.labels(self.columns))
        )

    def arranged(self, rows: DataFrame) -> DataFrame:
        """Label and sort rows for writing, so that each task writes one file per table partition."""
        if self.columns:
            return self._labelled(rows).sortWithinPartitions(
                PARTITION_COLUMN, *self.order
            )
        return rows.sortWithinPartitions(*self.order) if self.order else rows


UNPARTITIONED_LAYOUT = Layout()
