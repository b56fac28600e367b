"""Order-dependent operators that avoid sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, spark_partition_id, struct

from shelfcast.session import checkpoint_dataframe


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row that maximizes the SQL expression ``order_by`` for each key. Tied rows must be identical.

    Partial aggregation shuffles one row per key from each task, and unused columns are pruned.
    """
    latest = [
        expr(f"max_by({name}, {order_by}) AS {name}")
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest).select(*df.columns)


def running_total(
    df: DataFrame, column: str, order_by: Sequence[Column], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add the ``running_total`` of ``column``, including the current row, and its group's ``grand_total``.

    A plain window would put each group in one task. Instead, rows are range-partitioned, and each partition's
    cumulative sum is offset by the total of the preceding partitions. ``order_by`` must break all ties.
    """
    partitioned = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    # Range boundaries are sampled, so checkpoint the partition assignment before it is read twice.
    partitioned = checkpoint_dataframe(
        partitioned.withColumn("_group", struct(lit(0), *group_by))
    )
    range_window = Window.partitionBy("_group").orderBy("_range")
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(F.sum(column).alias("_sum"))
        .select(
            "_group",
            "_range",
            coalesce(F.sum("_sum").over(preceding_window), lit(0)).alias("_offset"),
            F.sum("_sum").over(full_window).alias("grand_total"),
        )
    )
    running_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumn("_within", F.sum(column).over(running_window))
        .join(offsets, ["_group", "_range"])
        .select(*df.columns, expr("_offset + _within AS running_total"), "grand_total")
    )


def rank_values(counts: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Add zero-based ``first_rank`` and ``last_rank`` and the total ``n`` to a (``value``, ``count``) frequency table."""
    return running_total(counts, "count", [col("value")], group_by).selectExpr(
        *counts.columns,
        "running_total - count AS first_rank",
        "running_total - 1 AS last_rank",
        "grand_total AS n",
    )


def _value_at_rank(rank: str) -> str:
    """Build a SQL aggregate that selects the value at an integer rank from ``rank_values`` output."""
    return f"max(CASE WHEN {rank} BETWEEN first_rank AND last_rank THEN value END)"


def quantile_columns(quantiles: Mapping[str, float]) -> list[Column]:
    """Build exact quantile aggregates over ``rank_values`` output, interpolating linearly at rank p * (n - 1)."""
    columns = []
    for name, p in quantiles.items():
        rank = f"{p}D * (n - 1)"
        lower = _value_at_rank(f"floor({rank})")
        upper = _value_at_rank(f"ceil({rank})")
        columns.append(
            expr(
                f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank})) AS {name}"
            )
        )
    return columns
