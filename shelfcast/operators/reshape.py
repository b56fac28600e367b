"""Unpivot a single row of aggregates into a small report."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame


def aggregate_to_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Aggregate in a single pass and return one row per spec, even if the input is empty.

    Each spec maps output column names to SQL literals or aggregate expressions over ``df``.
    """
    structs = (
        "struct(" + ", ".join(f"{sql} AS {name}" for name, sql in spec.items()) + ")"
        for spec in row_specs
    )
    return df.selectExpr(f"array({', '.join(structs)}) AS records").selectExpr(
        "inline(records)"
    )
