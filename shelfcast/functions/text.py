"""Text normalization helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, lower, trim

UNKNOWN = "unknown"


def normalize_text(col_name: str) -> Column:
    """Lowercase the text and trim surrounding spaces. Tabs and non-breaking spaces are preserved."""
    return lower(trim(col_name))


def coalesce_unknown(*cols: Column | str) -> Column:
    return coalesce(*cols, lit(UNKNOWN))


def most_frequent(value_col: str) -> Column:
    """Aggregate (``value_col``, ``count``) rows to their mode, breaking ties by lowest value in code point order."""
    return expr(f"min_by({value_col}, struct(-count, {value_col}))")
