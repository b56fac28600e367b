"""Calendar columns and windows over calendar days."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import dayofyear, expr, month, unix_date, weekofyear, year


def calendar_columns(date_col: str) -> dict[str, Column]:
    """Return calendar features for a date column. Sunday is day 0, and weeks are ISO weeks."""
    return {
        "day_of_week": expr(f"dayofweek({date_col}) - 1"),
        "month": month(date_col),
        "year": year(date_col),
        "day_of_year": dayofyear(date_col),
        "week_of_year": weekofyear(date_col),
        "is_weekend": expr(f"int(dayofweek({date_col}) IN (1, 7))"),
    }


def calendar_day_window(
    partition_col: str, start_offset: int, end_offset: int
) -> WindowSpec:
    """Return a range window over ``sale_date``. Offsets are inclusive calendar days; negative values look back."""
    return (
        Window.partitionBy(partition_col)
        .orderBy(unix_date("sale_date"))
        .rangeBetween(start_offset, end_offset)
    )
