"""Numeric expressions that are independent of row order and return null where the result is undefined."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, rint, try_divide, when

# Monetary amounts in the staging layer have four decimal places.
MONEY_SCALE = 10_000.0


def money_units(col_name: str) -> Column:
    """Scale a four-decimal amount to an integer number of ten-thousandths, stored as a double.

    These values sum exactly, and about twice as fast as Spark's high-precision decimals.
    """
    return F.expr(f"rint(double({col_name}) * {MONEY_SCALE}D)")


def money_sum(col_name: str) -> Column:
    return F.sum(money_units(col_name)) / MONEY_SCALE


def money_mean(col_name: str) -> Column:
    """Compute the mean with a single division of integer values, so mathematically equal means are equal doubles."""
    return try_divide(F.sum(money_units(col_name)), count(col_name) * MONEY_SCALE)


def stable_sum(value: Column) -> Column:
    """Sum doubles independently of row order, with twelve decimal places of precision per value.

    Integer parts and scaled fractional parts are summed separately. Both are integers, which doubles add exactly.
    """
    integer_part, scale = rint(value), 2.0**40
    return F.sum(integer_part) + F.sum(rint((value - integer_part) * scale)) / scale


def fast_round(value: Column, decimals: int) -> Column:
    """Round a double half away from zero, avoiding the string conversion that makes Spark's built-in rounding slow."""
    scale = 10.0**decimals
    tie_break_factor = 1 + 2.0**-52
    return rint(value * scale * tie_break_factor) / scale + 0.0


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def relative_change(new: Column, old: Column) -> Column:
    """Return ``(new - old) / old``, or null if ``old`` is null or 0."""
    return try_divide(new - old, old)


def sample_stddev_sql(expr: str) -> str:
    """Build SQL for the sample standard deviation.

    Constant input gives exactly 0; merging partial aggregates would otherwise leave floating-point noise.
    """
    return f"stddev_samp({expr}) * int(min({expr}) < max({expr}))"


def correlation_sql(a: str, b: str) -> str:
    """Build SQL for the Pearson correlation of two expressions, which must be null on the same rows.

    Evaluates to null instead of raising an error if either is constant.
    """
    x, y = sorted((a, b))
    ratio = (
        "1D"
        if x == y
        else f"try_divide(covar_pop({x}, {y}), sqrt(var_pop({x}) * var_pop({y})))"
    )
    return f"if(min({x}) < max({x}) AND min({y}) < max({y}), greatest(-1D, least(1D, {ratio})), NULL)"
