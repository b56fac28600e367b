"""Forecast error metrics and the inverse of the models' log transform."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import avg, col, expm1, expr, greatest, lit

ACTUAL = "total_quantity"


def mae(predicted: str, actual: str = ACTUAL) -> Column:
    return expr(f"avg(abs({actual} - {predicted}))")


def rmse(predicted: str, actual: str = ACTUAL) -> Column:
    return expr(f"sqrt(avg(pow({actual} - {predicted}, 2)))")


def mape(predicted: str, actual: str = ACTUAL) -> Column:
    """Return the MAPE in percent, using a denominator of 1 where the actual value is 0."""
    return expr(
        f"100 * avg(abs(({actual} - {predicted}) / if({actual} = 0, 1, {actual})))"
    )


def error_columns(predicted: str, prefix: str = "") -> list[Column]:
    """Return the ``mae``, ``rmse`` and ``mape`` aggregates, measured against the quantity sold."""
    return [
        metric(predicted).alias(prefix + metric.__name__)
        for metric in (mae, rmse, mape)
    ]


def coverage(lower: str, upper: str, actual: str = ACTUAL) -> Column:
    """Return the fraction of rows whose actual value lies within the prediction interval, bounds inclusive."""
    return expr(f"avg(int({actual} BETWEEN {lower} AND {upper}))")


def pinball_loss(predicted: str, quantile: float, actual: str = ACTUAL) -> Column:
    residual = col(actual) - col(predicted)
    return avg(greatest(quantile * residual, (quantile - 1) * residual))


def demand_from_log(predicted_log: Column) -> Column:
    """Invert the log1p transform and clip at zero, since an operational forecast cannot be negative."""
    return greatest(lit(0.0), expm1(predicted_log))
