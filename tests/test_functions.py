from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import expr, lit

from shelfcast.functions import metrics
from shelfcast.functions.numeric import correlation_sql, fast_round, stable_sum


def test_stable_sum_is_independent_of_partitioning(spark):
    value = expr("sqrt(id) * pow(-10, id % 7)")
    totals = {
        spark.range(5_000).repartition(partitions).agg(stable_sum(value)).first()[0]
        for partitions in (1, 3, 8)
    }
    assert list(totals) == [
        pytest.approx(
            math.fsum(n**0.5 * (-10) ** (n % 7) for n in range(5_000)), rel=1e-15
        )
    ]


def test_rounds_ties_away_from_zero_and_avoids_negative_zero(spark):
    values = [0.125, -0.125, 0.375, 0.1249999, -0.001, 123_456_789.0]
    row = (
        spark.range(1).select(*[fast_round(lit(value), 2) for value in values]).first()
    )
    assert list(map(str, row)) == [
        "0.13",
        "-0.13",
        "0.38",
        "0.12",
        "0.0",
        "123456789.0",
    ]


def test_correlation_with_constant_is_null_despite_floating_point_error(spark):
    df = spark.range(0, 1_000, numPartitions=7).selectExpr(
        "id", "-3 * id AS opposite", "0.1D AS constant"
    )
    corr_exprs = [
        correlation_sql("id", column) for column in ("id", "opposite", "constant")
    ]
    assert df.selectExpr(*corr_exprs).first() == (1, pytest.approx(-1), None)


def test_forecast_metrics_handle_zero_sales_day(spark):
    df = spark.createDataFrame(
        [(0, 3.0), (8, 4.0)], "total_quantity long, predicted double"
    )
    metrics_row = df.agg(
        *metrics.error_columns("predicted"), metrics.pinball_loss("predicted", 0.9)
    ).first()
    assert list(metrics_row) == pytest.approx([3.5, 12.5**0.5, 175, (0.3 + 3.6) / 2])
