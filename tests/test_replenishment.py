from __future__ import annotations

import pandas as pd
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from shelfcast.operators.replenishment import (
    BASELINE_POLICY,
    ReorderPolicy,
    apply_policy,
)
from shelfcast.operators.requests import process_recommendation_requests
from tests.support.tables import day, make_input_df

FORECAST_SCHEMA = (
    "q10 double, q50 double, q90 double, price_elasticity double, abc_xyz string"
)


@pytest.mark.parametrize(
    ("forecast", "discount", "order"),
    [
        ((5.0, 10.0, 14.0, -2.0, "AX"), False, (56, 6, "MEDIUM")),
        ((5.0, 10.0, 14.0, -2.0, "AX"), True, (76, 6, "MEDIUM")),
        ((5.0, 10.0, 14.0, -0.5, "AX"), True, (56, 6, "MEDIUM")),
        ((5.0, 10.0, 15.0, None, None), True, (56, 6, "MEDIUM")),
        ((1.0, 2.00000001, 3.0000002, None, "CZ"), False, (12, 2, "MEDIUM")),
        ((12.0, 10.0, 9.0, None, "CZ"), False, (51, 1, "CRITICAL")),
    ],
    ids=[
        "plain",
        "discount",
        "unresponsive",
        "unknown class",
        "plain ceilings",
        "crossed quantiles",
    ],
)
def test_policy_computes_reorder_qty_safety_stock_and_urgency(
    spark, forecast, discount, order
):
    orders_df = apply_policy(
        spark.createDataFrame([forecast], FORECAST_SCHEMA), lit(discount)
    )
    assert orders_df.select("reorder_qty", "safety_stock", "urgency").collect() == [
        order
    ]


def test_baseline_policy_does_not_round_up_on_floating_point_error(spark):
    orders_df = apply_policy(
        spark.createDataFrame([(0.0, 0.0, 50.0, -2.0, "CY")], FORECAST_SCHEMA),
        lit(True),
        BASELINE_POLICY,
    )
    assert orders_df.select("reorder_qty", "safety_stock", "urgency").collect() == [
        (55, 55, "LOW")
    ]


def test_longer_lead_time_increases_reorder_qty(spark):
    forecasts_df = spark.createDataFrame(
        [(5.0, 10.0, 14.0, None, "AX")], FORECAST_SCHEMA
    )
    assert (
        apply_policy(forecasts_df, lit(False), ReorderPolicy(lead_time_days=8))
        .first()
        .reorder_qty
        == 86
    )


def test_skipped_requests_are_reported_with_reason(spark):
    forecasts_df = spark.createDataFrame(
        [(1, day(0), 1.0, 2.0, 3.0, 0.0, "AX"), (2, day(0), 1.0, 2.0, 3.0, None, "AX")],
        f"product_id long, prediction_date date, {FORECAST_SCHEMA}",
    )
    requests = [
        {"endpoint": "recommendation", "product_id": product}
        for product in (1, 2, 3, None)
    ]
    responses_df, skipped_df = process_recommendation_requests(
        make_input_df(spark, "service_requests", requests), forecasts_df
    )
    assert [row.request_id for row in responses_df.collect()] == [1]
    assert dict(skipped_df.select("request_id", "reason").collect()) == {
        2: "no_elasticity",
        3: "no_forecast",
        4: "missing_product_id",
    }
