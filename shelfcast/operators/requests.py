"""Batch processing of planner requests. Many requests may target the same product, so the joins handle key skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from shelfcast.operators.joins import skew_join
from shelfcast.operators.replenishment import (
    DEFAULT_POLICY,
    RECOMMENDATION_COLUMNS,
    ReorderPolicy,
    apply_policy,
    round_demand_columns,
)


def get_endpoint_requests(
    requests: DataFrame, endpoint: str, *argument_columns: str
) -> DataFrame:
    """Return the endpoint's requests with retries deduplicated. A null ``upcoming_discount`` defaults to false."""
    return (
        requests.filter(col("endpoint") == endpoint)
        .fillna(False, ["upcoming_discount"])
        .select("request_id", *argument_columns)
        .distinct()
    )


def answer(requests: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join ``get_endpoint_requests`` output to ``lookup`` on their shared columns and add a ``found`` flag."""
    join_keys = [name for name in requests.columns if name in lookup.columns]
    value_columns = [name for name in lookup.columns if name not in join_keys]
    joined = skew_join(
        requests, lookup.withColumn("found", lit(True)), join_keys, "left"
    )
    return joined.select(
        *requests.columns, *value_columns, isnotnull("found").alias("found")
    )


def process_recommendation_requests(
    requests: DataFrame, forecasts: DataFrame, policy: ReorderPolicy = DEFAULT_POLICY
) -> tuple[DataFrame, DataFrame]:
    """Return recommendations based on each request's discount flag, and the skipped requests with their ``reason``."""
    skip_reason = (
        when(isnull("product_id"), "missing_product_id")
        .when(~col("found"), "no_forecast")
        .when(isnull("price_elasticity"), "no_elasticity")
    )
    endpoint_requests = get_endpoint_requests(
        requests, "recommendation", "product_id", "upcoming_discount"
    )
    joined = answer(endpoint_requests, forecasts).withColumn("reason", skip_reason)
    responses = round_demand_columns(
        apply_policy(joined.filter("reason IS NULL"), col("upcoming_discount"), policy)
    )
    return (
        responses.select("request_id", "upcoming_discount", *RECOMMENDATION_COLUMNS),
        joined.filter("reason IS NOT NULL").select(
            *endpoint_requests.columns, "reason"
        ),
    )
