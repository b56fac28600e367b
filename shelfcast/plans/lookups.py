"""Jobs that serve a table of planner requests in a single batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.demand import QUANTILE_BOOSTING
from shelfcast.models.settings import TreeSettings
from shelfcast.operators.features import SEGMENT_COLUMNS
from shelfcast.operators.requests import (
    answer,
    process_recommendation_requests,
    get_endpoint_requests,
)
from shelfcast.plans.forecasting import (
    FORECAST,
    publish_forecast,
    trained_layers,
    with_models,
)
from shelfcast.plans.layers import DAILY, FEATURES, Layers
from shelfcast.plans.pricing import ELASTICITY_MODELS, ensure_elasticities
from shelfcast.plans.replenishment import policy_inputs
from shelfcast.session import materialized
from shelfcast.sources.warehouse import Warehouse

SKIPPED_REQUESTS = "quarantine.recommendation_requests"


def segment_lookup(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Serve product segment requests."""
    layers = Layers.open(spark, source, output)
    layers.store(DAILY, FEATURES)
    return serve_segments(layers.warehouse, layers.raw("service_requests"))


def elasticity_lookup(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Serve category price elasticity requests."""
    layers = Layers.open(spark, source, output)
    ensure_elasticities(layers, source)
    return serve_elasticities(layers.warehouse, layers.raw("service_requests"))


def forecast_lookup(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: TreeSettings = QUANTILE_BOOSTING,
) -> DataFrame:
    """Serve product demand forecast requests."""
    layers = with_models(Layers.open(spark, source, output), source, settings)
    publish_forecast(layers)
    return serve_forecasts(layers.warehouse, layers.raw("service_requests"))


def batch_recommendations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: TreeSettings = QUANTILE_BOOSTING,
) -> DataFrame:
    """Serve recommendation requests. Requests that cannot be served are quarantined with a reason."""
    layers = trained_layers(spark, source, output, settings)
    ensure_elasticities(layers, source)
    return serve_recommendations(layers, layers.raw("service_requests"))


def serve_segments(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    # All feature rows for a product share the same segment, so distinct() returns one row per product.
    segments = (
        warehouse.read(FEATURES).select("product_id", *SEGMENT_COLUMNS).distinct()
    )
    return warehouse.replace(
        "answer.segments",
        answer(get_endpoint_requests(requests, "segment", "product_id"), segments),
    )


def serve_elasticities(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    models = warehouse.read(ELASTICITY_MODELS)
    elasticities = models.selectExpr(
        "l1_category_id AS category_id", "price_elasticity AS elasticity"
    )
    return warehouse.replace(
        "answer.elasticities",
        answer(
            get_endpoint_requests(requests, "elasticity", "category_id"), elasticities
        ),
    )


def serve_forecasts(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    forecast_requests = get_endpoint_requests(requests, "forecast", "product_id")
    return warehouse.replace(
        "answer.forecasts", answer(forecast_requests, warehouse.read(FORECAST))
    )


def serve_recommendations(layers: Layers, requests: DataFrame) -> DataFrame:
    responses, skipped = process_recommendation_requests(
        requests, materialized(policy_inputs(layers))
    )
    with layers.warehouse.transaction():
        layers.warehouse.replace(SKIPPED_REQUESTS, skipped)
        return layers.warehouse.replace("answer.recommendations", responses)


# Handlers for endpoints that are served directly from a precomputed table.
SIMPLE_LOOKUP_HANDLERS = {
    "forecast": serve_forecasts,
    "elasticity": serve_elasticities,
    "segment": serve_segments,
}
