"""Streaming job that responds to planners' reorder requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.requests import answer, get_endpoint_requests
from shelfcast.plans.layers import Layers
from shelfcast.plans.replenishment import BASELINE_PLAN, publish_baseline_plan
from shelfcast.sources.readers import stream_table
from shelfcast.streaming.sink import (
    AVAILABLE_NOW,
    StreamTrigger,
    deduplicate_batch,
    run_stream,
)

RESPONSES_TABLE = "answer.reorder_requests"

_REQUEST_ARGUMENTS = ["product_id", "upcoming_discount"]
_ORDER_COLUMNS = ["reorder_qty", "safety_stock", "urgency"]


def stream_reorder_requests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trigger: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Respond to each incoming recommendation request exactly once, using the stored baseline plan."""
    layers = Layers.open(spark, source, output)
    warehouse = layers.warehouse
    plan = (
        warehouse.read(BASELINE_PLAN)
        if BASELINE_PLAN in warehouse
        else publish_baseline_plan(layers)
    )

    def process_batch(batch: DataFrame) -> None:
        new_requests = deduplicate_batch(
            warehouse,
            RESPONSES_TABLE,
            get_endpoint_requests(batch, "recommendation", *_REQUEST_ARGUMENTS),
            "request_id",
        )
        responses = answer(
            new_requests, plan.select(*_REQUEST_ARGUMENTS, *_ORDER_COLUMNS)
        )
        warehouse.append(
            RESPONSES_TABLE,
            responses.select(*new_requests.columns, "found", *_ORDER_COLUMNS),
        )

    requests = stream_table(spark, source, "service_requests", trigger.files_per_batch)
    run_stream(requests, warehouse, "reorder_requests", process_batch, trigger)
    return warehouse.read(RESPONSES_TABLE)
