"""Streaming jobs for the sales change feed, in which a line may be corrected, moved, cancelled or redelivered."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.staging import INVALID_LINE, VALID_LINE
from shelfcast.plans.layers import Layers
from shelfcast.plans.merge import merge_lines
from shelfcast.plans.replenishment import BASELINE_FORECAST, publish_baseline_forecast
from shelfcast.sources.layout import Layout
from shelfcast.sources.readers import stream_table
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.sink import (
    AVAILABLE_NOW,
    StreamTrigger,
    add_to_totals,
    deduplicate_batch,
    run_stream,
)

LIVE_TOTALS = "live.sales_daily"
ALERT_TOTALS = "live.alert_totals"
ALERTS = "live.demand_alerts"
SEEN_CHANGES = "live.feed_changes"
FEED_QUALITY = "live.feed_quality"

_PRODUCT_DAY_KEYS = ["product_id", "sale_date"]
_HOUR_KEYS = ["received_date", "received_hour"]
_CHANGE_FAILURE_CONDITIONS = {
    "missing_id": "id IS NULL",
    "late": "datediff(to_date(received_at), date_) > 1",
    "invalid": INVALID_LINE,
}


def stream_sales_daily(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain live totals per product and day, retracting superseded versions of each line."""
    warehouse = Warehouse(spark, output)
    feed = stream_table(spark, source, "sales_feed", pace.files_per_batch)
    run_stream(
        feed,
        warehouse,
        "sales_daily",
        partial(_update_totals, warehouse, LIVE_TOTALS),
        pace,
    )
    return warehouse.read(LIVE_TOTALS)


def stream_demand_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Keep an alert active while a product's live daily demand exceeds its q90 baseline forecast."""
    layers = Layers.open(spark, source, output)
    warehouse = layers.warehouse
    if BASELINE_FORECAST not in warehouse:
        publish_baseline_forecast(layers)

    def update_alerts(batch: DataFrame) -> None:
        totals = _update_totals(warehouse, ALERT_TOTALS, batch)
        alerts = (
            totals.join(warehouse.read(BASELINE_FORECAST), "product_id")
            .filter("sale_date >= prediction_date AND total_quantity > q90")
            .selectExpr(
                *_PRODUCT_DAY_KEYS,
                "total_quantity",
                "q90",
                "total_quantity - q90 AS excess",
            )
        )
        warehouse.upsert(
            ALERTS,
            alerts,
            _PRODUCT_DAY_KEYS,
            Layout(weeks_of="sale_date"),
            clear=totals,
        )

    feed = stream_table(spark, source, "sales_feed", pace.files_per_batch)
    run_stream(feed, warehouse, "demand_alerts", update_alerts, pace)
    return warehouse.read(ALERTS)


def stream_feed_quality(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Count the feed's deliveries, redeliveries and data quality failures by the hour they were first received."""
    warehouse = Warehouse(spark, output)
    deliveries = stream_table(
        spark, source, "sales_feed", pace.files_per_batch
    ).selectExpr(
        "change_id",
        "to_date(received_at) AS received_date",
        "hour(received_at) AS received_hour",
        *[
            f"{condition} AS {check}"
            for check, condition in _CHANGE_FAILURE_CONDITIONS.items()
        ],
    )

    def update_quality_metrics(batch: DataFrame) -> None:
        new_changes = warehouse.append(
            SEEN_CHANGES, deduplicate_batch(warehouse, SEEN_CHANGES, batch, "change_id")
        )
        # Count every row as a redelivery, then subtract one for each new change.
        delivery_deltas = batch.selectExpr(
            *_HOUR_KEYS, "1L AS deliveries", "0L AS changes", "1L AS redeliveries"
        )
        failure_exprs = [
            f"bigint({check}) AS {check}_changes"
            for check in _CHANGE_FAILURE_CONDITIONS
        ]
        change_deltas = new_changes.selectExpr(
            *_HOUR_KEYS, "1L AS changes", "-1L AS redeliveries", *failure_exprs
        )
        deltas = delivery_deltas.unionByName(change_deltas, allowMissingColumns=True)
        add_to_totals(warehouse, FEED_QUALITY, deltas, _HOUR_KEYS, "received_date")

    run_stream(deliveries, warehouse, "feed_quality", update_quality_metrics, pace)
    return warehouse.read(FEED_QUALITY)


def _update_totals(warehouse: Warehouse, table: str, batch: DataFrame) -> DataFrame:
    """Add the batch's new line versions, subtract the versions they replace, and return the changed totals."""
    merge_result = merge_lines(warehouse, f"{table}_lines", batch)
    deltas = _to_signed_deltas(merge_result.added, 1).unionByName(
        _to_signed_deltas(merge_result.replaced, -1)
    )
    return add_to_totals(warehouse, table, deltas, _PRODUCT_DAY_KEYS, "sale_date")


def _to_signed_deltas(lines: DataFrame, sign: int) -> DataFrame:
    return lines.filter(VALID_LINE).selectExpr(
        "product_id",
        "date_ AS sale_date",
        f"{sign}L AS line_count",
        f"{sign}L * procured_quantity AS total_quantity",
        f"CAST({sign} * procured_quantity * unit_selling_price AS decimal(28,2)) AS revenue",
        f"CAST({sign} * coalesce(total_discount_amount, 0) AS decimal(28,2)) AS total_discount",
    )
