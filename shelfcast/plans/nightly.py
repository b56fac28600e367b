"""Nightly pipeline, from change log ingestion to published recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.demand import QUANTILE_BOOSTING
from shelfcast.models.settings import TreeSettings
from shelfcast.plans import merge
from shelfcast.plans.build import stage_steps
from shelfcast.plans.forecasting import evaluate_saved_models, save_models
from shelfcast.plans.inputs import make_warehouse_reader
from shelfcast.plans.layers import Layers
from shelfcast.plans.pricing import save_elasticities
from shelfcast.plans.replenishment import RECOMMENDATIONS, publish_recommendations
from shelfcast.plans.steps import run_steps
from shelfcast.sources.readers import read_table, source_fingerprint
from shelfcast.sources.warehouse import Warehouse


def nightly_replenishment_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: TreeSettings = QUANTILE_BOOSTING,
) -> DataFrame:
    """Merge the change logs, rebuild the layers, retrain the models and publish recommendations.

    The previous recommendations stay published until every step succeeds. A restart skips completed steps unless input
    files were added or modified, in which case all steps rerun so that no order is based on stale sales data.
    """
    warehouse = Warehouse(spark, output)
    layers = Layers.built(warehouse, make_warehouse_reader(warehouse))

    def merge_change_logs() -> None:
        merge.load_lines(warehouse, source)
        merge.load_master(warehouse, source)
        merge.apply_feed(warehouse, read_table(spark, source, "sales_feed"))
        merge.apply_product_updates(
            warehouse, read_table(spark, source, "product_updates")
        )

    steps = {
        "merge": merge_change_logs,
        **stage_steps(warehouse, layers.raw),
        "demand models": lambda: save_models(layers, settings),
        "evaluation": lambda: evaluate_saved_models(layers),
        "elasticity models": lambda: save_elasticities(layers),
        "publication": lambda: publish_recommendations(layers),
    }
    fingerprint = source_fingerprint(
        spark, source, "raw_sales", "raw_products", "sales_feed", "product_updates"
    )
    run_steps(warehouse, "nightly", steps, inputs=fingerprint)
    return warehouse.read(RECOMMENDATIONS)
