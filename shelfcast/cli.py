"""Command-line interface: ``python -m shelfcast COMMAND``. Exits with status 1 on the first failure."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfcast.catalog import jobs
from shelfcast.models.demand import QUANTILE_BOOSTING
from shelfcast.models.elasticity import label_report
from shelfcast.operators.replenishment import DEFAULT_POLICY, ReorderPolicy
from shelfcast.plans import (
    build,
    forecasting,
    ingest,
    lookups,
    nightly,
    pricing,
    quality,
    replenishment,
    serving,
)
from shelfcast.plans.inputs import (
    InputReader,
    make_source_reader,
    raw_fingerprint,
    stored_fingerprint,
    make_warehouse_reader,
)
from shelfcast.plans.layers import Layers
from shelfcast.session import build_session
from shelfcast.sources.csv_export import read_lines
from shelfcast.sources.readers import read_database_table, read_table, table_path
from shelfcast.sources.schemas import TABLE_SCHEMAS
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.sink import StreamTrigger

logger = logging.getLogger(__name__)

Command = Callable[[Warehouse, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    if options.command == "jobs":
        for name, job in jobs().items():
            print(f"{name}: {_docstring_summary(job)}")
        return 0
    try:
        spark = SparkSession.getActiveSession() or build_session(options.master)
        result = options.run(Warehouse(spark, options.output), options)
        if result is not None:
            result.show(options.rows, truncate=40)
    except Exception:
        logger.exception("%s failed", options.command)
        return 1
    return 0


def _run(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Run a single job end to end on the input tables."""
    job = jobs()[options.job]
    job_kwargs = {}
    if options.upcoming_discount:
        job_kwargs["upcoming_discount"] = True
    if options.rounds is not None:
        job_kwargs["settings"] = replace(QUANTILE_BOOSTING, rounds=options.rounds)
    if options.every or options.files_per_batch:
        job_kwargs["pace"] = StreamTrigger(options.files_per_batch, options.every)
    if "output" in inspect.signature(job).parameters:
        return job(warehouse.spark, options.source, warehouse.root, **job_kwargs)
    return warehouse.replace(
        f"analysis.{options.job}", job(warehouse.spark, options.source, **job_kwargs)
    )


def _copy_table(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Copy an input table from a JDBC database to a directory that can be used as a source."""
    lines = (
        Path(options.properties).read_text().splitlines() if options.properties else []
    )
    properties = dict(line.split("=", 1) for line in lines if "=" in line)
    spark = warehouse.spark
    df = read_database_table(
        spark, options.name, options.url, options.table, options.connections, properties
    )
    df.write.parquet(table_path(warehouse.root, options.name))
    return read_table(spark, warehouse.root, options.name)


def _load(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Load order lines or product master data from CSV files."""
    loader = ingest.load_sales if options.export == "sales" else ingest.load_products
    return loader(warehouse, read_lines(warehouse.spark, options.path))


def _build(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Build the staging, core and feature tables, resuming an interrupted build unless its inputs changed."""
    fingerprint = (
        raw_fingerprint(warehouse.spark, options.source)
        if options.source
        else stored_fingerprint(warehouse)
    )
    build.run_build(
        warehouse,
        _load_inputs(warehouse, options),
        options.start_at,
        inputs=fingerprint,
    )
    return build.summarize_layer_tables(warehouse)


def _reconcile(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Show the days on which the warehouse layers do not reconcile with the raw order lines."""
    return quality.reconcile_layers(
        warehouse, _load_inputs(warehouse, options)("raw_sales")
    ).filter("NOT balanced")


def _train_demand(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Train, save and evaluate the demand models on the stored feature table."""
    layers = _load_built_layers(warehouse, options)
    forecasting.save_models(layers, replace(QUANTILE_BOOSTING, rounds=options.rounds))
    return forecasting.evaluate_saved_models(layers)


def _train_elasticity(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Fit and save the elasticity models on the stored feature table."""
    return label_report(
        pricing.save_elasticities(_load_built_layers(warehouse, options))
    )


def _forecast(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Publish every product's forecast from the saved models."""
    return forecasting.publish_forecast(_load_built_layers(warehouse, options))


def _recommend(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Publish every product's reorder recommendation from the saved models."""
    policy = ReorderPolicy(lead_time_days=options.lead_time_days)
    return replenishment.publish_recommendations(
        _load_built_layers(warehouse, options), options.upcoming_discount, policy
    )


def _serve(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Refresh the features from the change logs and publish recommendations using previously saved models."""
    return serving.serve_refreshed(
        warehouse, options.source, Warehouse(warehouse.spark, options.models)
    )


def _answer_request(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Serve the requests for one endpoint from the stored tables and saved models."""
    requests = read_table(warehouse.spark, options.requests, "service_requests")
    if options.endpoint == "recommendation":
        return lookups.serve_recommendations(
            _load_built_layers(warehouse, options), requests
        )
    return lookups.SIMPLE_LOOKUP_HANDLERS[options.endpoint](warehouse, requests)


def _nightly(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Merge the change logs, rebuild, retrain and publish, resuming any interrupted run."""
    settings = replace(QUANTILE_BOOSTING, rounds=options.rounds)
    return nightly.nightly_replenishment_run(
        warehouse.spark, options.source, warehouse.root, settings
    )


def _show(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Show rows of a stored table."""
    return warehouse.read(options.table).filter(options.where)


def _compact(warehouse: Warehouse, options: Namespace) -> None:
    """Compact a table's accumulated writes into a single write."""
    warehouse.compact(options.table)


def _tables(warehouse: Warehouse, options: Namespace) -> None:
    """List the stored tables and their directories."""
    for name in warehouse.table_names():
        print(
            name,
            *(
                warehouse.superseded_folders
                if options.superseded
                else warehouse.folders
            )(name),
        )


def _load_inputs(warehouse: Warehouse, options: Namespace) -> InputReader:
    return (
        make_source_reader(warehouse.spark, options.source)
        if options.source
        else make_warehouse_reader(warehouse)
    )


def _load_built_layers(warehouse: Warehouse, options: Namespace) -> Layers:
    return Layers.built(warehouse, _load_inputs(warehouse, options))


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="shelfcast",
        description="Retail demand forecasting and replenishment on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="List the jobs that 'run' takes.")

    def add_command(
        name: str, handler: Command, needs_source: bool | None = None
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(handler),
            description=_docstring_summary(handler),
        )
        subparser.set_defaults(run=handler, source=None)
        if needs_source is not None:
            help_suffix = (
                ""
                if needs_source
                else "; by default the merged or loaded tables in the warehouse"
            )
            subparser.add_argument(
                "--source",
                required=needs_source,
                help=f"folder of input tables{help_suffix}",
            )
        subparser.add_argument("--output", required=True, help="warehouse folder")
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="number of result rows to print"
        )
        return subparser

    run_parser = add_command("run", _run, needs_source=True)
    run_parser.add_argument("job", choices=list(jobs()), metavar="JOB")
    run_parser.add_argument(
        "--upcoming-discount", action="store_true", help="for reorder_recommendations"
    )
    run_parser.add_argument(
        "--rounds", type=int, help="trees per demand model, for jobs that train them"
    )
    run_parser.add_argument(
        "--every",
        help="keep a stream running, with a batch at this interval, such as '1 minute'",
    )
    run_parser.add_argument("--files-per-batch", type=int, help="for streams")

    copy_table_parser = add_command("copy-table", _copy_table)
    copy_table_parser.add_argument("name", choices=list(TABLE_SCHEMAS))
    copy_table_parser.add_argument("--url", required=True, help="JDBC URL")
    copy_table_parser.add_argument(
        "--table", required=True, help="the table's name in the database"
    )
    copy_table_parser.add_argument(
        "--properties", help="file of key=value lines, such as user and password"
    )
    copy_table_parser.add_argument("--connections", type=int, default=16)

    load_parser = add_command("load", _load)
    load_parser.add_argument("export", choices=["sales", "products"])
    load_parser.add_argument("path", help="file, folder or pattern")

    add_command("build", _build, needs_source=False).add_argument(
        "--start-at", choices=build.STAGES
    )
    add_command("reconcile", _reconcile, needs_source=False)
    add_command("train-demand", _train_demand).add_argument(
        "--rounds", type=int, default=QUANTILE_BOOSTING.rounds
    )
    add_command("train-elasticity", _train_elasticity)
    add_command("forecast", _forecast, needs_source=False)

    recommend_parser = add_command("recommend", _recommend, needs_source=False)
    recommend_parser.add_argument("--upcoming-discount", action="store_true")
    recommend_parser.add_argument(
        "--lead-time-days", type=int, default=DEFAULT_POLICY.lead_time_days
    )

    add_command("serve", _serve, needs_source=True).add_argument(
        "--models", required=True, help="warehouse with the models"
    )

    answer_parser = add_command("answer", _answer_request, needs_source=False)
    answer_parser.add_argument(
        "endpoint", choices=[*lookups.SIMPLE_LOOKUP_HANDLERS, "recommendation"]
    )
    answer_parser.add_argument(
        "--requests", required=True, help="folder that holds service_requests.parquet"
    )

    add_command("nightly", _nightly, needs_source=True).add_argument(
        "--rounds", type=int, default=QUANTILE_BOOSTING.rounds
    )

    show_parser = add_command("show", _show)
    show_parser.add_argument("table", help="such as serving.recommendations")
    show_parser.add_argument("--where", default="true", help="SQL condition")
    add_command("compact", _compact).add_argument("table")
    add_command("tables", _tables).add_argument(
        "--superseded", action="store_true", help="list the folders no longer in use"
    )
    return parser
