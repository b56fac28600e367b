"""Streaming jobs produce the same tables regardless of batch boundaries, arrival order and restarts."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.catalog import has_sql_query, jobs
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming import order_lines, sink
from shelfcast.streaming.sink import StreamTrigger
from tests.support.compare import assert_same_rows, read_input_table, run_reference_sql
from tests.support.running import fail
from tests.support.tables import (
    add_input_file,
    make_arrow_table,
    line,
    make_edge_case_tables,
)

STREAMED_TABLES = {
    "stream_stage_sales": "raw_sales",
    "stream_city_weekly_demand": "raw_sales",
    "stream_product_state": "raw_sales",
    "stream_sales_daily": "sales_feed",
    "stream_demand_alerts": "sales_feed",
    "stream_feed_quality": "sales_feed",
    "stream_reorder_requests": "service_requests",
}


@pytest.fixture(scope="module")
def in_pieces(spark, tmp_path_factory):
    """Yield a (result, warehouse) future per stream, run on three batches in reverse order with a restart after the first."""
    tables = {
        name: make_arrow_table(name, rows)
        for name, rows in make_edge_case_tables().items()
    }
    root = tmp_path_factory.mktemp("streams")
    jobs_by_name = jobs()

    def run_stream(name: str):
        source = str(root / name / "source")
        output = str(root / name / "output")
        streamed_table = STREAMED_TABLES[name]
        for static_table in tables.keys() - {streamed_table}:
            add_input_file(source, static_table, tables[static_table])
        batch_size = len(tables[streamed_table]) // 3
        add_input_file(source, streamed_table, tables[streamed_table][2 * batch_size :])
        jobs_by_name[name](spark, source, output)
        add_input_file(
            source, streamed_table, tables[streamed_table][batch_size : 2 * batch_size]
        )
        add_input_file(source, streamed_table, tables[streamed_table][:batch_size])
        return jobs_by_name[name](
            spark, source, output, StreamTrigger(files_per_batch=1)
        ), Warehouse(spark, output)

    with ThreadPoolExecutor(len(STREAMED_TABLES)) as pool:
        yield {name: pool.submit(run_stream, name) for name in STREAMED_TABLES}


@pytest.mark.parametrize(
    "name", [name for name in STREAMED_TABLES if has_sql_query(name)]
)
def test_result_is_independent_of_batching_arrival_order_and_restarts(
    in_pieces, odd_source, name
):
    result_df, _ = in_pieces[name].result()
    assert_same_rows(result_df, run_reference_sql(name, odd_source))


def test_every_input_line_is_staged_or_quarantined(in_pieces, odd_source):
    staged_df, warehouse = in_pieces["stream_stage_sales"].result()
    ids_df = staged_df.select("id").union(
        warehouse.read(order_lines.INVALID_LINES).select("id")
    )
    assert_same_rows(ids_df, read_input_table(odd_source, "raw_sales").select(["id"]))


@pytest.mark.parametrize(
    "name", [name for name, table in STREAMED_TABLES.items() if table == "raw_sales"]
)
def test_replaying_published_batch_after_crash_is_idempotent(
    spark, warehouse, odd_source, monkeypatch, name
):
    job = jobs()[name]
    original_publish = sink.publish_batch
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            sink, "publish_batch", lambda *args: fail(original_publish(*args))
        )
        job(spark, odd_source, warehouse.root)
    assert_same_rows(
        job(spark, odd_source, warehouse.root), run_reference_sql(name, odd_source)
    )


def test_running_stream_ingests_new_files(spark, warehouse, tmp_path):
    def wait_for_lines(count: int) -> None:
        deadline = time.monotonic() + 120
        while time.monotonic() < deadline:
            snapshot = Warehouse(spark, warehouse.root)
            if (
                order_lines.STAGED_LINES in snapshot
                and snapshot.read(order_lines.STAGED_LINES).count() == count
            ):
                return
            time.sleep(0.2)
        pytest.fail(f"the stream never reached {count} lines")

    source = str(tmp_path / "source")
    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            order_lines.stream_stage_sales,
            spark,
            source,
            warehouse.root,
            StreamTrigger(interval="1 second"),
        )
        try:
            for count in (1, 2):
                add_input_file(
                    source, "raw_sales", make_arrow_table("raw_sales", [line(id=count)])
                )
                wait_for_lines(count)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert stream_future.result().count() == 2


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    assert order_lines.stream_stage_sales(spark, str(tmp_path)).count() == 0
