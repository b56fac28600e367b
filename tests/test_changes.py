"""Tests that change logs applied incrementally, replayed or retried match a full rebuild from the merged tables."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast.operators.features import (
    build_feature_table,
    build_range_partitioned_features,
)
from shelfcast.plans import layers
from shelfcast.session import checkpoint_dataframe
from shelfcast.sources.layout import Layout
from shelfcast.sources.readers import read_table
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming import feed, order_lines
from tests.support.compare import assert_same_rows
from tests.support.running import fail, settings
from tests.support.tables import add_input_file, make_arrow_table, line, write_source


def test_features_are_range_partitioned_by_product(spark, odd_source):
    tables = layers.Layers.open(spark, odd_source)
    tables.store(layers.DAILY, layers.SEGMENTS)
    inputs = tables[layers.DAILY], tables.master(), tables[layers.SEGMENTS]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        features_df = checkpoint_dataframe(
            build_range_partitioned_features(*inputs).selectExpr(
                "*", "spark_partition_id() AS task"
            )
        )
    assert_same_rows(features_df.drop("task"), build_feature_table(*inputs))
    partition_ids = [
        partition_id
        for _, partition_id in sorted(
            features_df.select("product_id", "task").collect()
        )
    ]
    assert partition_ids == sorted(partition_ids) and len(set(partition_ids)) > 1


@pytest.mark.parametrize(
    ("job", "first", "later"),
    [
        (feed.stream_sales_daily, "sales_feed", "sales_feed"),
        (order_lines.stream_product_state, "raw_sales", "raw_sales"),
    ],
)
def test_change_reads_and_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch, job, first, later
):
    monkeypatch.setattr(
        Layout, "fitted_to", lambda layout, _: replace(layout, range_width=10)
    )
    lines = [
        line(10 * week, on=7 * week, id=10 * week, change_id=week) for week in range(3)
    ]
    source = write_source(tmp_path / "source", **{first: lines})
    output = str(tmp_path / "output")

    def list_partitions() -> set[str]:
        warehouse = Warehouse(spark, output)
        return {
            path
            for name in warehouse.table_names()
            for path in warehouse.folders(name)
            if "=" in path
        }

    job(spark, source, output)
    unaffected = {
        path
        for path in list_partitions()
        if 0 not in pq.read_table(path)["product_id"].to_pylist()
    }
    for file in (file for path in unaffected for file in Path(path).glob("*.parquet")):
        file.write_text("Damage made up for the test, on which any read fails.")
    affected = list_partitions() - unaffected

    add_input_file(
        source,
        later,
        make_arrow_table(later, [lines[0] | {"procured_quantity": 9, "change_id": 99}]),
    )
    job(spark, source, output)
    assert (
        len(unaffected) == 2 * len(affected) > 0
        and unaffected < list_partitions()
        and not affected & list_partitions()
    )
