from __future__ import annotations

from dataclasses import replace
from itertools import pairwise

import pytest
from shelfcast.plans import build, layers, quality
from shelfcast.plans.inputs import make_source_reader, raw_fingerprint
from shelfcast.plans.steps import run_steps
from shelfcast.sources.warehouse import MissingTableError, Warehouse
from tests.support.compare import assert_same_rows, run_reference_sql
from tests.support.running import fail, settings
from tests.support.tables import line, write_source


def test_failed_job_resumes_at_failed_step_and_completed_job_reruns_all_steps(
    warehouse,
):
    calls = []
    steps = {name: lambda name=name: calls.append(name) for name in "abc"}
    with pytest.raises(RuntimeError):
        run_steps(warehouse, "job", {**steps, "b": fail})
    reopened = Warehouse(warehouse.spark, warehouse.root)
    assert run_steps(reopened, "job", steps) == {"a": 1, "b": 2, "c": 2}
    assert run_steps(reopened, "job", steps) == {"a": 3, "b": 3, "c": 3}
    assert run_steps(reopened, "job", steps, start_at="c") == {"a": 3, "b": 3, "c": 4}
    assert "".join(calls) == "abcabcc"


def test_stage_requires_upstream_tables(warehouse):
    with pytest.raises(MissingTableError, match=layers.DAILY):
        build.run_build(warehouse, fail, start_at="feature")


def test_stage_keeps_all_previous_versions_when_one_table_fails(
    spark, warehouse, odd_source, monkeypatch
):
    run_staging = build.stage_steps(warehouse, make_source_reader(spark, odd_source))[
        "staging"
    ]
    run_staging()
    versions_before = {
        name: warehouse.version(name) for name in build.STAGE_TABLES["staging"]
    }
    monkeypatch.setitem(layers.TABLE_DEFINITIONS, layers.CLEAN_PRODUCTS, fail)
    with pytest.raises(RuntimeError):
        run_staging()
    for instance in (warehouse, Warehouse(spark, warehouse.root)):
        assert {
            name: instance.version(name) for name in versions_before
        } == versions_before


def test_stopped_build_resumes_without_reading_raw_tables(spark, warehouse, odd_source):
    source_reader = make_source_reader(spark, odd_source)
    with pytest.raises(build.BuildStopped):
        build.run_build(warehouse, source_reader, stop_before=layers.FEATURES)
    restarted = Warehouse(spark, warehouse.root)
    assert layers.SEGMENTS not in restarted
    committed_versions = {
        name: restarted.version(name) for name in restarted.table_names()
    }

    build.run_build(restarted, fail)
    assert {
        name: restarted.version(name) for name in committed_versions
    } == committed_versions
    assert_same_rows(
        restarted.read(layers.FEATURES), run_reference_sql("ml_features", odd_source)
    )
    assert_same_rows(
        restarted.read(layers.GEO_INDEX),
        run_reference_sql("geo_demand_index", odd_source),
    )


def test_reconciliation_reports_date_with_missing_rows(spark, warehouse, odd_source):
    quality.layer_reconciliation(spark, odd_source, warehouse.root)
    corrupted = Warehouse(spark, warehouse.root)
    corrupted.replace(
        layers.DAILY,
        corrupted.read(layers.DAILY).where(
            "sale_date != '2022-12-01' OR product_id != 1"
        ),
    )
    quality.reconcile_layers(
        corrupted, make_source_reader(spark, odd_source)("raw_sales")
    )
    assert [
        str(row.sale_date) for row in corrupted.read("report.unbalanced_days").collect()
    ] == ["2022-12-01"]


def test_stopped_build_restarts_from_scratch_when_source_changes(
    spark, warehouse, tmp_path
):
    old_source, new_source = (
        write_source(tmp_path / f"{n} lines", raw_sales=[line()] * n) for n in (1, 3)
    )
    with pytest.raises(build.BuildStopped):
        build.run_build(
            warehouse,
            make_source_reader(spark, old_source),
            None,
            layers.DAILY,
            raw_fingerprint(spark, old_source),
        )
    inventory_df = build.build_all_layers(spark, new_source, warehouse.root)
    assert inventory_df.where("table_name = 'sales_cleaned'").first().row_count == 3


def test_clustered_files_are_sorted_and_range_partitioned(spark, warehouse, odd_source):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        row_locations = build.cluster_layer_tables(
            spark, odd_source, warehouse.root
        ).toPandas()
    for _, table in row_locations.sort_values("file_row").groupby("table_name"):
        keys_per_file = [
            list(zip(rows["product_id"], rows["sale_date"]))
            for _, rows in table.groupby("file_name")
        ]
        assert len(keys_per_file) > 1 and all(
            keys == sorted(keys) for keys in keys_per_file
        )
        assert all(
            prev_keys[-1] <= next_keys[0]
            for prev_keys, next_keys in pairwise(sorted(keys_per_file))
        )
        assert table["file_row"].equals(table.groupby("file_name").cumcount())
    assert row_locations["table_name"].value_counts()["sales_cleaned"] == len(
        run_reference_sql("stage_sales", odd_source)
    )
    assert_same_rows(
        Warehouse(spark, warehouse.root).read(layers.FEATURES),
        run_reference_sql("ml_features", odd_source),
    )
