"""Tests for the CLI commands, in typical workflow order."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shelfcast.cli import main
from shelfcast.sources.readers import read_table
from shelfcast.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, read_input_table, run_reference_sql
from tests.support.running import fail


@pytest.fixture
def shelfcast(warehouse):
    """Provide a function that runs a command on the test warehouse, checks its exit status and reopens the warehouse."""

    def run(*args: str, status: int = 0) -> Warehouse:
        assert main([*args, "--output", warehouse.root]) == status
        return Warehouse(warehouse.spark, warehouse.root)

    return run


def test_jobs_command_lists_job_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert "stage_sales: Store the valid order lines" in capsys.readouterr().out


def test_commands_fail_on_missing_inputs(shelfcast, tmp_path):
    shelfcast("build", "--source", str(tmp_path / "nowhere"), status=1)
    shelfcast("build", "--start-at", "feature", status=1)
    assert shelfcast("train-demand", status=1).table_names() == []


def test_run_command_writes_analysis_result(shelfcast, odd_source):
    result_df = shelfcast("run", "demand_by_discount", "--source", odd_source).read(
        "analysis.demand_by_discount"
    )
    assert_same_rows(result_df, run_reference_sql("demand_by_discount", odd_source))


def test_serve_requires_saved_models(shelfcast, odd_source, tmp_path, caplog):
    shelfcast(
        "serve",
        "--source",
        odd_source,
        "--models",
        str(tmp_path / "untrained"),
        status=1,
    )
    assert "has no table model.demand" in caplog.text


def test_copy_table_copies_database_table_and_refuses_overwrite(
    spark, shelfcast, odd_source, tmp_path, monkeypatch
):
    # Dummy credentials for the test.
    (tmp_path / "login").write_text("user=planner\npassword=a=b\n")

    def fake_read_database_table(_spark, name, _url, _table, _connections, properties):
        assert properties == {"user": "planner", "password": "a=b"}
        return read_table(spark, odd_source, name)

    monkeypatch.setattr("shelfcast.cli.read_database_table", fake_read_database_table)
    args = [
        "raw_products",
        "--url",
        "jdbc:made-up",
        "--table",
        "items",
        "--properties",
        str(tmp_path / "login"),
    ]
    output_root = shelfcast("copy-table", *args).root
    shelfcast("copy-table", *args, status=1)
    assert_same_rows(
        read_input_table(output_root, "raw_products"),
        read_input_table(odd_source, "raw_products"),
    )
