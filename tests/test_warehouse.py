from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfcast import session
from shelfcast.operators import joins
from shelfcast.sources import layout as layout_module
from shelfcast.sources import warehouse as warehouse_module
from shelfcast.sources.layout import Layout
from shelfcast.sources.warehouse import MissingTableError, Warehouse
from tests.support.running import fail

TABLE = "core.stock"


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, "key int, value string").coalesce(
        1
    )


def read_published_rows(warehouse: Warehouse) -> dict:
    rows = Warehouse(warehouse.spark, warehouse.root).read(TABLE).collect()
    assert len(dict(rows)) == len(rows)
    return dict(rows)


def test_replace_preserves_snapshot_for_existing_reader(warehouse, pairs):
    snapshot_df = warehouse.replace(TABLE, pairs((1, "old")))
    old_folders = warehouse.folders(TABLE)
    warehouse.replace(TABLE, pairs((2, "new")))
    assert (dict(snapshot_df.collect()), read_published_rows(warehouse)) == (
        {1: "old"},
        {2: "new"},
    )
    assert warehouse.superseded_folders(TABLE) == old_folders


def test_transaction_is_isolated_until_commit_and_rolls_back_on_failure(
    warehouse, pairs
):
    warehouse.replace(TABLE, pairs((1, "old")))
    with pytest.raises(RuntimeError), warehouse.transaction():
        warehouse.append(TABLE, pairs((2, "new")))
        warehouse.set_note("progress", 1)
        assert (warehouse.read(TABLE).count(), read_published_rows(warehouse)) == (
            2,
            {1: "old"},
        )
        fail()
    assert (
        warehouse.read(TABLE).count(),
        warehouse.note("progress"),
        read_published_rows(warehouse),
    ) == (1, None, {1: "old"})


@pytest.mark.parametrize("layout", [Layout(), Layout(ranges_of="key", range_width=2)])
def test_upsert_inserts_updates_and_deletes(warehouse, pairs, layout):
    warehouse.replace(TABLE, pairs((1, "a"), (2, "b"), (3, "c"), (None, "d")), layout)
    warehouse.upsert(
        TABLE, pairs((1, "e"), (None, "f")), ["key"], clear=pairs((2, ""), (1, ""))
    )
    assert read_published_rows(warehouse) == {1: "e", 3: "c", None: "f"}
    warehouse.upsert(
        TABLE, pairs((2, "g"), (-4, "h")), ["key"], clear=pairs((None, ""))
    )
    warehouse.compact(TABLE)
    assert read_published_rows(warehouse) == {1: "e", 2: "g", 3: "c", -4: "h"}
    assert not set(warehouse.folders(TABLE)) & set(warehouse.superseded_folders(TABLE))


@pytest.mark.usefixtures("nothing_is_small")
def test_prepartitioned_rows_are_loaded_and_upserted_without_full_shuffle(
    spark, warehouse, monkeypatch
):
    def gathered_spy(layout, df):
        shuffled_row_counts.append(df.count())
        return original_gathered(layout, df)

    shuffled_row_counts = []
    original_gathered = Layout.gathered
    monkeypatch.setattr(Layout, "gathered", gathered_spy)
    monkeypatch.setattr(layout_module, "MIN_FILE_ROWS", 100)
    monkeypatch.setattr(joins, "SIEVE_ROWS", 1)
    initial_df = spark.range(0, 3_000, 1, 2).selectExpr(
        "nullif(id, 0) AS key", "'old' AS value"
    )
    updates_df = spark.range(0, 3_200, 100).selectExpr(
        "nullif(id, 0) AS key", "'new' AS value"
    )
    warehouse.replace(TABLE, initial_df, Layout("key", range_width=1_000))
    warehouse.upsert(TABLE, updates_df, ["key"], delete_where="key <=> 100")
    expected = dict(initial_df.collect()) | dict(updates_df.collect())
    assert read_published_rows(warehouse) == {
        key: value for key, value in expected.items() if key != 100
    }
    assert updates_df.count() < sum(shuffled_row_counts) < 300


@pytest.mark.usefixtures("nothing_is_small")
def test_rows_are_repartitioned_to_avoid_small_files(spark, warehouse):
    df = spark.range(0, 3_000, 1, 8).selectExpr("id * 7 % 3000 AS key")
    assert (
        len(warehouse.replace(TABLE, df, Layout("key", range_width=1_000)).inputFiles())
        == 3
    )


def test_sparse_ids_do_not_overpartition_table(spark, warehouse):
    warehouse.replace(
        TABLE,
        spark.range(5_000).selectExpr("xxhash64(id) AS key"),
        Layout("key", range_width=1_000),
    )
    assert 2 <= len(warehouse.folders(TABLE)) <= 10


def test_small_appends_are_compacted(warehouse, pairs, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_SMALL_PARTS", 3)
    appended_batches = [
        warehouse.append(TABLE, pairs((key, "a"))).collect() for key in range(4)
    ]
    assert appended_batches == [[(key, "a")] for key in range(4)]
    assert (read_published_rows(warehouse), len(warehouse.folders(TABLE))) == (
        dict.fromkeys(range(4), "a"),
        2,
    )


def test_concurrent_writer_cannot_overwrite_commit(warehouse, pairs):
    concurrent_writer = Warehouse(warehouse.spark, warehouse.root)
    warehouse.replace(TABLE, pairs((1, "first")))
    with pytest.raises(FileExistsError):
        concurrent_writer.replace(TABLE, pairs((1, "second")))
    assert read_published_rows(warehouse) == {1: "first"}


def test_missing_table_and_schema_mismatch_raise_errors(spark, warehouse, pairs):
    with pytest.raises(MissingTableError, match=TABLE):
        warehouse.read(TABLE)
    warehouse.append(TABLE, pairs((1, "a")))
    with pytest.raises(ValueError, match="columns"):
        warehouse.append(TABLE, spark.range(1))


def test_report_is_written_as_csv_with_header(warehouse, pairs):
    warehouse.write_report("stock", pairs((1, "a,b")))
    [path] = Path(*warehouse.folders("report.stock")).glob("*.csv")
    assert path.read_text().splitlines() == ["key,value", '1,"a,b"']


def test_warehouse_root_defaults_to_session_checkpoint_directory(spark):
    assert Warehouse(spark).root.startswith(spark.conf.get(session.CHECKPOINT_SETTING))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_directory(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.get_shared_folder(cluster_session)
