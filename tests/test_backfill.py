from __future__ import annotations

import pytest

from shelfcast.plans import backfill, layers
from shelfcast.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows
from tests.support.running import fail
from tests.support.tables import day, line, listing, write_source


def sold(
    line_id: int, sale_id: int | str, product_id: int, quantity: int, price: int
) -> dict:
    csv_line = (
        f"{sale_id},0,0,{day(-10)},Arlow,1,1,1,{quantity},{price},0,{product_id},1"
    )
    return {"line_id": line_id, "file_name": "older.csv", "line": csv_line}


def test_backfill_is_idempotent_after_failure_and_reports_impact(
    spark, tmp_path, monkeypatch
):
    source = write_source(
        tmp_path / "source",
        raw_sales=[line(1, price=70, id=1), line(2, price=30, id=2)],
        raw_products=map(listing, (1, 2)),
        # Cases: new ID, duplicate of that ID, existing ID, missing ID, invalid row, its valid version, new product.
        sales_csv=[
            *[
                sold(1, 10, 1, 3, 10),
                sold(2, 10, 1, 5, 10),
                sold(3, 2, 2, 5, 10),
                sold(4, "", 2, 5, 10),
            ],
            *[sold(5, 11, 2, 0, 10), sold(6, 11, 2, 5, 10), sold(7, 12, 3, 1, 500)],
        ],
        products_csv=[
            {"line_id": key, "line": f"0,{key},a,b,c,d,e,f,g,h,1,2,3"}
            for key in (2, 3, 4)
        ],
    )
    output = str(tmp_path / "output")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(backfill, "stage_steps", lambda *_: {"staging": fail})
        backfill.backfill_sales_history(spark, source, output)
    assert Warehouse(spark, output).read(layers.CLEAN_SALES).count() == 2

    report = sorted(backfill.backfill_sales_history(spark, source, output).collect())
    assert report == [
        (1, 1, 2, 1, 2, 2, 100.0, "AX", "CY", 10, 3.0),
        (2, 1, 1, 0, 1, 1, 30.0, "CX", "CX", 0, 0.0),
        (3, 1, 1, 1, 1, 1, 500.0, None, "AX", 0, 0.0),
        (4, 1, 0, 0, 0, 0, None, None, None, None, None),
    ]
    rerun_report = sorted(
        backfill.backfill_sales_history(spark, source, output)
        .drop("previous_class")
        .collect()
    )
    assert rerun_report == [(*row[:7], *row[8:]) for row in report]
    quarantine_df = (
        Warehouse(spark, output)
        .read(backfill.QUARANTINE_TABLES["raw_sales"])
        .select("line_id", "reason")
    )
    assert dict(quarantine_df.collect()) == {4: "no id"} | dict.fromkeys(
        (2, 3, 6), "id already stored"
    )


@pytest.mark.parametrize("overwritten", [False, True])
def test_backfill_stages_incrementally_and_matches_full_rebuild(
    spark, tmp_path, monkeypatch, overwritten
):
    source = write_source(
        tmp_path / "source",
        raw_sales=[
            line(1, id=1),
            line(1, id=2) | {"date_": day(-10)},
            line(2, id=3) | {"date_": day(-10)},
        ],
        raw_products=map(listing, (1, 2, 3)),
        # One line updates an existing product-day and the other inserts a new one.
        sales_csv=[sold(1, 10, 1, 3, 10), sold(2, 11, 3, 5, 10)],
    )
    output = str(tmp_path / "output")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(backfill, "stage_steps", lambda *_: {"staging": fail})
        backfill.backfill_sales_history(spark, source, output)
    interrupted = Warehouse(spark, output)
    if overwritten:
        interrupted.replace(layers.DAILY, interrupted.read(layers.DAILY).limit(0))

    backfill.backfill_sales_history(spark, source, output)
    backfilled = Warehouse(spark, output)
    assert set(interrupted.folders(layers.CLEAN_SALES)) < set(
        backfilled.folders(layers.CLEAN_SALES)
    )
    rebuilt = layers.Layers(
        backfilled, lambda name: backfilled.read(backfill.RAW_TABLES[name])
    )
    assert rebuilt.compute_once(layers.DAILY).count() == 4
    for name in layers.TABLE_DEFINITIONS:
        assert_same_rows(backfilled.read(name), rebuilt[name])
