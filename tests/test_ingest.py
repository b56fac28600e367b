from __future__ import annotations

import pytest
from pyspark.sql import DataFrameReader
from shelfcast.sources.csv_export import (
    PRODUCTS_EXPORT,
    SALES_EXPORT,
    parse_lines,
    read_lines,
)
from shelfcast.sources.readers import read_database_table
from shelfcast.sources.schemas import TABLE_SCHEMAS
from tests.support.running import settings
from tests.support.tables import (
    PRODUCT_EXPORT_LINES,
    SALES_EXPORT_LINES,
    make_input_df,
    line,
)

VALID_CSV_LINE = "1,0,0,2022-11-01,Arlow,5,6,7,2,10.00,0.00,1,6.5"


@pytest.mark.parametrize(
    ("export", "reasons"),
    [(SALES_EXPORT, SALES_EXPORT_LINES), (PRODUCTS_EXPORT, PRODUCT_EXPORT_LINES)],
)
def test_malformed_lines_are_tagged_with_rejection_reason(spark, export, reasons):
    parsed_df = parse_lines(
        make_input_df(spark, "products_csv", [{"line": text} for text in reasons]),
        export,
    )
    expected = {
        text: reason
        for text, reason in reasons.items()
        if text and not text.startswith(export.header)
    }
    assert dict(parsed_df.select("line", "reason").collect()) == expected


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        "\n".join(str(number) for number in range(1, 3001))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines = read_lines(spark, str(tmp_path)).collect()
    assert sorted((row.line_id, int(row.line)) for row in lines) == [
        (number, number) for number in range(1, 3001)
    ]


def test_jdbc_read_is_partitioned_by_key_range_and_cast_to_schema(spark, monkeypatch):
    source_df = make_input_df(spark, "raw_sales", [line()] * 3).selectExpr(
        *[f"string({name})" for name in TABLE_SCHEMAS["raw_sales"]]
    )
    captured_options = {}

    def fake_jdbc(_reader, _url, table, properties, **partition_options):
        captured_options.update(partition_options)
        return source_df if table == "raw.sales" else spark.sql("SELECT 1, 3")

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    df = read_database_table(
        spark, "raw_sales", "jdbc:made-up", "raw.sales", connections=2
    )
    assert captured_options == {
        "column": "id",
        "lowerBound": 1,
        "upperBound": 3,
        "numPartitions": 2,
    }
    assert (dict(df.dtypes), df.count()) == (TABLE_SCHEMAS["raw_sales"], 3)
