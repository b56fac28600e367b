"""Line-by-line parsing of CSV exports, so that a malformed record cannot corrupt adjacent records.

Spark's typed CSV reader accepts unclosed quotes, rejects ``2.0`` as an integer and reports no rejection reasons.
Records are therefore split into string fields, and each field is then validated against its declared type.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_csv,
    lit,
    regexp_count,
    regexp_replace,
    trim,
    when,
)

from shelfcast.session import materialized
from shelfcast.sources.schemas import PRODUCT_SCHEMA, TABLE_SCHEMAS, to_ddl

# RFC 4180: a field is either quoted, with embedded quotes doubled, or contains no quotes or commas.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_NUMBER_PATTERN = r"\A *-?[0-9]+(?:\.[0-9]+)? *\z"
_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"


@dataclass(frozen=True)
class ExportFormat:
    """The header prefix, typed columns and ignored leading fields of a CSV export."""

    header: str
    columns: Mapping[str, str]
    ignored: tuple[str, ...] = ()


SALES_EXPORT = ExportFormat("id,", TABLE_SCHEMAS["raw_sales"])
PRODUCTS_EXPORT = ExportFormat("Unnamed: 0,", PRODUCT_SCHEMA, ignored=("export_index",))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as (``line_id``, ``file_name``, ``line``), numbering lines from 1 per file.

    Large files are read in parallel blocks, so each block's line numbers are offset by the count of preceding lines.
    """
    lines = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS position",
        "value AS line",
    )
    file_window = Window.partitionBy("file_name").orderBy("block")
    offsets = materialized(
        lines.groupBy("file_name", "block")
        .agg(count("*").alias("lines"), F.max("position").alias("last"))
        .select(
            "file_name",
            "block",
            (F.sum("lines").over(file_window) - col("last")).alias("shift"),
        )
    )
    return lines.join(offsets, ["file_name", "block"]).selectExpr(
        "position + shift AS line_id", "file_name", "line"
    )


def parse_lines(lines: DataFrame, export: ExportFormat) -> DataFrame:
    """Add the typed columns and a rejection ``reason`` (null for valid lines), dropping empty lines and headers."""
    line = col("line")
    string_schema = dict.fromkeys([*export.ignored, *export.columns], "string")
    field_count = (
        regexp_count(regexp_replace(line, _QUOTED_FIELD_PATTERN, ""), lit(",")) + 1
    )
    reason = when(~line.rlike(_RECORD_PATTERN), "unclosed_quote").when(
        field_count != len(string_schema), "wrong_field_count"
    )
    for name, data_type in export.columns.items():
        if data_type != "string":
            reason = reason.when(
                expr(f"fields.{name} IS NOT NULL AND {name} IS NULL"),
                f"unreadable_{name}",
            )
    return (
        lines.filter((line != "") & ~line.startswith(export.header))
        .withColumn("fields", from_csv(line, to_ddl(string_schema), {"escape": '"'}))
        .withColumns(
            {
                name: _try_cast_field(col(f"fields.{name}"), data_type)
                for name, data_type in export.columns.items()
            }
        )
        .withColumn("reason", reason)
        .drop("fields")
    )


def _try_cast_field(text: Column, data_type: str) -> Column:
    """Cast a field to ``data_type``, rounding half away from zero. Return null if empty, malformed or out of range."""
    if data_type == "string":
        return text
    valid_value = when(
        text.rlike(_DATE_PATTERN if data_type == "date" else _NUMBER_PATTERN),
        trim(text),
    )
    if data_type in ("int", "bigint"):
        valid_value = valid_value.try_cast("decimal(20,0)")
    return valid_value.try_cast(data_type)
