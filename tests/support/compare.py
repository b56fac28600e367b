"""DuckDB reference results and assertions that ignore row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from shelfcast.catalog import load_sql_query
from shelfcast.sources.schemas import TABLE_SCHEMAS


def read_input_table(source: str, name: str) -> pa.Table:
    return pq.read_table(Path(source, f"{name}.parquet"))


def run_reference_sql(name: str, source: str, **overrides: pa.Table) -> pa.Table:
    """Run the named SQL query in DuckDB on the tables in ``source``, replacing any given in ``overrides``."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.from_arrow(
                overrides[table]
                if table in overrides
                else read_input_table(source, table)
            ).create(table)
        return conn.sql(load_sql_query(name)).to_arrow_table()


def run_reference_sql_as_pandas(name: str, source: str) -> pd.DataFrame:
    return run_reference_sql(name, source).to_pandas()


def read_endpoint_requests(source: str, endpoint: str) -> pd.DataFrame:
    """Return the deduplicated requests to an endpoint, indexed by request ID."""
    requests = (
        read_input_table(source, "service_requests").to_pandas().drop_duplicates()
    )
    return (
        requests[requests["endpoint"] == endpoint].set_index("request_id").sort_index()
    )


def assert_same_frames(
    actual: pd.DataFrame, expected: pd.DataFrame, tolerance: float = 1e-9
) -> None:
    """Assert that ``actual`` is non-empty and matches ``expected``, comparing only the columns of ``actual``."""
    assert len(actual) > 0
    actual_table = pa.Table.from_pandas(actual, preserve_index=False)
    expected_table = pa.Table.from_pandas(
        expected[actual.columns], preserve_index=False
    )
    assert_same_rows(actual_table, expected_table.cast(actual_table.schema), tolerance)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, comparing floats with ``atol=tolerance`` and ``rtol=1e-9``."""
    actual, expected = (_sort_table(data) for data in (actual, expected))
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    for name in sorted(actual.column_names, key=lambda name: _is_double(actual[name])):
        if _is_double(actual[name]):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=tolerance, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def _is_double(column: pa.ChunkedArray) -> bool:
    return pa.types.is_floating(column.type)


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_columns = sorted(table.column_names, key=lambda name: _is_double(table[name]))
    return table.sort_by([(name, "ascending") for name in sort_columns])
