"""Test that reports match their reference SQL in DuckDB, where available, and that all handle an empty corpus."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast.llm import queries
from tests.support.compare import assert_same_rows
from tests.support.running import run_jobs_concurrently

TABLES = ("documents", "benchmark")
QUERIES_WITH_REFERENCE_SQL = [
    queries.near_duplicate_classes,
    queries.benchmark_contamination,
    queries.repeated_passage_removal,
    queries.exact_duplicate_groups,
]
OTHER_QUERIES = [
    queries.template_line_removal,
    queries.stored_token_ids,
    queries.secret_findings,
    queries.predicted_languages,
    queries.recognised_licenses,
    queries.packed_pieces,
]


@pytest.fixture(scope="module")
def results(spark, small_source):
    return run_jobs_concurrently(
        spark, small_source, *QUERIES_WITH_REFERENCE_SQL, *OTHER_QUERIES
    )


@pytest.fixture(scope="module")
def documents(small_source):
    return pq.read_table(Path(small_source, "documents.parquet")).to_pandas()


@pytest.mark.parametrize(
    "name", [report.__name__ for report in QUERIES_WITH_REFERENCE_SQL]
)
def test_report_matches_reference_sql(results, small_source, name):
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.from_arrow(
                pq.read_table(Path(small_source, f"{table}.parquet"))
            ).create(table)
        expected = conn.sql(queries.load_sql_query(name)).to_arrow_table()
    assert_same_rows(pa.Table.from_pandas(results[name]), expected)


def test_every_report_covers_every_document(results, documents):
    for name, report_df in results.items():
        per_doc_df = (
            report_df.query("piece == 0") if "piece" in report_df else report_df
        )
        assert sorted(per_doc_df["doc_id"]) == sorted(documents["doc_id"]), name


def test_language_id_accuracy_on_held_out_documents(results, documents):
    held_out = results["predicted_languages"].merge(documents).query("held_out")
    assert 0.15 < len(held_out) / len(documents) < 0.35
    assert (held_out["lang_pred"] == held_out["lang"]).mean() > 0.97


def test_packed_sequence_count_is_near_optimal(results):
    pieces = results["packed_pieces"]
    assert pieces["sequence_id"].nunique() <= 1.01 * pieces["length"].sum() / 2048 + 1


def test_empty_corpus_produces_empty_reports_with_same_columns(
    spark, results, small_source, tmp_path
):
    for table in TABLES:
        pq.write_table(
            pq.read_table(Path(small_source, f"{table}.parquet"))[:0],
            tmp_path / f"{table}.parquet",
        )
    for name, report_df in run_jobs_concurrently(
        spark, str(tmp_path), *QUERIES_WITH_REFERENCE_SQL, *OTHER_QUERIES
    ).items():
        assert (len(report_df), list(report_df)) == (0, list(results[name])), name
