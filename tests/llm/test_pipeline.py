from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, length, lit, when

import corpus_pipeline
from shelfcast.llm.tables import stored
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    mutate_text,
    make_docs_df,
    random_text,
    assert_rows_equal,
)

QUESTION = random_text(10, 20)
FOOTER = "Subscribe to our letter"
DOCS = [
    *EDGE_CASE_DOCS,
    *[(i, f"{random_text(100 + i, 80)}\n{FOOTER}") for i in range(6)],
    (10, FOOTER),
    (11, random_text(11, 200)),
    (12, mutate_text(random_text(11, 200), 0, 2)),
    (13, mutate_text(random_text(11, 200), 1, 30)),
    (14, f"{random_text(14, 40)} {QUESTION}"),
]


def write_source(spark, source_dir, docs) -> str:
    df = make_docs_df(spark, docs).withColumns(
        {
            "lang": when(col("doc_id") != 3, "xx"),
            "source": lit(None).cast("string"),
            "n_chars": length("text").cast("long"),
            **{
                name: create_map(lit("extra"), lit(1))
                for name in ("language", "LINES", "contamination")
            },
        }
    )
    df.write.parquet(f"{source_dir}/documents.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{source_dir}/benchmark.parquet"
    )
    return str(source_dir)


def test_each_stage_drops_expected_docs_and_preserves_schema(
    spark, tmp_path, monkeypatch
):
    source = write_source(spark, tmp_path, DOCS)
    stage_outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "stored",
        lambda df: stage_outputs.append(stored(df)) or stage_outputs[-1],
    )
    pieces = corpus_pipeline.run(spark, source)

    remaining_ids = [doc_id for doc_id, _ in DOCS]
    dropped_by_stage = [
        [900, 901, 902, 903, None],
        [10],
        [2**63 - 1, 907, None, 12],
        [14],
    ]
    for docs, dropped_ids in zip(stage_outputs, dropped_by_stage):
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert_rows_equal(docs.select("doc_id").collect(), zip(remaining_ids))
        assert docs.dtypes == spark.read.parquet(f"{source}/documents.parquet").dtypes
        assert docs.filter(
            "n_chars != length(text) OR `dotted.name` != 'extra' OR _key != 'extra'"
        ).isEmpty()
    assert [
        row.doc_id
        for row in stage_outputs[1].filter(col("text").contains(FOOTER)).collect()
    ] == [0]
    assert_rows_equal(
        pieces.filter("piece = 0").select("doc_id").collect(), zip(remaining_ids)
    )
    assert pieces.agg(F.max(col("offset") + col("length"))).first()[0] == 2048


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_source(spark, tmp_path, [])).isEmpty()


@pytest.mark.parametrize(
    "stage", [stage_fn for _, stage_fn in corpus_pipeline.STAGES[1:]]
)
def test_downstream_stages_keep_null_and_blank_texts(spark, tmp_path, stage):
    docs = [(1, None), (2, ""), (3, " \n"), (None, None)]
    source = write_source(spark, tmp_path, docs)
    result = stage(spark, spark.read.parquet(f"{source}/documents.parquet"), source)
    assert_rows_equal(
        result.select("doc_id").collect(), [(doc_id,) for doc_id, _ in docs]
    )


def test_language_filter_without_labels_keeps_texts_containing_letters(spark):
    docs = make_docs_df(spark, [(1, "word"), (2, "42"), (3, None)]).withColumn(
        "lang", lit(None)
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    ] == [1]
