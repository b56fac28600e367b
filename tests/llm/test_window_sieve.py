from __future__ import annotations

from functools import partial

import pytest

from shelfcast.llm.documents import text_or_empty
from shelfcast.llm.window_sieve import MAX_CELLS, may_contain_window
from tests.llm.corpus import EDGE_CASE_DOCS, make_docs_df, random_text

BENCHMARK_ITEMS = [random_text(5_000 + i, 3 + i % 30) for i in range(200)]
CONTAMINATED_DOCS = [
    (
        doc_id,
        f"{random_text(6_000 + doc_id, doc_id % 7)}, {'-'.join(item.upper().split()[-10:])}",
    )
    for doc_id, item in enumerate(BENCHMARK_ITEMS)
]
CLEAN_DOCS = [
    *EDGE_CASE_DOCS,
    *[(doc_id, random_text(7_000 + doc_id, 50)) for doc_id in range(300, 500)],
]


def get_candidate_doc_ids(
    spark, items: list[str], max_cells: int = MAX_CELLS
) -> list[int]:
    benchmark_df = spark.createDataFrame([(item,) for item in items], "text string")
    is_candidate = may_contain_window(
        text_or_empty(), benchmark_df, partial(min, 10), max_cells
    )
    return [
        row.doc_id
        for row in make_docs_df(spark, [*CONTAMINATED_DOCS, *CLEAN_DOCS])
        .filter(is_candidate)
        .collect()
    ]


@pytest.mark.parametrize(
    "max_cells, most_clean", [(MAX_CELLS, 5), (16, len(CLEAN_DOCS))]
)
def test_prefilter_has_no_false_negatives_even_when_saturated(
    spark, max_cells, most_clean
):
    candidate_ids = get_candidate_doc_ids(spark, BENCHMARK_ITEMS, max_cells)
    assert set(range(len(BENCHMARK_ITEMS))) <= set(candidate_ids)
    assert len(candidate_ids) - len(BENCHMARK_ITEMS) <= most_clean


def test_empty_benchmark_yields_no_candidates(spark):
    assert get_candidate_doc_ids(spark, []) == []
