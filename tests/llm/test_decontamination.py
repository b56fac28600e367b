from __future__ import annotations

import math
import random
import re

import pytest

from shelfcast.llm.decontamination import decontaminate
from shelfcast.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    assert_extra_columns_preserved,
    ascii_lowercase,
    make_docs_df,
    random_text,
    word_ngrams,
    assert_rows_equal,
)

QUESTION = random_text(10, 16)
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (2, QUESTION),
    (10, f"{random_text(11, 3)} {random_text(10, 11)}"),
    (3, "Short item, here!"),
    (4, "item"),
    (None, "ÄB ç\u00a0d"),
    (5, None),
    (6, "?!"),
    (7, LONG_TEXT[-200:]),
    *[
        (20 + seed, " ".join(random.Random(seed).choices("yz", k=6 + seed)))
        for seed in range(8)
    ],
]
DOCS = [
    *EDGE_CASE_DOCS,
    (1, f"Intro: {QUESTION.upper().replace(' ', ', ')}. Outro."),
    (2, random_text(10, 9)),
    (3, random_text(10, 10)),
    (4, "A short item here; a short items here."),
    *[
        (20 + seed, " ".join(random.Random(-seed).choices("yz", k=60)))
        for seed in range(20)
    ],
]


def brute_force_contamination(
    items, min_words: int, min_coverage: float
) -> list[tuple]:
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lowercase(text))

    expected = []
    for doc_id, text in DOCS:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for item_id, item_words in (
            (item_id, tokenize(item_text))
            for item_id, item_text in items
            if tokenize(item_text)
        ):
            length = min(min_words, math.ceil(min_coverage * len(item_words)))
            item_ngrams = set(word_ngrams(item_words, length))
            for start, ngram in enumerate(word_ngrams(words, length)):
                if ngram in item_ngrams:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids.add("" if item_id is None else str(item_id))
        expected.append(
            (doc_id, len(words), len(matched_positions), *sorted(matched_item_ids))
        )
    return expected


@pytest.mark.parametrize(
    ("items", "min_coverage", "block_bytes"),
    [(BENCHMARK_ITEMS, 1.0, 10**6), (BENCHMARK_ITEMS, 0.5, 250), ([], 1.0, 10**6)],
)
def test_contamination_matches_brute_force(spark, items, min_coverage, block_bytes):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    result = decontaminate(
        make_docs_df(spark, DOCS),
        benchmark,
        min_coverage=min_coverage,
        block_bytes=block_bytes,
    )
    assert_extra_columns_preserved(result, "contamination")
    rows = result.selectExpr("doc_id", "text AS original", "contamination.*").collect()
    assert_rows_equal(
        [(r.doc_id, r.n_words, r.n_hit, *r.item_ids) for r in rows],
        brute_force_contamination(items, 10, min_coverage),
    )
    assert all(row.text == row.original for row in rows if not row.n_hit)
    if items:
        contaminated_row = next(row for row in rows if row.doc_id == 1)
        assert (
            contaminated_row.spans,
            contaminated_row.longest_match,
            contaminated_row.text,
        ) == ([(1, 17)], 16, "Intro: Outro.")


@pytest.mark.parametrize("seed", range(20))
def test_suffix_automaton_finds_longest_match_in_any_sequence(seed):
    rng = random.Random(seed)
    sequences = [bytes(rng.choices(range(3), k=rng.randrange(25))) for _ in range(6)]
    stream = bytes(rng.choices(range(4), [5, 5, 5, 1], k=120))
    automaton = SuffixAutomaton(sequences)
    expected = [
        max(
            length
            for length in range(end + 1)
            if any(stream[end - length : end] in sequence for sequence in sequences)
        )
        for end in range(1, len(stream) + 1)
    ]
    assert [length for _, length in automaton.matches(stream)] == expected
    assert len(automaton.link) <= 2 * sum(map(len, sequences)) + 1
