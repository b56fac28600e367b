from __future__ import annotations

from collections import Counter

import pyarrow as pa

from shelfcast.llm.frequencies import ShardFingerprints, with_corpus_frequencies
from shelfcast.llm.substring_dedup import (
    find_repeats_by_window,
    level_lengths,
    remove_repeated_passages,
)
from shelfcast.llm.words import Words
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    assert_extra_columns_preserved,
    make_docs_df,
    random_text,
    word_ngrams,
    assert_rows_equal,
    split_on_whitespace,
)

PASSAGE = random_text(10, 35)
HALVES = random_text(11, 40).split(" ")
DOCS = [
    *EDGE_CASE_DOCS,
    (1, f"Before.\n{PASSAGE}\n\nAfter it."),
    (2, PASSAGE.replace(" ", " \t")),
    (3, f"{random_text(10, 34)} differs"),
    (4, PASSAGE.upper()),
    (5, f"{random_text(12, 36)} between {random_text(12, 36)}"),
    (6, "echo " * 36),
    (7, "once " * 35),
    # In the first of these documents, every shorter window is duplicated but no full-length window is.
    *enumerate(map(" ".join, (HALVES, HALVES[:30], HALVES[10:])), 8),
    (11, " ".join(split_on_whitespace(LONG_TEXT)[-60:])),
    *[
        (100 + seed, f"{random_text(seed + 20, seed)} {random_text(13, 60)}")
        for seed in range(30)
    ],
]


def test_removed_words_match_brute_force(spark):
    tokenized_docs = [split_on_whitespace(text) for _, text in DOCS]
    ngram_counts = Counter(
        ngram for words in tokenized_docs for ngram in word_ngrams(words, 35)
    )
    expected = []
    for (doc_id, _), words in zip(DOCS, tokenized_docs):
        removed_positions = {
            start + k
            for start, ngram in enumerate(word_ngrams(words, 35))
            if ngram_counts[ngram] > 1
            for k in range(35)
        }
        expected.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                *(word for k, word in enumerate(words) if k not in removed_positions),
            )
        )

    result = remove_repeated_passages(make_docs_df(spark, DOCS))
    assert_extra_columns_preserved(result, "repeats")
    rows = result.select("doc_id", "repeats.*").collect()
    assert_rows_equal(
        [
            (row.doc_id, row.n_words, row.n_removed, *split_on_whitespace(row.text))
            for row in rows
        ],
        expected,
    )
    rows_by_id = {row.doc_id: row for row in rows}
    assert (rows_by_id[1].spans, rows_by_id[1].text) == (
        [(1, 36)],
        "Before.\nAfter it.",
    )
    assert [rows_by_id[doc_id].n_removed for doc_id in (3, 4, 5, 6, 7, 8, 905)] == [
        0,
        0,
        72,
        36,
        0,
        0,
        60,
    ]


def test_level_lengths_double_up_to_window_size():
    assert (level_lengths(35), level_lengths(64), level_lengths(5)) == (
        [9, 18, 35],
        [8, 16, 32, 64],
        [5],
    )


def test_window_size_doubles_until_no_repeats_remain(spark):
    docs = make_docs_df(
        spark,
        enumerate(
            [
                random_text(1, 10),
                random_text(1, 23),
                random_text(1, 45),
                random_text(1, 50),
                random_text(2, 50),
            ]
        ),
    )
    levels = {
        length: dict(repeats_df.select("key.id", "end").collect())
        for length, repeats_df in find_repeats_by_window(docs, 10)
    }
    assert levels == {
        10: {0: 10, 1: 23, 2: 45, 3: 45},
        20: {1: 23, 2: 45, 3: 45},
        40: {2: 45, 3: 45},
    }


def test_frequencies_are_counted_across_shards(spark):
    def fingerprint_shard(shard: pa.Table) -> ShardFingerprints:
        words = Words(shard["text"])
        return ShardFingerprints(
            words.fingerprints(),
            lambda magnitudes: pa.table(
                {"word": words.spelled(), "magnitude": magnitudes}
            ),
        )

    texts = spark.range(64).selectExpr("concat('all half', id % 2, ' own', id) AS text")
    actual = dict(
        with_corpus_frequencies(
            texts, fingerprint_shard, "word string, magnitude int", shard_bytes=200
        ).collect()
    )
    assert actual == {"all": 6, "half0": 5, "half1": 5} | {
        f"own{i}": 0 for i in range(64)
    }


def test_distinct_words_have_distinct_fingerprints():
    words = [
        "a",
        "a\0",
        "abcdefgh",
        "abcdefghi",
        "abcdefghabcdefgi",
        "abcdefgiabcdefgh",
        "x" * 99,
        "x" * 100,
    ]
    fingerprints = Words(pa.array([" ".join(words)] * 2)).fingerprints().reshape(2, -1)
    assert (
        len(set(fingerprints[0])) == len(words)
        and (fingerprints[0] == fingerprints[1]).all()
    )
