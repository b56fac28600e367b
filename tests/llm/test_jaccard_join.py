from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from shelfcast.llm import jaccard_join
from shelfcast.llm.arrays import lengths_to_bounds
from shelfcast.llm.components import component_roots
from shelfcast.llm.count_rtree import CountRTree, SetIndex, count_vectors
from shelfcast.llm.jaccard_join import similarity_clusters
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    mutate_text,
    ascii_lowercase,
    make_docs_df,
    random_text,
    word_ngrams,
    assert_rows_equal,
    split_on_whitespace,
)

CHAIN_WORDS = random_text(10, 300).split(" ")
DOCS = [
    *EDGE_CASE_DOCS,
    (908, mutate_text(LONG_TEXT, 0, 30)),
    *[(seed, mutate_text(random_text(11, 120), seed, seed % 5)) for seed in range(60)],
    *[
        (199 - step, " ".join(CHAIN_WORDS[4 * step : 4 * step + 100]))
        for step in range(20)
    ],
    *[
        (200 + seed, f"{random_text(12, 30)}\n{random_text(seed + 20, 30)}")
        for seed in range(20)
    ],
    *enumerate(["Two words", "two\n\nWORDS", "two", "two words more", "ÄB", "äB"], 300),
    # Texts that differ only in a unique suffix: linked, not linked, and linked only through the text with no suffix.
    *[
        (500 + seed, f"{random_text(14, 100)} {random_text(500 + seed, 2)}")
        for seed in range(4)
    ],
    *[
        (600 + seed, f"{random_text(15, 100)} {random_text(600 + seed, 8)}")
        for seed in range(4)
    ],
    *[
        (
            700 + seed,
            f"{random_text(16, 100)} {random_text(700 + seed, 8 * (seed < 3))}",
        )
        for seed in range(4)
    ],
    # A Jaccard similarity of 9/10 is exactly at the threshold, and 8/9 is below it.
    *enumerate((random_text(13, n_words) for n_words in (12, 11, 10)), 400),
]


def brute_force_jaccard_join(docs, shingle_words: int, percent: int) -> list[tuple]:
    tokenized_docs = [split_on_whitespace(ascii_lowercase(text)) for _, text in docs]
    shingle_sets = [
        set(word_ngrams(words, min(shingle_words, len(words)))) if words else set()
        for words in tokenized_docs
    ]
    clusters = [{i} for i in range(len(docs))]
    degrees = [0] * len(docs)
    for a, b in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            for i in (merged := clusters[a] | clusters[b]):
                clusters[i] = merged
    component_ids = [
        min((docs[i][0] for i in cluster if docs[i][0] is not None), default=None)
        for cluster in clusters
    ]
    return list(
        zip(
            [doc_id for doc_id, _ in docs],
            map(len, shingle_sets),
            component_ids,
            degrees,
        )
    )


@pytest.mark.usefixtures("everything_is_hot")
def test_clusters_and_link_counts_match_brute_force_across_pages(spark):
    clusters = similarity_clusters(
        make_docs_df(spark, DOCS), shingle_words=3, percent=90, page_shingles=2_000
    )
    expected = brute_force_jaccard_join(DOCS, 3, 90)
    assert_rows_equal(
        clusters.select("doc_id", "n_shingles", "component_id", "n_links").collect(),
        expected,
    )
    assert {
        (199, 98, 180, 1),
        (401, 9, 400, 1),
        (402, 8, 402, 0),
        (301, 1, 300, 1),
        (901, 0, 901, 0),
    } <= set(expected)


def test_texts_differing_only_by_serial_number_are_collapsed_before_search(
    spark, monkeypatch
):
    original_page_visits = jaccard_join._page_visits
    search_inputs = []
    monkeypatch.setattr(
        jaccard_join,
        "_page_visits",
        lambda *args: search_inputs.append(args[0]) or original_page_visits(*args),
    )
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", f"concat('{random_text(1, 60)} visit ', id) AS text"
    )
    assert similarity_clusters(docs).groupBy(
        "component_id", "n_links"
    ).count().collect() == [(0, 19_999, 20_000)]
    assert search_inputs[0].count() < 10


def test_connected_components_of_shuffled_chain_and_star(spark):
    nodes = random.Random(0).sample(range(12), 12)
    edges = [
        *zip(nodes, nodes[1:]),
        *[(200, leaf) for leaf in range(100, 120)],
        (300, 300),
    ]
    roots = dict(
        component_roots(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 12), 0) | dict.fromkeys(
        [*range(101, 120), 200], 100
    )


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_rtree_finds_all_similar_sets_and_prunes_most_candidates(percent):
    rng = np.random.default_rng(percent)
    pools = [
        rng.integers(2**63, size=size, dtype=np.uint64)
        for size in rng.integers(1, 150, 30)
    ]
    token_arrays = [
        np.unique(rng.choice(pool, 3 * len(pool))) for pool in pools for _ in range(10)
    ]
    tokens = np.concatenate(token_arrays)
    bounds = lengths_to_bounds(list(map(len, token_arrays)))
    token_sets = [set(array.tolist()) for array in token_arrays]
    expected = {
        (a, b)
        for a, set_a in enumerate(token_sets)
        for b, set_b in enumerate(token_sets)
        if 100 * len(set_a & set_b) >= percent * len(set_a | set_b)
    }
    actual = SetIndex(tokens, bounds).similar(tokens, bounds, percent)
    assert {
        (query, match) for query, matches in actual for match in matches
    } == expected
    points = count_vectors(tokens, bounds)
    assert (
        len(CountRTree(points).search(points, percent)[0])
        < (0.5 if percent == 30 else 0.05) * len(token_arrays) ** 2
    )


@pytest.mark.parametrize(
    "wrong", [{"shingle_words": 0}, {"percent": 0}, {"percent": 101}]
)
def test_rejects_invalid_parameters(spark, wrong):
    with pytest.raises(ValueError):
        similarity_clusters(make_docs_df(spark, []), **wrong)
