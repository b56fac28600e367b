from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id, trim

from shelfcast.llm.exact_dedup import exact_duplicates
from shelfcast.llm.patricia import Entry, PatriciaTrie
from shelfcast.llm.tables import HotKeySalts
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    make_docs_df,
    random_text,
    assert_rows_equal,
)
from tests.support.running import settings

DOCS = [
    *EDGE_CASE_DOCS,
    *enumerate([LONG_TEXT, f"{LONG_TEXT}.", "A copy", "a copy ", "é", "e\u0301"], 800),
    *[(i, random_text(0, i % 70)) for i in range(200)],
    *[(1_000 + i, "a copy") for i in range(150)],
]


@pytest.mark.parametrize(
    ("keep_largest", "trimmed", "trie_bytes"),
    [(True, False, 10**7), (False, True, 6_000)],
)
@pytest.mark.usefixtures("everything_is_hot")
def test_duplicate_groups_match_brute_force_with_and_without_spill(
    spark, monkeypatch, keep_largest, trimmed, trie_bytes
):
    monkeypatch.setattr("shelfcast.llm.exact_dedup.part_count", lambda *_: 4)
    groups, expected = defaultdict(list), []
    for doc_id, text in DOCS:
        groups[(text or "").strip(" " * trimmed)].append(doc_id)
    for text, ids in groups.items():
        canonical_id = (max if keep_largest else min)(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [
            (doc_id, canonical_id, len(ids), doc_id == canonical_id, digest)
            for doc_id in ids
        ]
    result = exact_duplicates(
        make_docs_df(spark, DOCS),
        keep_largest,
        trim("text") if trimmed else None,
        trie_bytes,
    )
    assert_rows_equal(result.collect(), expected)


@pytest.mark.parametrize("close", [True, False])
@pytest.mark.parametrize("alphabet", [b"a", b"ab", bytes(range(40))])
def test_trie_respects_memory_limit_without_losing_entries(alphabet, close):
    rng = random.Random(0)
    trie = PatriciaTrie()
    spilled = []
    doc_ids_by_key = defaultdict(list)
    for doc_id in rng.sample(range(3_000), 3_000):
        key = bytes(
            rng.choices(alphabet, k=rng.randrange(200 // len(alphabet) ** 4 + 4))
        )
        doc_ids_by_key[key].append(doc_id)
        if not trie.insert(Entry(key, doc_id, 1)):
            spilled.append(Entry(key, doc_id, 1))
        if trie.size > 10_000:
            spilled.extend(trie.spill(close))
            assert trie.size <= 10_000
    in_memory = list(trie.entries())
    entries_by_key = defaultdict(list)
    for entry in [*spilled, *in_memory]:
        entries_by_key[entry.key].append(entry)
    merged = {
        key: (min(e.owner for e in entries), sum(e.copies for e in entries))
        for key, entries in entries_by_key.items()
    }
    assert (
        spilled
        and in_memory
        and merged == {key: (min(ids), len(ids)) for key, ids in doc_ids_by_key.items()}
    )
    assert not close or all(len(entries_by_key[entry.key]) == 1 for entry in in_memory)


def test_single_oversized_key_is_not_spilled():
    trie = PatriciaTrie()
    trie.insert(Entry(b"long" * 1_000, 1, 1))
    assert not list(trie.spill(close=True)) and len(list(trie.entries())) == 1


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    key_counts = skewed_df.groupBy("key").count()
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        partition_sizes = dict(
            HotKeySalts(key_counts)
            .join(skewed_df, key_counts, "key", by="id")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert (
        sum(partition_sizes.values()) == 90_000
        and max(partition_sizes.values()) < 90_000 / 5
    )
