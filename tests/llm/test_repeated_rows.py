"""Test that heavily duplicated rows (including their IDs) produce complete results without skewing one task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from shelfcast.llm import packing
from shelfcast.llm.frequencies import ShardFingerprints, with_corpus_frequencies
from shelfcast.llm.jaccard_join import similarity_clusters
from shelfcast.llm.queries import STORE_TOKENIZER, resolve_tokenizer_file
from shelfcast.llm.substring_dedup import remove_repeated_passages
from shelfcast.llm.tables import HotKeySalts, assign_bundles
from shelfcast.llm.token_store import TokenStore
from tests.llm.corpus import make_docs_df, random_text, assert_rows_equal
from tests.support.running import settings

REPEATED_DOC = (None, random_text(0, 60))
DOCS = [
    *[REPEATED_DOC] * 601,
    *[(i, random_text(i, 60)) for i in range(1, 100)],
    (100, f"{random_text(0, 60)} more"),
]
SHARD_BYTES = 10_000


@pytest.mark.parametrize("bundle_bytes, largest", [(99, 1), (2_500, 25), (60_100, 601)])
def test_bundles_preserve_rows_and_respect_size_limit(spark, bundle_bytes, largest):
    bundled_df, _ = assign_bundles(
        make_docs_df(spark, DOCS).select("doc_id", "text"),
        xxhash64("text"),
        lit(100),
        bundle_bytes,
    )
    assert_rows_equal(bundled_df.drop("bundle").collect(), DOCS)
    assert (
        bundled_df.groupBy(*bundled_df.columns).count().agg(F.max("count")).first()[0]
        == largest
    )


def test_duplicates_are_spread_across_shards(spark):
    def fingerprint_shard(shard: pa.Table) -> ShardFingerprints:
        return ShardFingerprints(
            np.zeros(len(shard), np.uint64),
            lambda magnitudes: pa.table({"size": [len(magnitudes)]}),
        )

    shards = with_corpus_frequencies(
        make_docs_df(spark, DOCS).select("doc_id", "text"),
        fingerprint_shard,
        "size long",
        SHARD_BYTES,
    )
    sizes = [row.size for row in shards.collect()]
    assert sum(sizes) == len(DOCS) and max(sizes) < len(DOCS) / 5


def test_duplicates_are_clustered_across_shards(spark):
    clusters = similarity_clusters(make_docs_df(spark, DOCS), shard_bytes=SHARD_BYTES)
    expected = [
        (doc_id, 100, 601) if doc_id in (None, 100) else (doc_id, doc_id, 0)
        for doc_id, _ in DOCS
    ]
    assert_rows_equal(
        clusters.select("doc_id", "component_id", "n_links").collect(), expected
    )


def test_repeated_passages_are_removed_across_shards(spark):
    docs = remove_repeated_passages(make_docs_df(spark, DOCS), shard_bytes=SHARD_BYTES)
    expected = [(doc_id, 60 * (doc_id in (None, 100))) for doc_id, _ in DOCS]
    assert_rows_equal(docs.select("doc_id", "repeats.n_removed").collect(), expected)


def test_salting_spreads_identical_rows(spark):
    df = spark.range(0, 32_000, numPartitions=32).select(lit(7).alias("key"))
    salted_df = HotKeySalts(df.groupBy("key").count()).spread(df, "key", by="key")
    bucket_sizes = dict(salted_df.groupBy("lane").count().collect()).values()
    assert sum(bucket_sizes) == 32_000 and max(bucket_sizes) <= 6_000


def test_identical_pieces_are_numbered_across_salt_buckets(spark):
    pieces = spark.range(20_000).selectExpr(
        "7L AS doc_id", "0 AS piece", "2048L AS length", "1L AS ids_crc32"
    )
    numbered = (
        packing._number_pieces(pieces, {2048: 20_000}, 2048)
        .select("lane", "number")
        .toPandas()
    )
    assert sorted(numbered["number"]) == list(range(20_000))
    assert numbered["lane"].value_counts().max() < 4_000


def test_identical_documents_are_written_by_multiple_tasks(spark, tmp_path):
    docs = spark.range(0, 4_000, numPartitions=16).selectExpr(
        "7L AS doc_id", "'one two' AS text"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        store = TokenStore(spark, str(tmp_path)).write(
            docs, resolve_tokenizer_file(STORE_TOKENIZER), end_id=2
        )
    assert store.manifest().agg(F.max("n_docs")).first()[0] <= 1_000
    assert sorted(row.start for row in store.documents().collect()) == list(
        range(0, 12_000, 3)
    )
