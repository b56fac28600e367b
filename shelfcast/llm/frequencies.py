"""Compute the corpus-wide frequency of each text's fingerprints, shuffling only a few bytes per fingerprint.

Exploding a corpus into one row per window, counting, and joining back shuffles many times its size. Instead, texts are
grouped into shards, and fingerprints are shuffled as packed arrays that need no document ids:

1. Each shard counts its fingerprints locally and sends each distinct one to its hash bucket.
2. Each bucket sums the counts and responds to each shard with one byte per fingerprint, in request order.
3. Each shard recomputes its fingerprints and aligns the responses with them.

A fingerprint that occurs in every document still reaches its bucket only once per shard, and a heavily duplicated row
is spread over many shards. A shard's contents and requests depend only on the row values, so task retries are
deterministic.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.arrays import from_binary, to_binary
from shelfcast.llm.tables import assign_bundles

# Bytes of text per shard. A task needs about 25 times as much memory; larger shards pack more into each shuffled row.
SHARD_BYTES = 4 << 20


class ShardFingerprints(NamedTuple):
    """A shard's fingerprints and the callback that builds its output from their corpus frequencies.

    ``conclude`` receives ``floor(log2(count))`` for each fingerprint, so 0 means it is unique in the corpus. Buckets
    key fingerprints on 32 bits, so collisions inflate about one count in 5,000 and never cause an undercount. If
    ``checks`` is given, its independent 64-bit hashes are used instead, reducing that rate to one in 10**13.
    """

    fingerprints: np.ndarray
    conclude: Callable[[np.ndarray], pa.Table]
    checks: Callable[[], np.ndarray] | None = None


def with_corpus_frequencies(
    docs: DataFrame,
    fingerprint_shard: Callable[[pa.Table], ShardFingerprints],
    schema: str,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Count fingerprints across ``docs`` and return each shard's ``conclude`` output with the given ``schema``.

    ``docs`` must have a ``text`` column.
    """
    bundles, n_shards = assign_bundles(
        docs, xxhash64(*docs.columns), octet_length("text") + 64, shard_bytes
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_requests(shard: pa.Table) -> pa.Table:
        fingerprinted = fingerprint_shard(shard)
        if fingerprinted.checks:
            distinct, first_indices, counts = np.unique(
                fingerprinted.fingerprints, return_index=True, return_counts=True
            )
            keys = fingerprinted.checks()[first_indices]
        else:
            distinct, counts = np.unique(fingerprinted.fingerprints, return_counts=True)
            keys = distinct.astype(np.uint32)
        buckets = ((distinct >> 32) * np.uint64(n_shards) >> 32).astype(np.int64)
        bounds = np.append(np.flatnonzero(np.diff(buckets, prepend=-1)), len(buckets))
        return pa.table(
            {
                "shard": pa.repeat(shard["shard"][0], len(bounds) - 1),
                "bucket": buckets[bounds[:-1]],
                "keys": to_binary(keys, bounds),
                "counts": to_binary(counts.astype(np.uint32), bounds),
            }
        )

    def apply_frequencies(shard: pa.Table, responses: pa.Table) -> pa.Table:
        fingerprinted = fingerprint_shard(shard)
        log_counts, _ = from_binary(responses.sort_by("bucket")["magnitudes"])
        return fingerprinted.conclude(
            log_counts[np.unique(fingerprinted.fingerprints, return_inverse=True)[1]]
        ).cast(arrow_schema)

    def assign_shards() -> DataFrame:
        shard_id = pmod(xxhash64(*bundles.columns), lit(n_shards))
        return bundles.select(shard_id, *docs.columns).toDF("shard", *docs.columns)

    requests = (
        assign_shards()
        .groupBy("shard")
        .applyInArrow(
            build_requests, "shard long, bucket long, keys binary, counts binary"
        )
    )
    responses = requests.groupBy("bucket").applyInArrow(
        _compute_log_frequencies, "shard long, bucket long, magnitudes binary"
    )
    return (
        assign_shards()
        .groupBy("shard")
        .cogroup(responses.groupBy("shard"))
        .applyInArrow(apply_frequencies, schema)
    )


def _compute_log_frequencies(questions: pa.Table) -> pa.Table:
    counts, bounds = from_binary(questions["counts"], np.uint32)
    key_bytes, _ = from_binary(questions["keys"])
    _, key_indices = np.unique(
        key_bytes.view(f"<u{len(key_bytes) // len(counts)}"), return_inverse=True
    )
    log_counts = np.log2(np.bincount(key_indices, counts)).astype(np.uint8)
    return questions.select(["shard", "bucket"]).append_column(
        "magnitudes", to_binary(log_counts[key_indices], bounds)
    )
