"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, lit, pmod, xxhash64

from shelfcast.session import (
    TASK_BYTES,
    estimate_size_bytes,
    is_broadcastable,
    materialized,
)

# Keys with more rows than this are treated as hot and kept out of the shuffle.
HOT_KEY_ROW_THRESHOLD = 20_000
# Any key ranked below this limit holds under 1/100,000 of the rows and is shuffled normally.
MAX_HOT_KEYS = 100_000
# Number of hash buckets in the first counting pass, which bounds each task's state and shuffle output.
_COUNT_SLOTS = 1 << 15
# Maximum Bloom filter blocks (rows) and 64-bit words per block: 16 MB, with 7% false positives at 24 M keys.
SIEVE_ROWS, _SIEVE_WORDS = 1 << 19, 4


def skew_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, with ``lookup``, which has few rows per key.

    If either side is small, Spark broadcasts it. Otherwise hot keys are joined separately. Adaptive query execution
    (AQE) would not help here: it splits a skewed join only if both sides come directly from a shuffle, and lookups are
    usually aggregates. ``how`` can be any join type that does not keep unmatched ``lookup`` rows.
    """
    if is_broadcastable(facts) or is_broadcastable(lookup):
        return facts.join(lookup, list(keys), how)
    return split_join(facts, lookup, keys, how)


def split_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Join hot keys by broadcasting their lookup rows, and shuffle only the remaining keys.

    If the hot lookup rows are too large to broadcast, AQE can split the skewed join because they are materialized.
    """
    filter_rows = build_hot_key_filter(facts, keys, hot_rows)
    if filter_rows is None:
        return facts.join(lookup, list(keys), how)
    # Materialize the lookup because it is read twice and is often expensive to recompute.
    lookup = materialized(lookup)
    hot_lookup = materialized(filter_rows(lookup, hot=True))
    if estimate_size_bytes(hot_lookup) <= TASK_BYTES:
        hot_lookup = broadcast(hot_lookup)
    hot_joined = filter_rows(facts, hot=True).join(hot_lookup, list(keys), how)
    return hot_joined.unionByName(
        filter_rows(facts, hot=False).join(lookup, list(keys), how)
    )


def build_hot_key_filter(
    facts: DataFrame, keys: Sequence[str], hot_rows: int
) -> Callable[..., DataFrame] | None:
    """Return a filter on whether a row's key is ``hot`` in ``facts``, or None if no key exceeds ``hot_rows`` rows.

    A hot key's hash bucket must also exceed the threshold, so only keys in those buckets are counted individually.
    """
    key_hash = xxhash64(*keys)
    bucket = pmod(key_hash, lit(_COUNT_SLOTS))
    hot_buckets = materialized(
        facts.groupBy(bucket.alias("_slot"))
        .count()
        .filter(col("count") > hot_rows)
        .select("_slot")
    )
    if hot_buckets.isEmpty():
        return None
    candidates = facts.join(broadcast(hot_buckets), bucket == col("_slot"), "left_semi")
    counts = (
        candidates.groupBy(key_hash.alias("_hot"))
        .count()
        .filter(col("count") > hot_rows)
    )
    hot_keys = materialized(
        counts.orderBy(desc("count")).limit(MAX_HOT_KEYS).select("_hot")
    )

    def filter_rows(rows: DataFrame, hot: bool) -> DataFrame:
        return rows.join(
            broadcast(hot_keys),
            key_hash == col("_hot"),
            "left_semi" if hot else "left_anti",
        )

    return None if hot_keys.isEmpty() else filter_rows


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality, keeping the key columns of ``left``."""
    key_aliases = {name: f"_key_{name}" for name in keys}
    condition = " AND ".join(
        f"{name} <=> {alias}" for name, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with a null-safe match in ``keys`` on all of its columns."""
    return null_safe_join(rows, keys, keys.columns, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no null-safe match in ``keys``."""
    return null_safe_join(rows, keys, keys.columns, "left_anti")


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those definitely absent from ``keys`` and possible matches that need an exact join.

    Neither output is shuffled: the keys are broadcast as a Bloom filter of bounded size.
    """
    cast_keys = [
        col(name).try_cast(rows.schema[name].dataType) for name in keys.columns
    ]
    block_index = pmod(xxhash64(*cast_keys), lit(SIEVE_ROWS))
    masks = {
        f"_word{n}": f"shiftleft(1L, int(shiftright(_hash, {32 + 6 * n}) & 63))"
        for n in range(_SIEVE_WORDS)
    }
    hashes = {"_hash": xxhash64(*cast_keys), "_place": block_index}
    words = [expr(f"bit_or({mask}) AS {word}") for word, mask in masks.items()]
    bloom_filter = materialized(keys.withColumns(hashes).groupBy("_place").agg(*words))
    probed = rows.withColumns(hashes).join(broadcast(bloom_filter), "_place", "left")
    might_match = " AND ".join(
        f"(coalesce({word}, 0) & {mask}) != 0" for word, mask in masks.items()
    )
    return probed.filter(f"NOT ({might_match})").select(rows.columns), probed.filter(
        might_match
    ).select(rows.columns)
