"""Exact Jaccard self-join of a corpus on word shingles, using a distributed count-vector R-tree.

1. Count shingles across the corpus and apply prefix filtering: two similar sets must share one of their rarest
   shingles, so a document whose rarest shingles are all unique has no matches. Only the number of unique shingles
   matters, so documents that agree on that number and on all other shingles are treated as *copies* and joined once.
2. Assign the remaining sets to pages of bounded size, co-locating those that share rare shingles. Each page is one
   R-tree (``count_rtree``).
3. Each set probes its own page and every lower-numbered page that contains one of its rarest shingles, so each
   candidate pair is compared exactly once. The tree prunes pairs by an overlap bound, and the rest are verified.
4. Each page emits a link count per set and a spanning forest of the links, never the pairs themselves.

Copies add no search cost however many there are, including those that differ in a serial number or timestamp. In a
cluster whose members all differ by more than that, the search cost is quadratic in the cluster size, as is the number
of links; the work is spread over as many tasks as needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from shelfcast.llm.arrays import lengths_to_bounds, row_sums, split_batches
from shelfcast.llm.components import component_roots
from shelfcast.llm.count_rtree import SetIndex
from shelfcast.llm.documents import doc_id, row_key, text_or_empty
from shelfcast.llm.frequencies import (
    SHARD_BYTES,
    ShardFingerprints,
    with_corpus_frequencies,
)
from shelfcast.llm.tables import HotKeySalts, part_count, stored, unique_column_name
from shelfcast.llm.words import Words, mix64

# Shingles per page. Each set counts as ``_SET_OVERHEAD`` extra shingles, which also bounds the number of sets per page.
PAGE_SHINGLES = 200_000
_SET_OVERHEAD = 250
_PROFILES_SCHEMA = (
    "key struct<id: long, hash: long>, doc_id long, n_shingles long, "
    "digest binary, copies_link boolean, rarest array<long>, text string"
)


def similarity_clusters(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    page_shingles: int = PAGE_SHINGLES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id``, ``n_links``, ``key`` and cluster ``first_key``.

    Words are split on ASCII whitespace, with A-Z lower-cased. A document's set is its distinct shingles of
    ``shingle_words`` words, or its whole word sequence if it is shorter. Two rows are linked if their Jaccard
    similarity is at least ``percent`` percent; fully duplicated rows are linked like any other copies. A text that is
    null or has no words has an empty set and no links. ``component_id`` is the smallest id in the connected component,
    or null if all its ids are null.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle has at least one word, and percent is above 0 and at most 100"
        )
    keyed_docs = docs.select(row_key().alias("key"), doc_id(), text_or_empty())
    fingerprint_shard = partial(
        _fingerprint_shingles, shingle_words=shingle_words, percent=percent
    )
    profiles = stored(
        with_corpus_frequencies(
            keyed_docs, fingerprint_shard, _PROFILES_SCHEMA, shard_bytes
        )
    )
    candidates = profiles.filter("digest IS NOT NULL")
    sets = _distinct_sets(candidates)
    search = partial(_search_pages, shingle_words=shingle_words, percent=percent)
    links = stored(
        _page_visits(sets, page_shingles).mapInArrow(
            search, "set_id long, linked long, n_links long"
        )
    )
    clustered = HotKeySalts(sets.select("digest", "copies")).join(
        candidates, _build_clusters(sets, links), "digest", by="key"
    )
    return clustered.unionByName(
        profiles.filter("digest IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "if(n_links > 0, component_id, doc_id) AS component_id",
        "nvl(n_links, 0) AS n_links",
        "key",
        "if(n_links > 0, first_key, key) AS first_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from ``similarity_clusters``, preserving all columns.

    Rows with the same id and text are deduplicated to one. Texts without words have no links, so they are also kept.
    """
    key_col = unique_column_name(docs, "_key")
    row_number_col = unique_column_name(docs, "_copy")
    duplicate_keys = (
        similarity_clusters(docs, shingle_words, percent)
        .filter("key != first_key")
        .select(col("key").alias(key_col))
    )
    retained_docs = docs.withColumn(key_col, row_key()).join(
        stored(duplicate_keys), key_col, "left_anti"
    )
    tiebreak_cols = [
        col(f"`{name.replace('`', '``')}`") for name in docs.columns if name != "text"
    ]
    dedup_window = Window.partitionBy(key_col).orderBy(
        struct(*tiebreak_cols).cast("string")
    )
    return (
        retained_docs.withColumn(row_number_col, row_number().over(dedup_window))
        .filter(col(row_number_col) == 1)
        .drop(key_col, row_number_col)
    )


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle fingerprints in ascending order, as a ragged array."""
    shingles, bounds = Words(texts, fold_case=True).windows(
        shingle_words, keep_short=True
    )
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[bounds] = True
    return shingles[is_first[:-1]], lengths_to_bounds(row_sums(is_first[:-1], bounds))


def _fingerprint_shingles(
    docs: pa.Table, shingle_words: int, percent: int
) -> ShardFingerprints:
    shingles, bounds = shingle_sets(docs["text"], shingle_words)

    def build_profiles(log_counts: np.ndarray) -> pa.Table:
        """Give each candidate row a ``digest`` shared by its copies; only one copy per shard keeps the set data."""
        sizes = np.diff(bounds)
        shared_sizes = row_sums(log_counts > 0, bounds)
        # A similar set can be missing at most this many of the row's non-unique shingles.
        max_missing = shared_sizes - (percent * sizes + 99) // 100
        masked_shingles = np.where(log_counts > 0, shingles, 1)
        checksums = np.column_stack(
            [
                row_sums(masked_shingles, bounds),
                row_sums(mix64(masked_shingles), bounds),
            ]
        )
        digests, rarest, text_indices = ([None] * len(docs) for _ in range(3))
        seen = set()
        for row in np.flatnonzero((max_missing >= 0) & (sizes > 0)).tolist():
            digests[row] = digest = checksums[row].tobytes()
            if digest not in seen:
                seen.add(digest)
                shared_indices = bounds[row] + np.flatnonzero(
                    log_counts[bounds[row] : bounds[row + 1]]
                )
                by_rarity = shared_indices[
                    np.argsort(log_counts[shared_indices], kind="stable")
                ]
                rarest[row], text_indices[row] = (
                    shingles[by_rarity[: max_missing[row] + 1]].view(np.int64),
                    row,
                )
        return pa.table(
            {
                "key": docs["key"],
                "doc_id": docs["doc_id"],
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "copies_link": 100 * shared_sizes
                >= percent * (2 * sizes - shared_sizes),
                "rarest": pa.array(rarest, pa.list_(pa.int64())),
                "text": docs["text"].take(pa.array(text_indices, pa.int64())),
            }
        )

    return ShardFingerprints(shingles, build_profiles)


def _distinct_sets(candidates: DataFrame) -> DataFrame:
    sets = candidates.groupBy("digest", "n_shingles", "copies_link").agg(
        count("*").alias("copies"),
        *(F.min(name).alias(name) for name in ("doc_id", "key")),
        *(first(name, ignorenulls=True).alias(name) for name in ("rarest", "text")),
    )
    return stored(sets.withColumn("set_id", monotonically_increasing_id()))


def _assign_pages(sets: DataFrame, page_shingles: int) -> tuple[DataFrame, HotKeySalts]:
    """Return the ``page`` of each set that shares any of its rarest ``shingles``, and the salts for those shingles."""
    weight = (col("n_shingles") + _SET_OVERHEAD).alias("weight")
    postings = sets.select("set_id", weight, explode("rarest").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("set_id").alias("family")
    )
    shingle_stats = stored(shingle_stats.filter("holders > 1"))
    shingle_salts = HotKeySalts(shingle_stats.select("shingle", "holders"))
    members = stored(
        shingle_salts.join(postings, shingle_stats, "shingle", by="set_id")
        .groupBy("set_id", "weight")
        .agg(F.min("family").alias("family"), collect_list("shingle").alias("shingles"))
    )
    n_parts = ceil(F.sum("weight") / page_shingles).alias("parts")
    family_stats = stored(
        members.groupBy("family").agg(count("*").alias("members"), n_parts)
    )
    n_pages = part_count(members, col("weight"), page_shingles)
    page = pmod(xxhash64("family", pmod(xxhash64("set_id"), "parts")), lit(n_pages))
    members = HotKeySalts(family_stats.select("family", "members")).join(
        members, family_stats, "family", by="set_id"
    )
    return (
        stored(members.select("set_id", page.alias("page"), "shingles")),
        shingle_salts,
    )


def _page_visits(sets: DataFrame, page_shingles: int) -> DataFrame:
    """Return each page's indexed sets followed by the sets that probe it. Hot pages are replicated across salts."""
    assignments, shingle_salts = _assign_pages(sets, page_shingles)
    postings = assignments.select(
        "set_id", col("page").alias("home"), explode("shingles").alias("shingle")
    )
    inverted_index = postings.select("shingle", col("home").alias("page")).distinct()
    probes = shingle_salts.join(
        postings, inverted_index, "shingle", by="set_id"
    ).filter("page < home")
    probes = stored(probes.select("set_id", "page").distinct())
    page_salts = HotKeySalts(probes.groupBy("page").count())
    indexed_sets = page_salts.replicate(
        assignments.select("set_id", "page"), "page"
    ).withColumn("visitor", lit(False))
    probe_sets = page_salts.spread(probes, "page", by="set_id").withColumn(
        "visitor", lit(True)
    )
    return (
        indexed_sets.unionByName(probe_sets)
        .join(sets.select("set_id", "copies", "text"), "set_id")
        .repartition("page", "lane")
        .sortWithinPartitions("page", "lane", "visitor")
    )


def _search_pages(
    batches: Iterable[pa.RecordBatch], shingle_words: int, percent: int
) -> Iterator[pa.RecordBatch]:
    for (_, salt, is_probe), group in groupby(
        _split_batches_by_group(batches), key=lambda keyed_batch: keyed_batch[0]
    ):
        query_batches = (batch for _, batch in group)
        if not is_probe:
            indexed_sets = pa.concat_batches(list(query_batches))
            index = SetIndex(*shingle_sets(indexed_sets["text"], shingle_words))
            query_batches = [indexed_sets] if salt == 0 else []
        for batch in query_batches:
            matches = index.similar(
                *shingle_sets(batch["text"], shingle_words), percent
            )
            yield _summarize_matches(matches, indexed_sets, batch if is_probe else None)


def _split_batches_by_group(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in split_batches(batches):
        start = 0
        for group_key, rows in groupby(
            zip(*(batch[name].to_pylist() for name in ("page", "lane", "visitor")))
        ):
            length = sum(1 for _ in rows)
            yield group_key, batch.slice(start, length)
            start += length


def _summarize_matches(
    matches: Iterable[tuple[int, np.ndarray]],
    indexed_sets: pa.RecordBatch,
    probe_sets: pa.RecordBatch | None,
) -> pa.RecordBatch:
    """For each set with matches, return the number of matching documents and the smallest connected set id."""
    sets = pa.Table.from_batches(
        [indexed_sets, probe_sets] if probe_sets else [indexed_sets]
    )
    set_ids = sets["set_id"].to_numpy()
    copies = sets["copies"].to_numpy()
    roots = set_ids.copy()
    n_links = np.zeros(len(set_ids), np.int64)
    for query_idx, match_indices in matches:
        query_idx += len(indexed_sets) if probe_sets else 0
        match_indices = match_indices[match_indices < query_idx]
        if len(match_indices):
            n_links[query_idx] += copies[match_indices].sum()
            n_links[match_indices] += copies[query_idx]
            roots_to_merge = np.unique(
                np.append(roots[match_indices], roots[query_idx])
            )
            roots[np.isin(roots, roots_to_merge[1:])] = roots_to_merge[0]
    return pa.record_batch(
        {"set_id": set_ids, "linked": roots, "n_links": n_links}
    ).filter(n_links > 0)


def _build_clusters(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``component_id``, ``first_key`` and ``n_links`` for each ``digest``."""
    roots = component_roots(links.select("set_id", "linked")).toDF("set_id", "root")
    members = stored(
        sets.join(roots, "set_id", "left")
        .join(
            links.groupBy("set_id").agg(F.sum("n_links").alias("others")),
            "set_id",
            "left",
        )
        .withColumn("n_links", expr("if(copies_link, copies - 1, 0) + nvl(others, 0)"))
        .selectExpr("digest", "doc_id", "key", "nvl(root, set_id) AS root", "n_links")
    )
    min_aggs = [F.min("doc_id").alias("component_id"), F.min("key").alias("first_key")]
    clusters = stored(members.groupBy("root").agg(count("*").alias("sets"), *min_aggs))
    members = HotKeySalts(clusters.select("root", "sets")).join(
        members, clusters, "root", by="digest"
    )
    return members.select("digest", "component_id", "first_key", "n_links")
