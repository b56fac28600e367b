"""Remove passages that occur more than once in the corpus, found by doubling the window length at each level.

A window of words can only repeat if every shorter window inside it does, so short windows are counted first across the
whole corpus. Only runs of repeated windows remain candidates for the next level, which counts windows twice as long.
This continues until the target length is reached or no candidates remain. The first level prunes most of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_set, lit, struct

from shelfcast.llm.arrays import apply_in_slices
from shelfcast.llm.documents import row_key, text_or_empty, join_row_results
from shelfcast.llm.frequencies import (
    SHARD_BYTES,
    ShardFingerprints,
    with_corpus_frequencies,
)
from shelfcast.llm.tables import stored
from shelfcast.llm.words import ARROW_SPANS, SPANS_SCHEMA, Words, merge_spans

# Shorter windows repeat by chance so often that counting them prunes few candidates.
_MIN_WINDOW_LENGTH = 8
_PASSAGES_SCHEMA = "key struct<id: long, hash: long>, start long, end long, text string"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    output: str = "repeats",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are removed, including those
    within one document or in duplicate rows, so no tie-breaking is needed. Repeats are detected on the input, not on
    the text left after removal. ``output`` contains ``n_words``, ``n_removed``, the removed word ``spans`` and the
    remaining ``text``. Null or empty text has no words and yields empty text; text shorter than a window is unchanged.
    """
    passages = find_repeated_passages(docs, window, shard_bytes)
    spans = passages.groupBy("key").agg(
        collect_set(struct("start", "end")).alias("spans")
    )

    @arrow_udf(f"n_words long, n_removed long, spans {SPANS_SCHEMA}, text string")
    def remove_spans_udf(texts: pa.Array, found: pa.Array) -> pa.Array:
        return apply_in_slices(_remove_spans, texts, found)

    return join_row_results(docs, stored(spans), output).withColumn(
        output, remove_spans_udf(text_or_empty(), output)
    )


def find_repeated_passages(
    docs: DataFrame, window: int, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return each maximal run of repeated windows: its row ``key``, ``start`` and ``end`` word offsets and ``text``."""
    passages = docs.select(
        row_key().alias("key"), lit(0).cast("long").alias("start"), text_or_empty()
    )
    for length in level_lengths(window):
        passages = _next_level(passages, length, window, shard_bytes)
        if passages.isEmpty():
            break
    return passages


def find_repeats_by_window(
    docs: DataFrame, window: int, shard_bytes: int = SHARD_BYTES
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each window size with its ``find_repeated_passages`` result, doubling ``window`` until no repeats remain.

    This shows how long the repeats in a corpus are, which helps to choose a window size for removal. Removal itself
    needs no level beyond its window, because every longer repeat is covered by repeated windows.
    """
    passages = find_repeated_passages(docs, window, shard_bytes)
    while not passages.isEmpty():
        yield window, passages
        window *= 2
        passages = _next_level(passages, window, window, shard_bytes)


def level_lengths(window: int) -> list[int]:
    """Return each level's window length, doubling up to ``window``. The halves of an odd length overlap by one word."""
    if window < 1:
        raise ValueError("a window has at least one word")
    half = (window + 1) // 2
    return [*level_lengths(half), window] if half >= _MIN_WINDOW_LENGTH else [window]


def _next_level(
    passages: DataFrame, length: int, window: int, shard_bytes: int
) -> DataFrame:
    """Return the runs of repeated ``length``-word windows in the passages that span at least ``window`` words."""
    fingerprint_shard = partial(_fingerprint_windows, length=length, window=window)
    return stored(
        with_corpus_frequencies(
            passages, fingerprint_shard, _PASSAGES_SCHEMA, shard_bytes
        )
    )


def _fingerprint_windows(
    passages: pa.Table, length: int, window: int
) -> ShardFingerprints:
    words = Words(passages["text"])
    fingerprints, bounds = words.windows(length)

    def extract_repeated_runs(magnitudes: np.ndarray) -> pa.Table:
        repeated = np.flatnonzero(magnitudes)
        passage_idx = np.searchsorted(bounds, repeated, "right") - 1
        # Adding the passage index leaves a gap between passages, so a run never spans two of them.
        is_boundary = np.diff(repeated + passage_idx, prepend=-2, append=-2) != 1
        firsts = repeated[is_boundary[:-1]]
        lasts = repeated[is_boundary[1:]]
        passage_idx = passage_idx[is_boundary[:-1]]
        starts = firsts - bounds[passage_idx]
        ends = lasts - bounds[passage_idx] + length
        long_enough = ends - starts >= window
        starts = starts[long_enough]
        ends = ends[long_enough]
        passage_idx = passage_idx[long_enough]
        doc_offsets = passages["start"].to_numpy()[passage_idx]
        batch_offsets = words.bounds[passage_idx]
        return pa.table(
            {
                "key": passages["key"].take(passage_idx),
                "start": doc_offsets + starts,
                "end": doc_offsets + ends,
                "text": words.passages(
                    batch_offsets + starts, batch_offsets + ends - 1
                ),
            }
        )

    # A hash collision at a lower level only delays pruning a candidate, so only the last level needs a second hash.
    if length < window:
        return ShardFingerprints(fingerprints, extract_repeated_runs)
    return ShardFingerprints(
        fingerprints, extract_repeated_runs, lambda: words.windows(length, seed=1)[0]
    )


def _remove_spans(texts: pa.Array, found: pa.Array) -> pa.Array:
    words = Words(texts)
    spans = [
        merge_spans((span["start"], span["end"]) for span in row or ())
        for row in found.to_pylist()
    ]
    columns = {
        "n_words": pa.array(words.counts),
        "n_removed": pa.array(
            [sum(end - start for start, end in row) for row in spans], pa.int64()
        ),
        "spans": pa.array(spans, ARROW_SPANS),
        "text": pa.array(
            [words.without(idx, row) for idx, row in enumerate(spans)], pa.binary()
        ).view(pa.string()),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
