"""A Bloom filter over test item n-grams that rules out most documents before automaton matching."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, lit, pmod

from shelfcast.llm.arrays import apply_in_slices, row_sums, split_batches
from shelfcast.llm.tables import stored
from shelfcast.llm.words import ALPHANUMERIC, Words, mix64

# Caps the collected and broadcast filter, in 64-bit cells. A fuller filter only raises the false positive rate.
MAX_CELLS = 8 << 20
_CELLS_PER_WINDOW = 2
_BITS_PER_WINDOW = 8


def may_contain_window(
    text: Column,
    items: DataFrame,
    ngram_length_fn: Callable[[int], int],
    max_cells: int = MAX_CELLS,
) -> Column:
    """Flag every text that contains an n-gram of an item, with few false positives. Texts and items must not be null.

    ``ngram_length_fn`` maps an item's word count to the length of its n-grams.
    """

    def hash_item_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            lengths = np.array(
                [
                    ngram_length_fn(count)
                    for count in _split_words(batch["text"]).counts.tolist()
                ]
            )
            for length in np.unique(lengths).tolist():
                hashes, _ = _split_words(
                    batch["text"].filter(lengths == length)
                ).windows(length)
                columns = [
                    np.full(len(hashes), length),
                    hashes.view(np.int64),
                    _bit_masks(hashes),
                ]
                yield pa.record_batch(columns, ["length", "window", "mask"])

    ngrams = stored(
        items.select("text").mapInArrow(
            hash_item_ngrams, "length long, window long, mask long"
        )
    )
    counts = dict(ngrams.groupBy("length").count().collect())
    cells = np.zeros(
        min(_CELLS_PER_WINDOW * sum(counts.values()) + 1, max_cells), np.int64
    )
    cell_index = pmod("window", lit(len(cells))).alias("cell")
    cell_masks = ngrams.groupBy(cell_index).agg(bit_or("mask").alias("mask")).toArrow()
    cells[cell_masks["cell"].to_numpy()] = cell_masks["mask"].to_numpy()
    broadcast_cells = items.sparkSession.sparkContext.broadcast(cells)

    @arrow_udf("boolean")
    def passes_filter(texts: pa.Array) -> pa.Array:
        return apply_in_slices(
            partial(_probe_filter, cells=broadcast_cells.value, lengths=list(counts)),
            texts,
        )

    return passes_filter(text)


def _probe_filter(
    texts: pa.Array, cells: np.ndarray, lengths: Sequence[int]
) -> pa.Array:
    words = _split_words(texts)
    is_candidate = np.zeros(len(texts), bool)
    for length in lengths:
        hashes, bounds = words.windows(length)
        masks = _bit_masks(hashes)
        is_candidate |= (
            row_sums(
                (cells[hashes.view(np.int64) % len(cells)] & masks) == masks, bounds
            )
            > 0
        )
    return pa.array(is_candidate)


def _split_words(texts: pa.Array) -> Words:
    return Words(texts, ALPHANUMERIC, fold_case=True)


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    """Return the bitmask that each n-gram hash sets in its cell."""
    mixed = mix64(hashes)
    masks = np.zeros(len(hashes), np.uint64)
    for i in range(_BITS_PER_WINDOW):
        masks |= np.uint64(1) << (mixed >> 6 * i & 63)
    return masks.view(np.int64)
