"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

Pieces of equal length are interchangeable, so bin packing for the whole corpus is planned from its length histogram,
which has at most ``capacity`` rows (see ``bin_slack``). The pieces of each length are then numbered, and that number
determines each piece's position in the plan. The pieces themselves stay on the executors.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    crc32,
    get,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from shelfcast.llm.arrays import (
    lengths_to_bounds,
    concat_ranges,
    split_batches,
    to_binary,
)
from shelfcast.llm.bin_slack import plan_bins
from shelfcast.llm.documents import doc_id, text_or_empty
from shelfcast.llm.tables import assign_bundles, stored
from shelfcast.llm.tokenization import broadcast_encoder

# Approximate salt bucket size for numbering pieces of one length. The square root of their count is used if larger.
_PIECES_PER_SALT = 256


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per document piece, with its zero-based ``sequence_id`` and its ``offset`` in that sequence.

    Each document is encoded as its token ids followed by ``end_id``; null or empty text yields only ``end_id``.
    Documents longer than ``capacity`` are split into pieces of that size plus a remainder. Each piece has a ``doc_id``,
    a ``piece`` index, its ``start`` in the document, its ``length``, its ``ids`` as little-endian 32-bit integers, and
    their checksum ``ids_crc32``. Rows with a null or duplicate id are packed like any other. Pieces of equal length are
    assigned by a hash of id and content, so the result does not depend on the input partitioning.
    """
    pieces = stored(
        _pieces(docs, tokenizer_file, end_id, capacity).withColumn(
            "ids_crc32", crc32("ids")
        )
    )
    histogram = dict(pieces.groupBy("length").count().collect())
    layout = _PackingLayout(histogram, capacity)

    @arrow_udf("sequence_id long, offset long")
    def assign_positions(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        return layout.places(lengths.to_numpy(), numbers.to_numpy())

    packed = _number_pieces(pieces, histogram, capacity).withColumn(
        "place", assign_positions("length", "number")
    )
    return packed.select(*pieces.columns, "place.*")


def build_training_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
        "parts"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def _pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids, doc_bounds = encoder().encode(batch["text"], end_id)
            piece_counts = -(-np.diff(doc_bounds) // capacity)
            row_idx = np.repeat(np.arange(len(batch)), piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            piece_bounds = np.append(
                doc_bounds[row_idx] + piece_idx * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": np.diff(piece_bounds),
                    "ids": to_binary(ids, piece_bounds),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(doc_id(), text_or_empty()).mapInArrow(tokenize_and_split, schema)


def _number_pieces(
    pieces: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Add a consecutive zero-based ``number`` per length, salting so that no task holds all pieces of one length."""
    counts = np.array([histogram.get(length, 0) for length in range(capacity + 1)])
    salt_counts = lit(
        np.minimum(counts // _PIECES_PER_SALT, np.sqrt(counts).astype(np.int64)) + 1
    )
    content_cols = ["doc_id", "piece", "ids_crc32"]
    pieces, _ = assign_bundles(pieces, xxhash64(*content_cols), 4 * col("length") + 64)
    key_cols = [*content_cols, "bundle"]
    pieces = pieces.withColumn(
        "lane", pmod(xxhash64(*key_cols), get(salt_counts, col("length").cast("int")))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    bucket_offsets = (
        pieces.groupBy("length", "lane")
        .count()
        .select("length", "lane", preceding_count.alias("first"))
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy("length", "lane").orderBy(*key_cols)) - 1
    )
    return pieces.join(bucket_offsets, ["length", "lane"]).withColumn(
        "number", col("first") + index_in_bucket
    )


class _PackingLayout:
    """The packing plan as blocks of slots. Each block holds adjacent equal-length pieces in consecutive sequences."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        # Starting rank for each length, with all pieces ordered globally by length and number.
        self._queue = lengths_to_bounds(
            [histogram.get(length, 0) for length in range(capacity + 1)]
        )
        blocks = []
        assigned_counts = Counter()
        sequence_id = 0
        for items, repeats in plan_bins(histogram, capacity):
            offset = 0
            for length, count in items.items():
                blocks.append(
                    (
                        self._queue[length] + assigned_counts[length],
                        sequence_id,
                        count,
                        offset,
                    )
                )
                assigned_counts[length] += count * repeats
                offset += count * length
            sequence_id += repeats
        self._blocks = np.array(sorted(blocks), np.int64).reshape(-1, 4)

    def places(self, lengths: np.ndarray, numbers: np.ndarray) -> pa.Array:
        ranks = self._queue[lengths] + numbers
        first_rank, sequence_id, count, offset = self._blocks[
            np.searchsorted(self._blocks[:, 0], ranks, "right") - 1
        ].T
        repeat, slot = np.divmod(ranks - first_rank, count)
        return pa.StructArray.from_arrays(
            [sequence_id + repeat, offset + slot * lengths], ["sequence_id", "offset"]
        )
