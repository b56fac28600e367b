"""Find exact duplicates by inserting text bytes into Patricia tries, whose terminal nodes track the row to keep.

Each input task first deduplicates map-side in a trie, so a text is shuffled at most a few times per task, however many
rows contain it. Texts are then partitioned by length and hash, and each partition builds one trie. A trie that exceeds
its memory limit spills whole subtrees to shared storage; these are repartitioned until every text is finalised.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    xxhash64,
)

from shelfcast.llm.arrays import SLICE_BYTES, split_batches
from shelfcast.llm.documents import MAX_DOC_ID, doc_id, text_or_empty
from shelfcast.llm.patricia import Entry, PatriciaTrie
from shelfcast.llm.tables import HotKeySalts, part_count, stored

TRIE_BYTES = 64 << 20
# Sentinel for a null id in a trie. It sorts after every real id, so non-null ids take precedence.
_NULL_ID = MAX_DOC_ID + 1
# Pending entries have ``text`` set; finalised entries have ``text_sha256`` instead.
_ENTRIES_SCHEMA = "text binary, text_sha256 string, owner long, copies long"
_ARROW_ENTRIES = pa.struct(
    {
        "text": pa.binary(),
        "text_sha256": pa.string(),
        "owner": pa.int64(),
        "copies": pa.int64(),
    }
)


def exact_duplicates(
    docs: DataFrame,
    keep_largest: bool = False,
    normalised: Column | None = None,
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, its group's ``keep_id`` and ``group_size``, a ``kept`` flag and ``text_sha256``.

    Texts are compared byte by byte, using the ``normalised`` expression if given; null is treated as empty. Each
    duplicate group keeps the row with the smallest id, or the largest with ``keep_largest``. Non-null ids take
    precedence, so ``keep_id`` is null only if all ids in the group are. Rows with the same id and text are all counted
    and get the same result.
    """
    text = text_or_empty() if normalised is None else coalesce(normalised, lit(""))
    texts = docs.select(doc_id(), text.cast("binary").alias("text"))

    # Tries keep the smallest ``owner``, and inverting the bits of ids reverses their order.
    def apply_id_order(ids: Column) -> Column:
        return bitwise_not(ids) if keep_largest else ids

    entries = texts.select(
        "text", apply_id_order(col("doc_id")).alias("owner"), lit(1).alias("copies")
    )
    groups = _deduplicate_entries(entries, trie_bytes).select(
        "text_sha256", "copies", apply_id_order(col("owner")).alias("keep_id")
    )
    rows = texts.select("doc_id", sha2("text", 256).alias("text_sha256"))
    rows = HotKeySalts(groups.drop("keep_id")).join(
        rows, groups, "text_sha256", by="doc_id"
    )
    return rows.selectExpr(
        "doc_id",
        "keep_id",
        "copies AS group_size",
        "doc_id <=> keep_id AS kept",
        "text_sha256",
    )


def _deduplicate_entries(entries: DataFrame, trie_bytes: int) -> DataFrame:
    """Return one entry per distinct text."""
    n_partitions = part_count(entries, octet_length("text") + 500, trie_bytes // 2)
    entries = entries.mapInArrow(
        partial(_deduplicate_with_trie, trie_bytes=trie_bytes, settle=False),
        _ENTRIES_SCHEMA,
    )
    finalised = []
    for attempt in count():
        repartitioned = entries.repartition(
            n_partitions, octet_length("text"), xxhash64("text", lit(attempt))
        )
        merged = stored(
            repartitioned.mapInArrow(
                partial(_deduplicate_with_trie, trie_bytes=trie_bytes, settle=True),
                _ENTRIES_SCHEMA,
            )
        )
        finalised.append(merged.filter("text_sha256 IS NOT NULL"))
        entries = merged.filter("text_sha256 IS NULL")
        if entries.isEmpty():
            return reduce(DataFrame.union, finalised)


def _deduplicate_with_trie(
    batches: Iterable[pa.RecordBatch], trie_bytes: int, settle: bool
) -> Iterator[pa.RecordBatch]:
    """Merge duplicate texts. ``settle`` means the task has all copies of its texts, so unspilled entries are final."""
    trie = PatriciaTrie()

    def insert_and_spill() -> Iterator[Entry]:
        for batch in split_batches(batches):
            for text, owner, copies in zip(
                *(batch[name].to_pylist() for name in ("text", "owner", "copies"))
            ):
                entry = Entry(text, _NULL_ID if owner is None else owner, copies)
                if not trie.insert(entry):
                    yield entry
                elif trie.size > trie_bytes:
                    yield from trie.spill(close=settle)

    yield from _entries_to_batches(insert_and_spill(), settled=False)
    yield from _entries_to_batches(trie.entries(), settled=settle)


def _entries_to_batches(
    entries: Iterable[Entry], settled: bool
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for text, owner, copies in entries:
        text_fields = (
            (None, hashlib.sha256(text).hexdigest()) if settled else (text, None)
        )
        rows.append((*text_fields, None if owner == _NULL_ID else owner, copies))
        batch_bytes += len(text) + 100
        if batch_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(rows, _ARROW_ENTRIES))
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _ARROW_ENTRIES))
