"""Store a corpus as one stream of token ids in binary files, with random access to individual ids.

A store is a directory with ``codes/*.dac`` and a Parquet ``manifest`` of each file's offset in the stream. A file is
committed only once the manifest lists it, and every task attempt writes under new names, so executor loss cannot
introduce partial or duplicate data. The file layout is little-endian::

    "TOKENDAC", the number of documents n (u64)
    n doc ids (i64), n + 1 token offsets (i64), n flags for null ids (u8)
    the ids as ``addressable_codes``
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from shelfcast.llm.addressable_codes import AddressableCodes, encode
from shelfcast.llm.arrays import lengths_to_bounds, row_slices, split_batches, to_binary
from shelfcast.llm.documents import doc_id, text_or_empty
from shelfcast.llm.tables import stored
from shelfcast.llm.tokenization import ID_TYPE, broadcast_encoder
from shelfcast.operators.ordering import running_total
from shelfcast.sources.files import Folder

# A task rolls over to a new file at this many tokens. It needs about 25 bytes of memory per token.
FILE_TOKENS = 4 << 20
_READ_TOKENS = 1 << 20
_MAGIC = b"TOKENDAC"


class TokenStore:
    """A token store in a ``folder`` shared by the executors and accessible to Arrow: a mount, HDFS, S3 or GCS."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder if ":/" in folder else os.path.abspath(folder)

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        end_id: int,
        tokens_per_file: int = FILE_TOKENS,
    ) -> TokenStore:
        """Encode each text, append ``end_id``, and write the documents in ascending order of ``doc_id``.

        A null or empty text encodes to just ``end_id``. Null ids sort last, and rows with duplicate ids are all
        written, ordered by text hash. A document is never split across files, regardless of its length.
        An existing store is never overwritten.
        """
        if Folder(self._spark, self._folder).has("manifest"):
            raise FileExistsError(f"{self._folder} already holds a token store")
        folder = self._folder
        get_encoder = broadcast_encoder(self._spark, tokenizer_file)

        def encode_file_chunks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[list[tuple]]:
            buffer, num_tokens = [], 0
            for batch in split_batches(batches):
                ids, bounds = get_encoder().encode(batch["text"], end_id)
                buffer.append((batch["doc_id"].to_pylist(), np.diff(bounds), ids))
                num_tokens += len(ids)
                if num_tokens >= tokens_per_file:
                    yield buffer
                    buffer, num_tokens = [], 0
            if buffer:
                yield buffer

        def write_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for file_index, chunk in enumerate(encode_file_chunks(batches)):
                position = {
                    "part": TaskContext.get().partitionId(),
                    "number": file_index,
                }
                yield pa.RecordBatch.from_pylist(
                    [position | _write_file(folder, *zip(*chunk))]
                )

        # Order among duplicates is irrelevant, and the source partition id lets range partitioning split large groups.
        texts = docs.select(
            doc_id(), text_or_empty(), spark_partition_id().alias("origin")
        )
        sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text"), "origin"]
        sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        files = sorted_texts.mapInArrow(
            write_partition,
            "part long, number long, file string, n_docs long, n_tokens long",
        )
        files = running_total(stored(files), "n_tokens", [col("part"), col("number")])
        manifest = files.selectExpr(
            "file", "running_total - n_tokens AS start", "n_docs", "n_tokens"
        )
        manifest.write.parquet(f"{folder}/manifest")
        return self

    def manifest(self) -> DataFrame:
        schema = "file string, start long, n_docs long, n_tokens long"
        return self._spark.read.schema(schema).parquet(f"{self._folder}/manifest")

    def documents(self) -> DataFrame:
        """Read each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and 32-bit little-endian ``ids``."""
        folder, manifest = self._folder, self.manifest()

        def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with open_token_file(f"{folder}/{entry['file']}") as (
                    doc_ids,
                    bounds,
                    codes,
                ):
                    for row_slice in row_slices(bounds, _READ_TOKENS):
                        offsets = bounds[row_slice.start : row_slice.stop + 1]
                        ids = to_binary(
                            codes.run(int(offsets[0]), int(offsets[-1] - offsets[0])),
                            offsets - offsets[0],
                        )
                        columns = [
                            doc_ids[row_slice],
                            entry["start"] + offsets[:-1],
                            np.diff(offsets),
                            ids,
                        ]
                        yield pa.record_batch(
                            columns, ["doc_id", "start", "n_tokens", "ids"]
                        )

        partitioned_manifest = manifest.repartition(max(manifest.count(), 1))
        return partitioned_manifest.mapInArrow(
            read_files, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens(self, start: int, count: int = 1) -> np.ndarray:
        """Return ``count`` ids from stream offset ``start``, using a few small reads of the files that contain them."""
        end = start + count
        overlapping_files = self.manifest().filter(
            (col("start") < end) & (col("start") + col("n_tokens") > start)
        )
        chunks = [np.empty(0, ID_TYPE)]
        for entry in overlapping_files.orderBy("start").collect():
            local_start = max(start - entry.start, 0)
            local_end = min(end - entry.start, entry.n_tokens)
            with open_token_file(f"{self._folder}/{entry.file}") as (_, _, codes):
                chunks.append(codes.run(local_start, local_end - local_start))
        if sum(map(len, chunks)) != count:
            raise IndexError(f"the stream does not hold {count} ids from {start}")
        return np.concatenate(chunks)


@contextmanager
def open_token_file(
    path: str,
) -> Iterator[tuple[pa.Array, np.ndarray, AddressableCodes]]:
    """Open a token file and yield its doc ids, their token offsets, and a lazy reader for the token ids."""
    fs, path = _resolve_filesystem(path)
    with fs.open_input_file(path) as file:
        if file.read(len(_MAGIC)) != _MAGIC:
            raise ValueError(f"{path} is not a token file")
        num_docs = int.from_bytes(file.read(8), "little")
        doc_ids = np.frombuffer(file.read(8 * num_docs), "<i8")
        bounds = np.frombuffer(file.read(8 * (num_docs + 1)), "<i8")
        null_mask = np.frombuffer(file.read(num_docs), bool)
        base = file.tell()
        yield pa.array(doc_ids, mask=null_mask), bounds, AddressableCodes(
            lambda offset, size: file.read_at(size, base + offset)
        )


def _write_file(
    folder: str,
    doc_ids: Iterable[list],
    lengths: tuple[np.ndarray],
    ids: tuple[np.ndarray],
) -> dict:
    """Write the encoded batches to one file and return its manifest entry."""
    doc_ids = pa.chunked_array(doc_ids, pa.int64())
    bounds = lengths_to_bounds(np.concatenate(lengths))
    name = f"codes/{uuid.uuid4().hex}.dac"
    fs, root = _resolve_filesystem(folder)
    fs.create_dir(f"{root}/codes")
    with fs.open_output_stream(f"{root}/{name}") as file:
        file.write(_MAGIC + len(doc_ids).to_bytes(8, "little"))
        file.write(
            doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes()
            + bounds.astype("<i8").tobytes()
        )
        file.write(doc_ids.is_null().to_numpy().tobytes())
        file.write(encode(np.concatenate(ids)))
    return {"file": name, "n_docs": len(doc_ids), "n_tokens": int(bounds[-1])}


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and path."""
    if path.startswith("file:") or ":/" not in path:
        return LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))
    return FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
