"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length id encoding with random access.

An id is split into chunks of bits, least significant first. Level 0 holds the first chunk of every id, level 1 the
second chunk of the ids that need one, and so on. A level also stores a continuation bitmap and a rank directory with
the number of set bits before each 512-bit block. The rank of an id's bit is its index in the next level, so any id can
be looked up with a few small reads per level, without decoding its neighbours.

All numbers are little-endian. The layout is::

    number of levels (u64), and per level its chunk width and its number of chunks (u64 each)
    per level: the packed chunks, and on all but the last level the bitmap and the rank directory (u32 each)
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

# Chunk width in bits for each level. Every width divides 8, and together they cover any 32-bit id.
CHUNK_WIDTHS = (8, 4, 4, 8, 8)
_RANK_BITS = 512


def encode(ids: np.ndarray, widths: Sequence[int] = CHUNK_WIDTHS) -> bytes:
    header, sections = [], []
    for width in widths:
        if 8 % width:
            raise ValueError("a chunk's width must divide a byte")
        header += [width, len(ids)]
        sections.append(_pack_chunks(ids.astype(np.uint8) & (1 << width) - 1, width))
        has_next_chunk = ids >= 1 << width
        ids = ids.compress(has_next_chunk) >> width
        if not len(ids):
            return b"".join([np.array([len(header) // 2, *header], "<u8"), *sections])
        bitmap = np.packbits(has_next_chunk, bitorder="little")
        popcounts = np.add.reduceat(
            np.bitwise_count(bitmap),
            np.arange(0, len(bitmap), _RANK_BITS // 8),
            dtype=np.int64,
        )
        sections += [bitmap, (np.cumsum(popcounts) - popcounts).astype("<u4")]
    raise ValueError(f"an id needs more than the {sum(widths)} bits of all levels")


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    chunks_per_byte = 8 // width
    packed = np.zeros(-(-len(chunks) // chunks_per_byte), np.uint8)
    for slot in range(chunks_per_byte):
        slot_chunks = chunks[slot::chunks_per_byte]
        packed[: len(slot_chunks)] |= slot_chunks << slot * width
    return packed


class _Level(NamedTuple):
    """A level's chunk width and the byte offsets of its three sections."""

    width: int
    chunks: int
    bitmap: int
    ranks: int


class AddressableCodes:
    """Random-access reader for encoded ids, backed by a ``read_bytes(offset, size)`` callback."""

    def __init__(self, read_bytes: Callable[[int, int], bytes]):
        self._read = read_bytes
        num_levels = int.from_bytes(read_bytes(0, 8), "little")
        header = (
            np.frombuffer(read_bytes(8, 16 * num_levels), "<u8")
            .reshape(num_levels, 2)
            .tolist()
        )
        self._length = header[0][1]
        self._levels, offset = [], 8 + 16 * num_levels
        for width, count in header:
            bitmap_offset = offset + -(-count * width // 8)
            ranks_offset = bitmap_offset + -(-count // 8)
            self._levels.append(_Level(width, offset, bitmap_offset, ranks_offset))
            offset = ranks_offset + 4 * -(-count // _RANK_BITS)

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, position: int) -> int:
        return int(self.run(position, 1)[0])

    def run(self, start: int, count: int) -> np.ndarray:
        """Decode ``count`` consecutive ids. Their chunks are contiguous, so each level needs only one rank query."""
        if not 0 <= start <= start + count <= len(self):
            raise IndexError(f"{count} ids from {start} are not among {len(self)}")
        return self._run(0, start, count)

    def _run(self, depth: int, start: int, count: int) -> np.ndarray:
        level = self._levels[depth]
        ids = self._fields(level.chunks, level.width, start, count).astype("<u4")
        if depth + 1 < len(self._levels):
            continued_idx = np.flatnonzero(
                self._fields(level.bitmap, 1, start, count).view(bool)
            )
            if len(continued_idx):
                ids[continued_idx] |= (
                    self._run(depth + 1, self._rank(level, start), len(continued_idx))
                    << level.width
                )
        return ids

    def _rank(self, level: _Level, position: int) -> int:
        block, bit_offset = divmod(position, _RANK_BITS)
        block_rank = int.from_bytes(self._read(level.ranks + 4 * block, 4), "little")
        return block_rank + int(
            self._fields(level.bitmap, 1, position - bit_offset, bit_offset).sum()
        )

    def _fields(self, offset: int, width: int, start: int, count: int) -> np.ndarray:
        fields_per_byte = 8 // width
        first_byte, first_slot = divmod(start, fields_per_byte)
        packed = np.frombuffer(
            self._read(
                offset + first_byte, -(-(first_slot + count) // fields_per_byte)
            ),
            np.uint8,
        )
        fields = np.empty(len(packed) * fields_per_byte, np.uint8)
        for slot in range(fields_per_byte):
            fields[slot::fields_per_byte] = packed >> slot * width & (1 << width) - 1
        return fields[first_slot : first_slot + count]
