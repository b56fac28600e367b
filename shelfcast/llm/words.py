"""Split batches of texts into words, and compute 64-bit fingerprints of words and word n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import (
    lengths_to_bounds,
    from_binary,
    concat_ranges,
    row_sums,
    to_binary,
)

Span = tuple[int, int]
# Word spans are zero-based and end-exclusive.
SPANS_SCHEMA = "array<struct<start: long, end: long>>"
ARROW_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


# Lookup tables of word bytes. All separators are ASCII, so multi-byte characters are never split.
NON_SPACE = _byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _byte_class(rb"[0-9A-Za-z\x80-\xFF]")

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


class Words:
    """Word offsets: word ``i`` spans bytes ``starts[i]:ends[i]``, and text ``t`` has words ``bounds[t]:bounds[t + 1]``."""

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        word_bytes: bytes = NON_SPACE,
        fold_case: bool = False,
    ):
        values, self._offsets = from_binary(texts)
        self._text = values.tobytes()
        self._folded = self._text.lower() if fold_case else self._text
        in_word = np.frombuffer(self._text.translate(word_bytes), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
        continues_word[self._offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self._offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def spelled(self) -> pa.Array:
        """Return every word as a byte string."""
        interleaved_offsets = np.append(
            np.stack([self.starts, self.ends], axis=1), len(self._folded)
        )
        return to_binary(
            np.frombuffer(self._folded, np.uint8), interleaved_offsets
        ).take(np.arange(len(self.starts)) * 2)

    def passages(self, first_words: np.ndarray, last_words: np.ndarray) -> pa.Array:
        """Return the original text from word ``first_words[i]`` through ``last_words[i]``, inclusive, for each ``i``."""
        byte_ranges = zip(
            self.starts[first_words].tolist(), self.ends[last_words].tolist()
        )
        return pa.array(
            [self._text[start:end] for start, end in byte_ranges], pa.binary()
        ).view(pa.string())

    def without(self, text_index: int, spans: Iterable[Span]) -> bytes:
        """Return one text with the given sorted, disjoint word spans and their trailing separators removed."""
        first_word = self.bounds[text_index]
        num_words = self.bounds[text_index + 1] - self.bounds[text_index]
        segments = []
        position = self._offsets[text_index]
        end_of_text = self._offsets[text_index + 1]
        for start, end in spans:
            segments.append(self._text[position : self.starts[first_word + start]])
            position = self.starts[first_word + end] if end < num_words else end_of_text
        return b"".join([*segments, self._text[position:end_of_text]])

    def fingerprints(self, seed: int = 0) -> np.ndarray:
        """Hash each word, reading eight bytes at a time."""
        chunks = np.ndarray(
            len(self._folded) + 1, "<u8", self._folded + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            mixed = mix64(
                (chunks[starts] & _LOW_BYTES[np.minimum(remaining, 8)])
                + np.uint64(seed)
            )
            return mix64(mixed + remaining.astype(np.uint64) * _GOLDEN_GAMMA)

        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        indices = np.repeat(long_words, extra_chunks)
        offsets = 8 * concat_ranges(1, extra_chunks)
        hashes[long_words] += row_sums(
            hash_chunks(self.starts[indices] + offsets, lengths[indices] - offsets),
            lengths_to_bounds(extra_chunks),
        )
        return hashes

    def windows(
        self, length: int, seed: int = 0, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints of each text's n-grams of ``length`` words, as a ragged array.

        With ``keep_short``, a shorter text with at least one word is padded to a single n-gram.
        """
        hashes = self.fingerprints(seed)
        counts = self.counts
        if keep_short:
            padding = np.where(counts > 0, np.maximum(length - counts, 0), 0)
            hashes = np.insert(hashes, np.repeat(self.bounds[1:], padding), 0)
            counts = counts + padding
        width = 1
        while width < length:
            step = min(width, length - width)
            hashes = mix64(hashes[:-step] * _GOLDEN_GAMMA + hashes[step:])
            width = width + step
        ngram_counts = np.maximum(counts - length + 1, 0)
        return hashes[
            concat_ranges(lengths_to_bounds(counts)[:-1], ngram_counts)
        ], lengths_to_bounds(ngram_counts)


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
