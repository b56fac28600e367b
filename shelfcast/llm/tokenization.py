"""Tokenize text with a ``tokenizers`` file, caching the ids of each distinct word per worker.

A tokenizer that pre-splits on words never merges across certain boundaries, so a text's ids are the concatenated ids
of the pieces between them. Most pieces recur, and a cache lookup is several times faster than encoding them again.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfcast.llm.arrays import (
    lengths_to_bounds,
    from_binary,
    concat_ranges,
    to_binary,
)
from shelfcast.llm.tables import broadcast_lazy

# Token ids are passed as byte strings of little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"
CACHE_BYTES = 40 << 20

# Pre-tokenizers known to split at the word boundaries below, and normalizers that preserve those boundaries.
_BYTE_LEVEL_PRETOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
_SPACELESS_PRETOKENIZER = {
    "type": "Sequence",
    "pretokenizers": [
        {
            "type": "Split",
            "pattern": {
                "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
            },
            "behavior": "Removed",
            "invert": True,
        },
        _BYTE_LEVEL_PRETOKENIZER | {"use_regex": False},
    ],
}
_FOLDING_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
_SPLITTABLE_CONFIGS = [
    (None, _BYTE_LEVEL_PRETOKENIZER),
    (_FOLDING_NORMALIZER, _SPACELESS_PRETOKENIZER),
]
# Byte pairs that straddle a word boundary: whitespace after a byte that cannot end a whitespace character, or
# a period or comma after a letter.
_WORD_END = re.compile(rb"[\x21-\x7E\xB0-\xBF][\x20\n]|[A-Za-z][.,]")
# A space begins a word if the next byte cannot start a whitespace character.
_WORD_START = re.compile(rb"\x20[\x21-\x7E\xC3-\xE0\xE4-\xF4]")

# A run of Latin letters is already a single word, so it can go straight to the model at a third of the cost.
_PLAIN_WORD = re.compile(rb"\x20?(?:[A-Za-z]++|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])++")
# Byte-level models map bytes that are not visible Latin-1 characters to code points starting at U+0100.
_VISIBLE_BYTES = {
    byte: 0x100 + index
    for index, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}


class Encoder:
    """Caching encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated and unpadded."""

    def __init__(self, tokenizer_json: str, cache_bytes: int = CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_wise, self._folds = (
            _is_splittable(json.loads(tokenizer_json)),
            self._tokenizer.normalizer is not None,
        )
        byte_pairs = [pair.to_bytes(2, "little") for pair in range(1 << 16)]
        self._ends_word = np.array(
            [self._word_wise and bool(_WORD_END.match(pair)) for pair in byte_pairs]
        )
        self._starts_word = np.array(
            [self._word_wise and bool(_WORD_START.match(pair)) for pair in byte_pairs]
        )
        self._cache_bytes = cache_bytes
        self._forget()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token ids, followed by ``end_id``, as a ragged array."""
        data, offsets = from_binary(texts)
        split_offsets = self._cuts(data, offsets)
        pieces = to_binary(data, split_offsets).dictionary_encode()
        entries = self._entries(pieces.dictionary)
        indices = pieces.indices.to_numpy()
        starts = self._bounds[entries][indices]
        lengths = (self._bounds[entries + 1] - self._bounds[entries])[indices]
        bounds = lengths_to_bounds(lengths)[np.searchsorted(split_offsets, offsets)]
        return np.insert(
            self._ids[concat_ranges(starts, lengths)], bounds[1:], end_id
        ), bounds + np.arange(len(bounds))

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        byte_pairs = np.ndarray(
            len(data), "<u2", data.tobytes() + bytes(2), strides=(1,)
        ).astype(np.intp)
        # Ignore byte pairs that span two texts.
        byte_pairs[offsets[offsets > 0] - 1] = 0
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:] = self._ends_word.take(byte_pairs)
        is_boundary[:-1] |= self._starts_word.take(byte_pairs)
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _entries(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct pieces, encoding and caching any misses."""
        if (
            self._pieces.nbytes + self._ids.nbytes + self._bounds.nbytes
            > self._cache_bytes
        ):
            self._forget()
        # The cache is probed against the batch, so it needs no hash table of its own and stays small.
        batch_indices = pc.index_in(self._pieces, pieces)
        entries = np.full(len(pieces), -1)
        entries[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        misses = np.flatnonzero(entries < 0)
        entries[misses] = len(self._pieces) + np.arange(len(misses))
        self._remember(pieces.take(misses))
        return entries

    def _remember(self, pieces: pa.Array) -> None:
        ids = []
        ends = []
        tokenize = self._tokenizer.model.tokenize
        for piece in pieces.to_numpy(zero_copy_only=False):
            if self._word_wise and _PLAIN_WORD.fullmatch(piece):
                word = (
                    piece.lstrip().decode().lower().encode() if self._folds else piece
                )
                ids += [
                    token.id
                    for token in tokenize(
                        word.decode("latin-1").translate(_VISIBLE_BYTES)
                    )
                ]
            else:
                ids += self._tokenizer.encode(
                    piece.decode("utf-8", "replace"), add_special_tokens=False
                ).ids
            ends.append(len(ids))
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._bounds = np.append(
            self._bounds, len(self._ids) + np.array(ends, np.int32)
        )
        self._ids = np.append(self._ids, np.array(ids, ID_TYPE))

    def _forget(self) -> None:
        self._pieces, self._ids, self._bounds = (
            pa.array([], pa.binary()),
            np.empty(0, ID_TYPE),
            np.zeros(1, np.int32),
        )


def _is_splittable(config: dict) -> bool:
    """Return whether this tokenizer allows texts to be split into pieces. If not, they are encoded whole."""
    return (
        (config["normalizer"], config["pre_tokenizer"]) in _SPLITTABLE_CONFIGS
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"[\s.,]", token["content"])
            for token in config["added_tokens"]
        )
    )


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer so executors do not need a copy of its file. Its size is fixed by the vocabulary."""
    return broadcast_lazy(
        spark, Encoder, Path(tokenizer_file).read_text(encoding="utf-8")
    )
