from __future__ import annotations

import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm.addressable_codes import AddressableCodes, encode
from shelfcast.llm.queries import (
    PACKING_TOKENIZER,
    STORE_TOKENIZER,
    resolve_tokenizer_file,
)
from shelfcast.llm.token_store import TokenStore
from shelfcast.llm.tokenization import Encoder
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_docs_df,
    random_text,
    assert_rows_equal,
)
from tests.support.running import settings as spark_settings

FRAGMENTS = [
    *" \n\t\r.,'!aZ7éßΣİж漢😀\x00\x1c\x85\xa0\u0301\u1680\u2003\u2028\u202f\u205f\u3000",
    *["  ", " \n", "'s", "'ll", "word", "<|endoftext|>", "<|startoftext|>"],
]


@cache
def both_encoders(name: str) -> tuple[Tokenizer, Encoder]:
    definition = Path(resolve_tokenizer_file(name)).read_text(encoding="utf-8")
    return Tokenizer.from_str(definition), Encoder(definition, cache_bytes=20_000)


def split(ids: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    return [chunk.tolist() for chunk in np.split(ids, offsets[1:])[:-1]]


@pytest.mark.parametrize("name", [STORE_TOKENIZER, PACKING_TOKENIZER])
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text(),
        max_size=8,
    )
)
@settings(max_examples=300, deadline=None, database=None)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    tokenizer, encoder = both_encoders(name)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert split(*encoder.encode(pa.array(texts, pa.string()), 2)) == expected


@pytest.mark.parametrize("name", [STORE_TOKENIZER, PACKING_TOKENIZER])
def test_encoder_matches_tokenizer_for_latin_characters_at_any_word_position(name):
    tokenizer, encoder = both_encoders(name)
    texts = [
        f"{char} A{char}b {char}c,d{char}.\n{char}{char} e"
        for char in map(chr, range(0x250))
    ]
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert split(*encoder.encode(pa.array(texts), 2)) == expected


def test_unrecognized_tokenizer_config_falls_back_to_full_text_encoding():
    definition = json.loads(
        Path(resolve_tokenizer_file(STORE_TOKENIZER)).read_text(encoding="utf-8")
    )
    definition["pre_tokenizer"]["add_prefix_space"] = True
    text = "One, two.\nThree"
    definition = json.dumps(definition)
    expected = [*Tokenizer.from_str(definition).encode(text).ids, 2]
    assert split(*Encoder(definition).encode(pa.array([text]), 2)) == [expected]


def test_trailing_spaces_are_encoded_independently_of_next_text():
    definition = json.loads(
        Path(resolve_tokenizer_file(STORE_TOKENIZER)).read_text(encoding="utf-8")
    )
    # Synthetic vocabulary with a two-space token.
    definition["model"].update(vocab={"a": 0, "Ġ": 1, "ĠĠ": 3}, merges=["Ġ Ġ"])
    assert split(
        *Encoder(json.dumps(definition)).encode(pa.array(["", "a  ", "a"]), 2)
    ) == [[2], [0, 3, 2], [0, 2]]


@pytest.mark.parametrize("widths", [(8, 4, 4, 8, 8), (1, 2, 4, 1, 8, 8, 8)])
@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 3_000])
def test_addressable_codes_round_trip_by_index_and_range(widths, count):
    rng = np.random.default_rng(count)
    ids = (rng.integers(2**32, size=count) >> rng.integers(33, size=count)).astype(
        np.uint32
    )
    data = encode(ids, widths)
    codes = AddressableCodes(lambda offset, size: data[offset : offset + size])
    assert [codes[position] for position in range(len(codes))] == ids.tolist()
    for start, end in np.sort(rng.integers(count + 1, size=(20, 2))).tolist():
        assert np.array_equal(codes.run(start, end - start), ids[start:end])
    with pytest.raises(IndexError):
        codes.run(count, 1)


def test_random_access_reads_few_bytes_and_small_ids_encode_compactly():
    ids = np.random.default_rng(0).integers(2**16, size=500_000).astype(np.uint32)
    data, read_sizes = encode(ids), []
    codes = AddressableCodes(
        lambda offset, size: read_sizes.append(size) or data[offset : offset + size]
    )
    assert codes[499_711] == ids[499_711] and sum(read_sizes) < 256
    assert len(encode(ids % 200)) < 1.001 * len(ids)
    with pytest.raises(ValueError, match="bits"):
        encode(ids, (8, 4))


def test_store_returns_all_documents_in_doc_id_order(spark, tmp_path):
    docs = [*EDGE_CASE_DOCS, *[(50 - i, random_text(i, 30)) for i in range(40)]]
    tokenizer = both_encoders(STORE_TOKENIZER)[0]
    store = TokenStore(spark, tmp_path.as_uri())
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store.write(
            make_docs_df(spark, docs), resolve_tokenizer_file(STORE_TOKENIZER), end_id=2
        )
    rows = TokenStore(spark, str(tmp_path)).documents().orderBy("start").collect()

    expected = [
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 2)
        for doc_id, text in docs
    ]
    assert_rows_equal(
        [(row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in rows],
        expected,
    )
    assert [row.doc_id for row in rows] == [
        *sorted(doc_id for doc_id, _ in docs if doc_id is not None),
        *[None] * 3,
    ]
    assert [row.start for row in rows] == np.cumsum(
        [0, *(row.n_tokens for row in rows)]
    )[:-1].tolist()
    assert store.manifest().count() > 1

    stream = np.frombuffer(b"".join(row.ids for row in rows), "<u4")
    assert np.array_equal(store.tokens(17, 5_000), stream[17:5_017]) and store.tokens(
        len(stream) - 1
    ) == [2]
    with pytest.raises(IndexError):
        store.tokens(len(stream))
    with pytest.raises(FileExistsError):
        store.write(
            make_docs_df(spark, docs), resolve_tokenizer_file(STORE_TOKENIZER), end_id=2
        )

    # Simulate an orphan file left by a failed task attempt.
    (tmp_path / "codes" / "abandoned.dac").write_bytes(b"TOKEN")
    assert store.documents().count() == len(docs)
