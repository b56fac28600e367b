"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Doc = tuple[int | None, str | None]

# Column names that the operators use internally.
CLASHING_COLUMNS = [
    *[
        "key",
        "_key",
        "_KEY_",
        "_lane",
        "_lanes",
        "_hash",
        "_copy",
        "lane",
        "shard",
        "count",
        "start",
        "length",
    ],
    *[
        "number",
        "blob",
        "digest",
        "chance",
        "owner",
        "score",
        "spans",
        "ids",
        "piece",
        "dotted.name",
    ],
]


def random_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    )


def mutate_text(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = random_text(rng.randrange(10**6), 1)
    return " ".join(words)


LONG_TEXT = "\n".join(random_text(1_000 + line, 100) for line in range(400))
EDGE_CASE_DOCS: list[Doc] = [
    (-(2**63), random_text(1, 40)),
    (2**63 - 1, random_text(1, 40)),
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "42 + 17 = 59"),
    (904, "ÄB  ç\u00a0d 😀\x00e İ 漢字"),
    (905, LONG_TEXT),
    (906, "x" * 50_000),
    (907, random_text(2, 50)),
    (907, random_text(2, 50)),
    (907, random_text(3, 50)),
    (None, random_text(3, 50)),
    (None, random_text(4, 50)),
    (None, None),
]


def make_docs_df(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns that collide with internal column names."""
    df = spark.createDataFrame(list(docs), "doc_id long, text string").coalesce(3)
    return df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def assert_extra_columns_preserved(result: DataFrame, *added_columns: str) -> None:
    assert result.columns == ["doc_id", "text", *CLASHING_COLUMNS, *added_columns]
    assert all(
        data_type == "string"
        for name, data_type in result.dtypes
        if name in CLASHING_COLUMNS
    )


def assert_rows_equal(actual: Iterable[Iterable], expected: Iterable[Iterable]) -> None:
    actual_counts, expected_counts = (
        Counter(map(tuple, rows)) for rows in (actual, expected)
    )
    assert (
        not actual_counts - expected_counts and not expected_counts - actual_counts
    ), [
        str(rows)[:600]
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    ]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lowercase(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def word_ngrams(words: list[str], length: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]
