from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from shelfcast.llm.line_dedup import remove_template_lines
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_extra_columns_preserved,
    make_docs_df,
    random_text,
    assert_rows_equal,
    split_on_whitespace,
)


def page(page_number: int) -> str:
    """Generate a synthetic web page with unique content between boilerplate lines."""
    return "\n".join(
        [
            "Accept  all cookies",
            f"Page {page_number} of 12",
            random_text(100 + page_number, 12),
            "",
            f"{page_number} {page_number * 7}",
            f"This article was written by {random_text(page_number, 1)} for our weekly letter",
            f"This article was {random_text(200 + page_number, 7)}",
            *["Seen in only four documents"] * 2 * (page_number < 4),
        ]
    )


def random_lines(seed: int) -> str:
    rng = random.Random(seed)
    return "\n".join(
        " ".join(rng.choices(["a", "b", "c", "7"], [12, 2, 1, 1], k=rng.randrange(9)))
        for _ in range(12)
    )


DOCS = [
    *EDGE_CASE_DOCS,
    *[(i, page(i)) for i in [*range(8), 0, 3]],
    (None, "Accept all cookies\r"),
    (50, "Accept all cookies\n" * 20_000),
    *[(100 + seed, random_lines(seed)) for seed in range(60)],
]


def brute_force_line_dedup(keep_first: bool) -> list[tuple]:
    def tokenize_and_mask(line: str) -> tuple[str, ...]:
        masked = [
            "<*>" if re.search("[0-9@/]", token) else token
            for token in split_on_whitespace(line)
        ]
        return tuple(
            masked
            if any(map(str.isalpha, "".join(masked)))
            else split_on_whitespace(line)
        )

    def get_fields(tokens: tuple[str, ...]) -> list[tuple]:
        return [(len(tokens), tokens[:3], *field) for field in enumerate(tokens)]

    def extract_template(tokens: tuple[str, ...]) -> tuple:
        baseline_support = sorted(
            (support[field] for field in get_fields(tokens)), reverse=True
        )[math.ceil(0.75 * len(tokens)) - 1]
        return tuple(
            field
            for field in get_fields(tokens)
            if 2 * support[field] > baseline_support
        )

    lines_by_doc = {
        doc: [(line, tokenize_and_mask(line)) for line in (doc[1] or "").split("\n")]
        for doc in DOCS
    }
    patterns = {
        tokens
        for doc_lines in lines_by_doc.values()
        for _, tokens in doc_lines
        if tokens
    }
    support = Counter(field for tokens in patterns for field in get_fields(tokens))
    templates = {tokens: extract_template(tokens) for tokens in patterns}
    docs_by_template = defaultdict(list)
    for doc in sorted(
        lines_by_doc, key=lambda doc: math.inf if doc[0] is None else doc[0]
    ):
        for template in {
            templates[tokens] for _, tokens in lines_by_doc[doc] if tokens
        }:
            docs_by_template[template].append(doc)

    def should_keep_line(doc: tuple, tokens: tuple[str, ...]) -> bool:
        return (
            not tokens
            or len(matching_docs := docs_by_template[templates[tokens]]) < 5
            or (keep_first and matching_docs[0] == doc)
        )

    return [
        (
            doc[0],
            doc[1]
            and "\n".join(
                line
                for line, tokens in lines_by_doc[doc]
                if should_keep_line(doc, tokens)
            ),
        )
        for doc in DOCS
    ]


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.usefixtures("everything_is_hot")
def test_removes_only_recurring_template_lines(spark, keep_first):
    result = remove_template_lines(make_docs_df(spark, DOCS), keep_first=keep_first)
    assert_extra_columns_preserved(result, "lines")
    rows = result.select("doc_id", "lines.*").collect()
    assert_rows_equal(
        [(row.doc_id, row.text) for row in rows], brute_force_line_dedup(keep_first)
    )
    summary = {row.doc_id: (row.n_lines, row.removed) for row in rows}
    assert (summary[0], summary[2]) == (
        (9, [] if keep_first else [0, 1, 5]),
        (9, [0, 1, 5]),
    )
    assert (summary[900], summary[901], summary[902]) == ((0, []), (0, []), (2, []))
