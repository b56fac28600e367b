"""Detect licences by sentence matching (German, Manabe and Inoue, 2010).

Each text is split into sentences. Sentences containing legal keywords are normalised and mapped to the identifiers of
known licence sentences. The sequence of identifiers is then matched against the ordered rules in ``license_rules``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from shelfcast.llm.documents import text_or_empty
from shelfcast.llm.license_rules import (
    ALL_RIGHTS,
    COPYLEFT,
    PERMISSIVE,
    RESTRICTED,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

# Identifier for an unrecognised sentence that grants or denies a licence; also used as the resulting terms value.
UNKNOWN = "unknown"
NO_TERMS = "none"

# Keyword prefilter: every known sentence contains one of these, so texts and sentences without any are skipped.
_LEGAL = (
    r"licen[cs]|copyright|rights|rechte|droits|derechos|permission|distribut|warranty|software|domain|commons|later"
    r"|mozilla|eclipse|\b(?:[al]?gpl|gfdl|mpl|epl|bsd|apache|cc0|cc[- ](?:by|zero)|(?:under|the)\W+(?:mit|isc|expat))"
)
_LEGAL_WORD = re.compile(_LEGAL)
_GRANT = re.compile(
    r"^license |\blicensed (?:under|to|for)\b"
    r"|\b(?:(?:released|distributed|published|provided|available) under|under the terms) (?:\S+ ){1,8}license\b"
)
_NEGATION = re.compile(r"\b(?:not|never|no longer|isn t) (?:\w+ ){0,2}$")
# Sentence boundaries: terminal punctuation before whitespace, a line with no words, and both ends of "License: ...".
_SENTENCE_END = re.compile(
    r"(?P<tag>(?:SPDX-License-Identifier|^[^\w\n]{0,20}Licen[cs]e):[^\n]*)|[.!?](?<!\bv\.)(?=\s|$)|\n[^\w\n]*(?=\n)",
    re.MULTILINE,
)
_TOKEN = re.compile(r"[^\W_]+(?:(?<=\d)\.\d+)*")
_SENTENCE_REGEXES = {
    name: re.compile(rf"\b(?:{pattern})(?= |$)")
    for name, pattern in SENTENCE_PATTERNS.items()
}

_RESULT_SCHEMA = (
    "terms string, licenses array<string>, sentences array<string>, "
    "notices array<struct<license: string, start: long, end: long>>"
)
_ARROW_RESULT = pa.struct(
    {
        "terms": pa.string(),
        "licenses": pa.list_(pa.string()),
        "sentences": pa.list_(pa.string()),
        "notices": pa.list_(
            pa.struct({"license": pa.string(), "start": pa.int64(), "end": pa.int64()})
        ),
    }
)


class _Sentence(NamedTuple):
    identifier: str
    start: int
    end: int


def scan_licenses(docs: DataFrame, output: str = "licensing") -> DataFrame:
    """Add a struct column with the licence information detected in each text.

    ``output`` contains the sorted names of the ``licenses``, the identifiers of the legal ``sentences`` in text order,
    the ``notices`` with their code point offsets, and the strictest ``terms`` among the licences: ``restricted``,
    ``copyleft`` or ``permissive``. If no licence is detected, terms are ``unknown`` when the text has legal sentences
    that match no rule, and ``none`` otherwise, including for null or empty text. Rows are processed independently, so
    ids and duplicate rows do not affect the result.
    """

    @arrow_udf(_RESULT_SCHEMA)
    def scan_batch(texts: pa.Array) -> pa.Array:
        results = [(NO_TERMS, [], [], [])] * len(texts)
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, _LEGAL, ignore_case=True)
        ):
            results[row] = detect_licenses(
                texts[row].as_buffer().to_pybytes().decode(errors="replace")
            )
        return pa.array(results, _ARROW_RESULT)

    return docs.withColumn(output, scan_batch(text_or_empty()))


def detect_licenses(
    text: str,
) -> tuple[str, list[str], list[str], list[tuple[str, int, int]]]:
    """Return the terms, licences, sentence identifiers and notices for a single text."""
    sentences = [
        _Sentence(identifier, start, end)
        for start, end in _sentence_spans(text)
        if _LEGAL_WORD.search(text[start:end].lower())
        for clause in _normalize_sentence(text[start:end])
        for identifier in _match_sentence_ids(clause)
    ]
    matches = list(_match_rules(RULES, sentences)) or list(
        _match_rules([ALL_RIGHTS], sentences)
    )
    matched_terms = {rule.terms for rule, _, _ in matches}
    fallback = (
        UNKNOWN
        if any(sentence.identifier != "or_later" for sentence in sentences)
        else NO_TERMS
    )
    return (
        next(
            (
                terms
                for terms in (RESTRICTED, COPYLEFT, PERMISSIVE)
                if terms in matched_terms
            ),
            fallback,
        ),
        sorted({rule.name for rule, _, _ in matches}),
        [sentence.identifier for sentence in sentences],
        [(rule.name, start, end) for rule, start, end in matches],
    )


def _sentence_spans(text: str) -> Iterator[tuple[int, int]]:
    ends = [
        end
        for match in _SENTENCE_END.finditer(text)
        for end in (match.span() if match["tag"] else [match.end()])
    ]
    for start, end in zip([0, *ends], [*ends, len(text)]):
        sentence = text[start:end]
        if sentence.strip():
            yield end - len(sentence.lstrip()), start + len(sentence.rstrip())


def _normalize_sentence(sentence: str) -> list[str]:
    """Normalise a sentence to lowercase words, expanding an SPDX tag to one "license ..." clause per licence."""
    normalized = " ".join(
        _TOKEN.findall(sentence.lower().replace("licence", "license"))
    )
    if normalized.startswith(tag := "spdx license identifier "):
        return [
            f"license {name}"
            for name in re.split(
                r" (?:and|or(?! later)) ", normalized.removeprefix(tag)
            )
        ]
    return [normalized]


def _match_sentence_ids(sentence: str) -> list[str]:
    """Return the identifiers of the known sentences found in a normalised sentence, in text order.

    There can be several, because headings and list items often lack a full stop.
    """
    matches = sorted(
        (match.start(), name)
        for name, pattern in _SENTENCE_REGEXES.items()
        if (match := pattern.search(sentence))
        and not _NEGATION.search(sentence, max(match.start() - 60, 0), match.start())
    )
    return [name for _, name in matches] or (
        [UNKNOWN] if _GRANT.search(sentence) else []
    )


def _match_rules(
    rules: list[LicenseRule], sentences: list[_Sentence]
) -> Iterator[tuple[LicenseRule, int, int]]:
    identifiers = tuple(sentence.identifier for sentence in sentences)
    pos = 0
    while pos < len(sentences):
        rule = next(
            (
                rule
                for rule in rules
                if identifiers[pos : pos + len(rule.sentences)] == rule.sentences
            ),
            None,
        )
        if rule:
            yield rule, sentences[pos].start, sentences[
                pos + len(rule.sentences) - 1
            ].end
        pos += len(rule.sentences) if rule else 1
