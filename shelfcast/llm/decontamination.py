"""Find and remove benchmark passages from training documents, using a suffix automaton of the benchmark items."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    floor,
    inline,
    lit,
    octet_length,
    struct,
)

from shelfcast.llm.arrays import apply_in_slices
from shelfcast.llm.documents import row_key, text_or_empty, join_row_results
from shelfcast.llm.suffix_automaton import ROOT, SuffixAutomaton
from shelfcast.llm.tables import broadcast_lazy, stored
from shelfcast.llm.window_sieve import may_contain_window
from shelfcast.llm.words import (
    ALPHANUMERIC,
    ARROW_SPANS,
    SPANS_SCHEMA,
    Span,
    Words,
    merge_spans,
)
from shelfcast.operators.ordering import running_total

# Bytes of item text per automaton, which bounds the broadcast size. A worker needs about 100 times as much memory.
BLOCK_BYTES = 2 << 20

_HITS_SCHEMA = f"array<struct<longest_match: long, spans: {SPANS_SCHEMA}, item_ids: array<string>>>"
_RESULT_SCHEMA = f"n_words long, n_hit long, longest_match long, spans {SPANS_SCHEMA}, item_ids array<string>, text binary"
_ARROW_RESULT = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "longest_match": pa.int64(),
        "spans": ARROW_SPANS,
        "item_ids": pa.list_(pa.string()),
        "text": pa.binary(),
    }
)
# (longest match length, matched spans, matching item ids) for one segment of a text.
_Hit = tuple[int, list[Span], set[str]]


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    output: str = "contamination",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove word sequences that match at least ``min_words`` words, or ``min_coverage``, of a benchmark item.

    ``items`` has ``item_id`` and ``text`` columns. Words are runs of letters, digits and non-ASCII characters, with A-Z
    lower-cased. The ``output`` struct holds ``n_words``, the removed word ``spans``, the removed word count ``n_hit``,
    the ``longest_match`` length, the matching ``item_ids`` as sorted strings, and the cleaned ``text``.

    A null or empty text has no words, and a text without hits is unchanged. Rows are processed independently, so ids
    and duplicates do not affect the result. Items without words match nothing. Every item containing a matched
    sequence is reported, with ids deduplicated and a null id reported as the empty string.

    Documents are scanned once with no shuffle unless the items exceed ``block_bytes``. In that case each block of items
    gets its own automaton and the corpus is scanned twice: all blocks but the last process only the texts that pass
    the ``may_contain_window`` prefilter.
    """
    *prior_matchers, last_matcher = (
        _build_matcher(block, min_words, min_coverage)
        for block in _item_blocks(items, block_bytes)
    )
    null_hits = lit(None).cast(_HITS_SCHEMA)
    if prior_matchers:
        window_length = partial(
            _window_length, min_words=min_words, min_coverage=min_coverage
        )
        texts = docs.select(row_key().alias("key"), text_or_empty())
        candidates = stored(
            texts.filter(
                may_contain_window(
                    col("text"), items.select(text_or_empty()), window_length
                )
            )
        )
        prior_hits = reduce(
            DataFrame.union,
            (
                stored(_extract_hits(candidates, matcher(col("text"), null_hits)))
                for matcher in prior_matchers
            ),
        )
        docs = join_row_results(
            docs, prior_hits.groupBy("key").agg(collect_set("hits")), output
        )
    docs = docs.withColumn(
        output,
        last_matcher(text_or_empty(), col(output) if prior_matchers else null_hits),
    )
    cleaned_text = coalesce(col(output)["text"].cast("string"), "text")
    return docs.withColumn(output, col(output).withField("text", cleaned_text))


def _window_length(item_words: int, min_words: int, min_coverage: float) -> int:
    """Return the minimum number of consecutive words of an item that counts as a hit."""
    return max(1, min(min_words, math.ceil(min_coverage * item_words - 1e-9)))


def _item_blocks(items: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    """Split the distinct items into blocks that exceed ``block_bytes`` by at most one item."""
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items = items.select(item_id, text_or_empty()).distinct()
    items = items.withColumn("bytes", octet_length("item_id") + octet_length("text"))
    n_blocks = math.ceil((items.agg(F.sum("bytes")).first()[0] or 0) / block_bytes)
    if n_blocks <= 1:
        yield items
        return
    items = running_total(items, "bytes", [col("item_id"), col("text")])
    for block_idx in range(n_blocks):
        yield items.filter(
            floor((col("running_total") - col("bytes")) / block_bytes) == block_idx
        )


def _build_matcher(
    block: DataFrame, min_words: int, min_coverage: float
) -> Callable[[Column, Column], Column]:
    build_index = partial(ItemIndex, min_words=min_words, min_coverage=min_coverage)
    get_index = broadcast_lazy(
        block.sparkSession, build_index, block.select("item_id", "text").toArrow()
    )

    @arrow_udf(_RESULT_SCHEMA)
    def match(texts: pa.Array, prior_hits: pa.Array) -> pa.Array:
        return apply_in_slices(get_index().examine, texts, prior_hits)

    return match


def _extract_hits(texts: DataFrame, match_result: Column) -> DataFrame:
    results = texts.select("key", match_result.alias("result"))
    # A plain filter would be pushed below the projection, evaluating the matcher UDF twice.
    hits = results.select(
        "key", inline(F.filter(array("result"), lambda result: result["n_hit"] > 0))
    )
    return hits.select(
        "key", struct("longest_match", "spans", "item_ids").alias("hits")
    )


class ItemIndex:
    """Suffix automaton over a block of items, with the states of minimum-length matches marked."""

    def __init__(self, items: pa.Table, min_words: int, min_coverage: float):
        words = Words(items["text"], ALPHANUMERIC, fold_case=True)
        symbols = words.spelled().dictionary_encode()
        sequences = [
            part.tolist()
            for part in np.split(symbols.indices.to_numpy(), words.bounds[1:-1])
        ]
        self._vocabulary = symbols.dictionary
        self._automaton = SuffixAutomaton(sequences)
        # Marked state -> window length -> ids of the items that contain that window.
        self._marks: dict[int, dict[int, set[str]]] = defaultdict(dict)
        self._shortest = min_words
        for item_id, sequence in zip(items["item_id"].to_pylist(), sequences):
            if sequence:
                self._mark(
                    item_id,
                    sequence,
                    _window_length(len(sequence), min_words, min_coverage),
                )
        suffix_links = self._automaton.link
        max_lengths = self._automaton.longest
        self._nearest_mark = [ROOT] * len(suffix_links)
        for state in sorted(range(1, len(suffix_links)), key=max_lengths.__getitem__):
            self._nearest_mark[state] = (
                state
                if state in self._marks
                else self._nearest_mark[suffix_links[state]]
            )

    def _mark(self, item_id: str, sequence: list[int], window: int) -> None:
        self._shortest = min(self._shortest, window)
        for state, length in self._automaton.matches(sequence, limit=window):
            if length == window:
                self._marks[state].setdefault(window, set()).add(item_id)

    def examine(self, texts: pa.Array, prior_hits: pa.Array) -> pa.Array:
        """Match each text and merge in its hits from prior blocks; ``text`` is null if nothing was removed."""
        words = Words(texts, ALPHANUMERIC, fold_case=True)
        hits = [[_as_hit(**hit) for hit in row or ()] for row in prior_hits.to_pylist()]
        for text_idx, start, symbols in self._known_runs(words):
            if hit := self._stream(symbols, start):
                hits[text_idx].append(hit)
        results = []
        for text_idx, (n_words, text_hits) in enumerate(
            zip(words.counts.tolist(), hits)
        ):
            spans = merge_spans(span for _, spans, _ in text_hits for span in spans)
            longest_match = max((length for length, _, _ in text_hits), default=0)
            item_ids = sorted(
                {item_id for _, _, item_ids in text_hits for item_id in item_ids}
            )
            cleaned_text = words.without(text_idx, spans) if spans else None
            results.append(
                (
                    n_words,
                    sum(end - start for start, end in spans),
                    longest_match,
                    spans,
                    item_ids,
                    cleaned_text,
                )
            )
        return pa.array(results, _ARROW_RESULT)

    def _known_runs(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (text index, word offset, symbols) for each run of in-vocabulary words long enough to match.

        An out-of-vocabulary word resets the automaton to its root, so only these runs need scanning.
        """
        symbols = (
            pc.index_in(words.spelled(), self._vocabulary).fill_null(-1).to_numpy()
        )
        oov_positions = np.flatnonzero(symbols < 0)
        is_boundary = np.zeros(len(symbols) + 1, bool)
        is_boundary[words.bounds] = is_boundary[oov_positions] = is_boundary[
            oov_positions + 1
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        run_indices = np.flatnonzero(
            (np.diff(boundaries) >= self._shortest) & (symbols[boundaries[:-1]] >= 0)
        )
        starts = boundaries[run_indices]
        ends = boundaries[run_indices + 1]
        text_indices = np.searchsorted(words.bounds, starts, "right") - 1
        for text_idx, text_start, start, end in np.column_stack(
            [text_indices, words.bounds[text_indices], starts, ends]
        ).tolist():
            yield text_idx, start - text_start, symbols[start:end].tolist()

    def _stream(self, symbols: list[int], start: int) -> _Hit | None:
        nearest_mark = self._nearest_mark
        suffix_links = self._automaton.link
        longest_match = 0
        spans = []
        matched_windows = set()
        for end, (state, length) in enumerate(
            self._automaton.matches(symbols), start + 1
        ):
            marked_state = nearest_mark[state] if length >= self._shortest else ROOT
            while marked_state != ROOT:
                for window in self._marks[marked_state]:
                    if window <= length:
                        longest_match = max(longest_match, length)
                        spans.append((end - window, end))
                        matched_windows.add((marked_state, window))
                marked_state = nearest_mark[suffix_links[marked_state]]
        if not spans:
            return None
        return (
            longest_match,
            merge_spans(spans),
            set().union(
                *(self._marks[state][window] for state, window in matched_windows)
            ),
        )


def _as_hit(longest_match: int, spans: list[dict], item_ids: list[str]) -> _Hit:
    return (
        longest_match,
        [(span["start"], span["end"]) for span in spans],
        set(item_ids),
    )
