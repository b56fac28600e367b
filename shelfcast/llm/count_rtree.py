"""An R-tree over the count vectors of sets, for Jaccard range queries (based on Zhang et al., 2020).

Tokens are hashed into groups, and each set is represented by its vector of token counts per group. Within a group, two
sets share at most the smaller of their counts, so their intersection size is at most the sum of the element-wise minima
and their union size is at least the sum of the maxima. A node's bounding box gives the same bounds for all its points.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from shelfcast.llm.arrays import concat_ranges

GROUPS = 64
FANOUT = 8
_QUERY_BATCH_SIZE = 32


def count_vectors(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return one count vector for each set in a ragged array of hashed tokens."""
    num_sets = len(bounds) - 1
    flat_indices = np.repeat(np.arange(num_sets) * GROUPS, np.diff(bounds)) + (
        tokens % GROUPS
    ).astype(np.int64)
    return (
        np.bincount(flat_indices, minlength=num_sets * GROUPS)
        .astype(np.int32)
        .reshape(num_sets, GROUPS)
    )


class CountRTree:
    """A packed R-tree in which the children of node ``i`` start at index ``i * FANOUT`` of the next level."""

    def __init__(self, points: np.ndarray):
        self._order = _tile_points(points, np.arange(len(points)))
        lower = upper = points[self._order]
        self._levels = [(lower, upper)]
        while len(lower) > 1:
            child_starts = np.arange(0, len(lower), FANOUT)
            lower = np.minimum.reduceat(lower, child_starts)
            upper = np.maximum.reduceat(upper, child_starts)
            self._levels.insert(0, (lower, upper))

    def search(
        self, queries: np.ndarray, percent: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (query, point) index pairs whose similarity may reach ``percent``, ordered by query."""
        query_ids = np.arange(len(queries))
        node_ids = np.zeros(len(queries), np.int64)
        for lower, upper in self._levels:
            child_counts = np.minimum(len(lower) - node_ids * FANOUT, FANOUT)
            query_ids = np.repeat(query_ids, child_counts)
            node_ids = concat_ranges(node_ids * FANOUT, child_counts)
            query_vectors = queries[query_ids]
            max_intersection = np.minimum(query_vectors, upper[node_ids]).sum(axis=1)
            min_union = np.maximum(query_vectors, lower[node_ids]).sum(axis=1)
            is_candidate = 100 * max_intersection >= percent * min_union
            query_ids = query_ids[is_candidate]
            node_ids = node_ids[is_candidate]
        return query_ids, self._order[node_ids]


def _tile_points(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points top-down into full subtrees, sorting by the coordinate, or coordinate sum, with the widest range."""
    if len(indices) <= FANOUT:
        return indices
    sort_keys = np.column_stack([points[indices], points[indices].sum(axis=1)])
    indices = indices[
        np.argsort(sort_keys[:, np.ptp(sort_keys, axis=0).argmax()], kind="stable")
    ]
    tile_size = FANOUT
    while tile_size * FANOUT < len(indices):
        tile_size *= FANOUT
    return np.concatenate(
        [
            _tile_points(points, indices[i : i + tile_size])
            for i in range(0, len(indices), tile_size)
        ]
    )


class SetIndex:
    """Similarity index over non-empty sets. Candidates come from an R-tree and are verified with token bitmaps."""

    def __init__(self, tokens: np.ndarray, bounds: np.ndarray):
        self._tree = CountRTree(count_vectors(tokens, bounds))
        self._sizes = np.diff(bounds)
        self._tokens, first_indices, inverse = np.unique(
            tokens, return_index=True, return_inverse=True
        )
        # Assign bits in order of first occurrence, so the tokens of similar sets occupy few machine words.
        self._bit = np.argsort(np.argsort(first_indices))
        self._bitmaps = np.zeros(
            (len(self._sizes), len(self._tokens) // 64 + 1), np.uint64
        )
        bits = self._bit[inverse]
        np.bitwise_or.at(
            self._bitmaps,
            (np.repeat(np.arange(len(self._sizes)), self._sizes), bits >> 6),
            _bit_masks(bits),
        )

    def similar(
        self, tokens: np.ndarray, bounds: np.ndarray, percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """For each query set with candidates, yield its index and those of the sets at least ``percent`` similar."""
        points = count_vectors(tokens, bounds)
        for batch_start in range(0, len(points), _QUERY_BATCH_SIZE):
            query_ids, set_ids = self._tree.search(
                points[batch_start : batch_start + _QUERY_BATCH_SIZE], percent
            )
            query_ids, starts = np.unique(query_ids + batch_start, return_index=True)
            for query_id, candidates in zip(
                query_ids.tolist(), np.split(set_ids, starts[1:])
            ):
                query = tokens[bounds[query_id] : bounds[query_id + 1]]
                overlap = self._overlaps(query, candidates)
                yield query_id, candidates[
                    100 * overlap
                    >= percent * (len(query) + self._sizes[candidates] - overlap)
                ]

    def _overlaps(self, tokens: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(self._tokens, tokens) % len(self._tokens)
        bits = self._bit[positions[self._tokens[positions] == tokens]]
        words, inverse = np.unique(bits >> 6, return_inverse=True)
        bitmap = np.zeros(len(words), np.uint64)
        np.bitwise_or.at(bitmap, inverse, _bit_masks(bits))
        return np.bitwise_count(self._bitmaps[np.ix_(candidates, words)] & bitmap).sum(
            axis=1, dtype=np.int64
        )


def _bit_masks(bits: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (bits & 63).astype(np.uint64)
