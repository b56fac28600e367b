"""Exact per-block histograms by feature and bin, which each task computes during a boosting pass."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from operator import iadd

import numpy as np

from shelfcast.models.trees import BinnedRows, set_bits

_QUANTIZATION_SCALE = 2.0**20
# Rows per chunk, sized so that their histogram cell indices fit in the CPU cache.
_CACHED_ROWS = 8_000
# Count each digit separately if the joint histograms have more than this many cells per row.
_CELLS_PER_ROW = 16
# Overhead of one extra counting call, in equivalent rows: a fixed amount plus a fraction of the block's rows.
_START_ROWS, _START_SHARE = 2_000, 0.002
# Number of bitmap bytes sampled to estimate how much two row sets differ.
_PROBED_BYTES = 512


def quantize(values: np.ndarray | float) -> np.ndarray:
    """Round to the nearest multiple of 2**-20, so that sums do not depend on summation order."""
    return np.rint(np.multiply(values, _QUANTIZATION_SCALE)) / _QUANTIZATION_SCALE


class GradientSums:
    """Sums row weights and gradients for all leaves of a tree at once. ``gradient`` must already be quantized.

    ``amounts`` packs both into one value per row: an integer if every sum fits in 64 bits, otherwise a complex number.
    """

    def __init__(
        self, rows: BinnedRows, weights: np.ndarray, gradient: np.ndarray, bins: int
    ):
        self.rows = rows
        self.bins = bins
        self._row_bits = int(weights.sum()).bit_length()
        terms = weights * gradient
        if np.abs(terms).sum() * _QUANTIZATION_SCALE < 2.0 ** (62 - self._row_bits):
            self.amounts = (
                (terms * _QUANTIZATION_SCALE).astype(np.int64) << self._row_bits
            ) + weights.astype(np.int64)
        else:
            self.amounts = weights + 1j * terms

    def by_slot(
        self,
        features: Sequence[int],
        slots: np.ndarray,
        slot_count: int,
        row_stats: np.ndarray,
    ) -> np.ndarray:
        """Return a histogram of row count + 1j * gradient sum by (slot, feature, bin).

        Several features are aggregated together as long as their joint histogram is small relative to the row count.
        """
        sums = np.zeros((slot_count, len(features), self.bins), row_stats.dtype)
        widths = [self.rows.widths[i] for i in features]
        max_cells = min(len(slots) // 2, 2**16 - 1) // slot_count
        slots, indices = slots.astype(
            np.min_scalar_type(slot_count * max(max_cells, *widths))
        ), np.empty(len(slots), np.intp)
        for group in _group_by_width(widths, max_cells):
            cells = slots
            for idx in group:
                cells = cells * widths[idx]
                cells += self.rows.codes[features[idx]]
            indices[:] = cells
            joint = np.zeros(
                slot_count * math.prod(widths[idx] for idx in group), row_stats.dtype
            )
            np.add.at(joint, indices, row_stats)
            for idx in group[:-1]:
                joint = joint.reshape(slot_count, widths[idx], -1)
                sums[:, idx, : widths[idx]], joint = np.einsum(
                    "sbr->sb", joint
                ), np.einsum("sbr->sr", joint)
            sums[:, group[-1], : widths[group[-1]]] = joint.reshape(slot_count, -1)
        if np.iscomplexobj(sums):
            return sums
        unpacked = np.empty(sums.shape, complex)
        unpacked.real, unpacked.imag = (
            sums & ((1 << self._row_bits) - 1),
            (sums >> self._row_bits) / _QUANTIZATION_SCALE,
        )
        return unpacked


class FlagCounts:
    """Computes weighted counts by (flag, feature, bin) for any subset of rows, in time proportional to its size.

    Low-cardinality features are bundled into one base-``bins`` digit, and each pair of digits indexes a joint histogram
    cell, so a row updates far fewer cells than it has features. Fastest when rows with a weight above 1 come last.
    """

    def __init__(
        self, rows: BinnedRows, weights: np.ndarray, flags: np.ndarray, bins: int
    ):
        self._weights = weights
        self._first_weighted = np.append(weights != 1, True).argmax()
        groups = _group_by_width(rows.widths, bins)
        pairs = math.ceil(len(groups) / 2)
        self._shape = (2, len(rows.codes), bins)
        self._joint_shape = (2 * pairs, bins, bins)
        # Digit counts are indexed by (position in pair, pair, flag, value).
        digit_cells = np.arange(
            4 * pairs * bins, dtype=np.min_scalar_type(4 * pairs * bins)
        ).reshape(2, pairs, 2, bins)
        feature_cells = np.arange(math.prod(self._shape)).reshape(self._shape)
        digits = np.zeros((2 * pairs, rows.count), np.uint8)
        sources = []
        targets = []
        for digit_idx, (digit, group) in enumerate(zip(digits, groups)):
            codes = np.indices(
                [rows.widths[feature_idx] for feature_idx in group]
            ).reshape(len(group), -1)
            for feature_idx, code in zip(group, codes):
                digit *= rows.widths[feature_idx]
                digit += rows.codes[feature_idx]
                sources.append(
                    digit_cells[digit_idx % 2, digit_idx // 2, :, : len(code)].ravel()
                )
                targets.append(feature_cells[:, feature_idx, code].ravel())
        self._sources = np.concatenate(sources, dtype=np.intp)
        self._targets = np.concatenate(targets)

        pair_cells = np.broadcast_arrays(
            digit_cells[0, :, :, :, None], digit_cells[1, :, :, None, :]
        )
        self._digits_of_cell = np.stack(pair_cells, axis=-1).reshape(-1, 2)
        self._digit_size = digit_cells.size
        cells = (
            np.arange(0, 2 * pairs, 2, np.min_scalar_type(len(self._digits_of_cell)))[
                :, None
            ]
            + flags
        )
        for position in (0, 1):
            cells *= bins
            cells += digits[position::2]
        self._cells = cells.T.copy()

    def of(self, row_indices: np.ndarray) -> np.ndarray:
        """Return the counts for ``row_indices``, which must be sorted in ascending order."""
        split = row_indices.searchsorted(self._first_weighted)
        unweighted = row_indices[:split]
        weighted = row_indices[split:]
        counts = (
            self._jointly(unweighted)
            if split * _CELLS_PER_ROW >= len(self._digits_of_cell)
            else self._singly(unweighted)
        )
        if len(weighted):
            counts = counts + self._singly(
                weighted, self._weights[weighted].repeat(self._joint_shape[0])
            )
        return np.bincount(
            self._targets, counts[self._sources], math.prod(self._shape)
        ).reshape(self._shape)

    def of_each(
        self, row_sets: Iterable[np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (index, counts) for each row set, given as a ``BinnedRows.marks`` bitmap, in no particular order.

        Large sets tend to overlap, so their counts are derived from the most similar set by adding and subtracting the
        rows that differ. Similarity is only estimated, which affects run time but never the counts.
        """
        row_count = len(self._weights)
        sample_offsets = np.linspace(0, (row_count - 1) // 8, _PROBED_BYTES).astype(
            np.intp
        )
        overhead = round((_START_ROWS / row_count + _START_SHARE) * 8 * _PROBED_BYTES)
        large_sets = []
        for set_idx, bitmap in enumerate(row_sets):
            sample = bitmap.take(sample_offsets).view(np.uint64)
            if np.bitwise_count(sample).sum() > 2 * overhead:
                large_sets.append((set_idx, bitmap, sample))
            else:
                yield set_idx, self.of(set_bits(bitmap))
        if not large_sets:
            return
        set_indices, bitmap, samples = zip(*large_sets)
        counts = {}
        for idx, base_idx in _order_by_similarity(np.array(samples), overhead):
            if base_idx < 0:
                counts[idx] = self.of(set_bits(bitmap[idx]))
            else:
                diff = bitmap[idx] ^ bitmap[base_idx]
                added, removed = (set_bits(diff & bitmap[i]) for i in (idx, base_idx))
                counts[idx] = (
                    counts[base_idx] + self.of(added)
                    if len(added)
                    else counts[base_idx]
                )
                counts[idx] = (
                    counts[idx] - self.of(removed) if len(removed) else counts[idx]
                )
            yield set_indices[idx], counts[idx]

    def _singly(
        self, row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        digits = self._digits_of_cell.take(
            self._cells.take(row_indices, axis=0, mode="clip"), axis=0, mode="clip"
        )
        return np.bincount(digits.ravel(), weights, self._digit_size)

    def _jointly(self, row_indices: np.ndarray) -> np.ndarray:
        def count_chunk(start: int) -> np.ndarray:
            cells = self._cells.take(
                row_indices[start : start + _CACHED_ROWS], axis=0, mode="clip"
            )
            return np.bincount(cells.ravel(), minlength=len(self._digits_of_cell))

        joint = reduce(
            iadd, map(count_chunk, range(0, len(row_indices), _CACHED_ROWS))
        ).reshape(self._joint_shape)
        return np.concatenate(
            [np.einsum("tab->ta", joint), np.einsum("tab->tb", joint)], axis=None
        )


def _order_by_similarity(
    samples: np.ndarray, overhead: int
) -> Iterator[tuple[int, int]]:
    """Yield (set index, base index), cheapest first. The base is an earlier set to derive counts from, or -1."""
    costs = np.bitwise_count(samples).sum(axis=1, dtype=np.int32)
    pending = np.arange(len(samples))
    bases = np.full(len(samples), -1)
    while len(pending):
        best = costs.argmin()
        current = pending[best]
        remaining = pending != pending[best]
        yield current, bases[best]
        pending = pending[remaining]
        costs = costs[remaining]
        bases = bases[remaining]
        delta_costs = (
            np.bitwise_count(samples[pending] ^ samples[current]).sum(
                axis=1, dtype=np.int32
            )
            + overhead
        )
        bases[delta_costs < costs] = current
        costs = np.minimum(costs, delta_costs)


def _group_by_width(widths: Sequence[int], max_cells: int) -> list[list[int]]:
    """Bin-pack ``widths`` indices into singletons or groups of ascending widths with a product <= ``max_cells``."""
    groups, cell_counts = [], []
    for idx in sorted(range(len(widths)), key=widths.__getitem__, reverse=True):
        width = max(widths[idx], 2)
        group_idx = next(
            (
                group_idx
                for group_idx, size in enumerate(cell_counts)
                if size * width <= max_cells
            ),
            len(groups),
        )
        if group_idx == len(groups):
            groups.append([])
            cell_counts.append(1)
        groups[group_idx].insert(0, idx)
        cell_counts[group_idx] *= width
    return groups
