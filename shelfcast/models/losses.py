"""Loss functions for tree models, each expressed through leaf statistics that can be summed across tasks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Residual histogram bins are half this wide around 0 and grow by a factor of about 1.65, out to +-30.
_CELL_SCALE = 1e-3
_CELLS_PER_SIDE = 22
_CELLS = 2 * _CELLS_PER_SIDE + 1
# Rows per chunk, sized so that their histogram cell indices fit in the CPU cache.
_CACHED_ROWS = 50_000

# Takes each row's leaf index and the number of leaves.
LeafStatistics = Callable[[np.ndarray, int], np.ndarray]


class _Loss:
    def statistics(
        self,
        leaves: np.ndarray,
        leaf_count: int,
        weights: np.ndarray,
        residuals: np.ndarray,
    ) -> np.ndarray:
        """Return one row of statistics per leaf. ``leaves`` holds each training row's leaf index."""
        return self.statistics_of(weights, residuals)(leaves, leaf_count)


class SquaredLoss(_Loss):
    """Fits the mean. A leaf's statistics are its row count and the sum of its residuals."""

    def of(self, residuals: np.ndarray) -> np.ndarray:
        """Return the loss for each row."""
        return np.square(residuals)

    def gradient(self, residuals: np.ndarray) -> np.ndarray:
        """Return the descent direction for each prediction."""
        return residuals

    def statistics_of(
        self, weights: np.ndarray, residuals: np.ndarray
    ) -> LeafStatistics:
        """Return a function that computes ``statistics``, reusable across trees over the same rows."""
        terms = weights, weights * residuals
        return lambda leaves, leaf_count: np.column_stack(
            [np.bincount(leaves, term, leaf_count) for term in terms]
        )

    def best_shift(self, statistics: np.ndarray) -> np.ndarray:
        """Return the prediction update that minimizes each leaf's loss, or 0 for an empty leaf."""
        return statistics[:, 1] / np.maximum(statistics[:, 0], 1)


@dataclass(frozen=True)
class PinballLoss(_Loss):
    """Fits a quantile, with the same interface as ``SquaredLoss``. A leaf's statistics are a residual histogram."""

    quantile: float

    def of(self, residuals: np.ndarray) -> np.ndarray:
        return (self.quantile - (residuals < 0)) * residuals

    def gradient(self, residuals: np.ndarray) -> np.ndarray:
        """Return 1 above the center bin, else 0. The constant offset from the true gradient does not affect splits."""
        return residuals > _CELL_SCALE * np.sinh(0.25)

    def statistics_of(
        self, weights: np.ndarray, residuals: np.ndarray
    ) -> LeafStatistics:
        bin_indices = np.rint(
            2 * np.arcsinh(residuals.astype(np.float32) / _CELL_SCALE)
        )
        bin_indices = (
            bin_indices.clip(-_CELLS_PER_SIDE, _CELLS_PER_SIDE) + _CELLS_PER_SIDE
        ).astype(np.uint8)
        weighted_rows = np.flatnonzero(weights != 1)
        extra_weights = weights[weighted_rows] - 1

        def build_leaf_histograms(leaves: np.ndarray, leaf_count: int) -> np.ndarray:
            size = leaf_count * _CELLS
            cell_indices = (
                leaves.astype(np.min_scalar_type(size)) * _CELLS + bin_indices
            )
            counts = np.bincount(
                cell_indices[weighted_rows], extra_weights, size
            ).astype(float)
            for start in range(0, len(cell_indices), _CACHED_ROWS):
                counts += np.bincount(
                    cell_indices[start : start + _CACHED_ROWS], minlength=size
                )
            return counts.reshape(leaf_count, -1)

        return build_leaf_histograms

    def best_shift(self, statistics: np.ndarray) -> np.ndarray:
        cumulative_counts = statistics.cumsum(axis=1)
        target_rank = self.quantile * cumulative_counts[:, -1]
        leaf = np.arange(len(target_rank))
        bin_idx = (cumulative_counts >= target_rank[:, None]).argmax(axis=1)
        overshoot = (cumulative_counts[leaf, bin_idx] - target_rank) / np.maximum(
            statistics[leaf, bin_idx], 1
        )
        shift = _CELL_SCALE * np.sinh((bin_idx - _CELLS_PER_SIDE + 0.5 - overshoot) / 2)
        return np.where((target_rank > 0) & (bin_idx != _CELLS_PER_SIDE), shift, 0.0)
