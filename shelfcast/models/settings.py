"""Hyperparameters for tree ensembles."""

from __future__ import annotations

import math
from dataclasses import dataclass

from shelfcast.models.losses import PinballLoss, SquaredLoss


@dataclass(frozen=True)
class TreeSettings:
    """Settings for a model of the mean, or of ``quantile`` if set, trained on rows matching the SQL filter ``subset``.

    Trees are boosted in waves whose learning rates sum to ``wave_rate``; smaller waves require more passes over the
    data. A ``max_depth`` of -1 means no limit.
    """

    rounds: int = 100
    learning_rate: float = 0.1
    leaves: int = 31
    max_depth: int = -1
    min_leaf_rows: int = 20
    row_fraction: float = 1.0
    column_fraction: float = 1.0
    seed: int = 42
    quantile: float | None = None
    wave_rate: float = 0.3
    subset: str = "true"

    def __post_init__(self) -> None:
        rates = [
            self.learning_rate,
            self.wave_rate,
            self.row_fraction,
            self.column_fraction,
        ]
        if not all(0 < rate <= 1 for rate in rates) or not (
            self.quantile is None or 0 < self.quantile < 1
        ):
            raise ValueError(
                f"rates, fractions and quantiles must lie between 0 and 1: {self}"
            )
        if self.rounds < 0 or self.leaves < 2 or self.min_leaf_rows < 1:
            raise ValueError(
                f"a model needs 0 or more trees of at least 2 leaves with at least 1 row: {self}"
            )

    @property
    def wave_trees(self) -> int:
        return max(1, round(self.wave_rate / self.learning_rate))

    @property
    def planned_levels(self) -> int:
        """Number of levels to spread the leaf budget over; twice the balanced depth lets a tree follow the best splits."""
        target_depth = 2 * math.ceil(math.log2(self.leaves))
        return min(self.max_depth, target_depth) if self.max_depth > 0 else target_depth

    @property
    def loss(self) -> SquaredLoss | PinballLoss:
        return SquaredLoss() if self.quantile is None else PinballLoss(self.quantile)
