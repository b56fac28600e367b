"""A small convolutional network that classifies windows of bytes.

The network consists of a byte embedding, convolution filters of several widths, max pooling over the window and a
softmax output layer. All filters share one weight matrix, with narrower filters zero-padded, so convolving a batch of
windows takes a single matrix multiplication.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shelfcast.llm.arrays import concat_ranges

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)
_EMBEDDING = 8
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_PADDING = 256
_BATCH = 64


class ByteCnn(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    def probabilities(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return class probabilities for each row of a ragged byte array, as a length-weighted mean over windows."""
        lengths = np.diff(bounds)
        window_counts = -(-lengths // WINDOW_BYTES)
        rows = np.repeat(np.arange(len(lengths)), window_counts)
        starts = bounds[rows] + WINDOW_BYTES * concat_ranges(0, window_counts)
        ends = bounds[rows + 1]
        pooled = np.empty((len(self.filters), len(rows)), np.float32)
        for batch_start in range(0, len(rows), _BATCH):
            batch = slice(batch_start, batch_start + _BATCH)
            pooled[:, batch] = self._convolve(
                byte_windows(data, starts[batch], ends[batch])
            )[1].max(axis=1)
        weights = np.minimum(ends - starts, WINDOW_BYTES) / lengths[rows]
        means = [
            np.bincount(rows, weights * probs, len(lengths))
            for probs in self._classify(pooled)[1]
        ]
        return np.column_stack(means)

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input patches and the feature maps, both shaped (feature, position, window)."""
        embedded = self.embedding.take(windows, axis=1)
        patches = np.concatenate(
            [
                embedded[:, shift : shift + WINDOW_BYTES]
                for shift in range(_MAX_FILTER_WIDTH)
            ]
        )
        return patches, (self.filters @ patches.reshape(len(patches), -1)).reshape(
            -1, *patches.shape[1:]
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = self.dense @ hidden + self.dense_bias
        exp_logits = np.exp(logits - logits.max(axis=0))
        return hidden, exp_logits / exp_logits.sum(axis=0)

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, ByteCnn]:
        """Return the mean cross-entropy loss of a batch and a ``ByteCnn`` holding the gradient of each parameter."""
        patches, feature_maps = self._convolve(windows)
        max_positions = feature_maps.argmax(axis=1)
        window_idx = np.arange(len(labels))
        hidden, grad_logits = self._classify(feature_maps.max(axis=1))
        loss = -np.log(grad_logits[labels, window_idx] + 1e-30).mean()
        grad_logits[labels, window_idx] -= 1
        grad_logits /= len(labels)
        grad_pooled = (self.dense.T @ grad_logits) * (hidden > 0)
        grad_filters = np.einsum(
            "fw,vfw->fv", grad_pooled, patches[:, max_positions, window_idx]
        )
        grad_embedding = np.zeros_like(self.embedding)
        for shift in range(_MAX_FILTER_WIDTH):
            byte_ids = windows[max_positions + shift, window_idx].ravel()
            for dim in range(_EMBEDDING):
                weights = self.filters[:, shift * _EMBEDDING + dim, None]
                grad_embedding[dim] += np.bincount(
                    byte_ids, (grad_pooled * weights).ravel(), _PADDING + 1
                )
        grad_biases = [
            grad.sum(axis=1, keepdims=True) for grad in (grad_pooled, grad_logits)
        ]
        return loss, ByteCnn(
            grad_embedding,
            grad_filters,
            grad_biases[0],
            grad_logits @ hidden.T,
            grad_biases[1],
        )


def byte_windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return padded byte windows shaped (position, window), with a few lookahead bytes so no n-gram is truncated."""
    positions = starts + np.arange(WINDOW_BYTES + _MAX_FILTER_WIDTH - 1)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(_PADDING)
    )


def train(
    data: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    filters_per_width: int,
    steps: int,
    seed: int,
) -> ByteCnn:
    """Train a network with Adam on non-empty byte strings. ``labels`` must be contiguous class ids starting at 0.

    Each batch samples the classes with equal probability and takes windows at random offsets. Some windows are
    truncated to simulate short texts.
    """
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    filter_mask = (
        np.arange(_MAX_FILTER_WIDTH * _EMBEDDING)
        < _EMBEDDING * np.repeat(FILTER_WIDTHS, filters_per_width)[:, None]
    )
    initial_params = (
        rng.normal(0, 1, (_EMBEDDING, _PADDING + 1)),
        rng.normal(0, 1, filter_mask.shape)
        * filter_mask
        / np.sqrt(filter_mask.sum(axis=1, keepdims=True)),
        np.zeros((len(filter_mask), 1)),
        rng.normal(0, 0.05, (len(class_counts), len(filter_mask))),
        np.zeros((len(class_counts), 1)),
    )
    network = ByteCnn(*(param.astype(np.float32) for param in initial_params))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step, rows in enumerate(
        rng.choice(
            len(labels),
            (steps, _BATCH),
            p=1 / (class_counts[labels] * len(class_counts)),
        ),
        1,
    ):
        lengths = np.minimum(
            rng.integers(8, 2 * WINDOW_BYTES, _BATCH), bounds[rows + 1] - bounds[rows]
        )
        starts = rng.integers(bounds[rows], bounds[rows + 1] - lengths + 1)
        _, grads = network.gradients(
            byte_windows(data, starts, starts + lengths), labels[rows]
        )
        grads.filters[~filter_mask] = 0
        learning_rate = (
            0.02 * (1 - (step - 1) / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
