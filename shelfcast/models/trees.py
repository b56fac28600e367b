"""Array-based tree storage and bitmap-based tree traversal.

A tree is an array of ``NODE`` records with the root first, and a forest has one tree per row. Rows whose bin code for
``input`` is at most ``bin`` go to node ``left``, and the rest go to ``left + 1``. A leaf points to itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

NODE = np.dtype(
    [
        ("input", "u2"),
        ("bin", "u1"),
        ("depth", "u2"),
        ("left", "i4"),
        ("gain", "f4"),
        ("value", "f8"),
    ]
)
LAST_BIN = 255

# Tree size and row batch limits that keep a two-tree lookup table and a batch of sums in the CPU cache.
_PAIRED_NODES, _CACHED_ROWS = 255, 16_384

# The path from the root to a node: (feature index, threshold bin, goes right) for each split.
Path = tuple[tuple[int, int, bool], ...]


def init_forest(tree_count: int, max_leaves: int) -> np.ndarray:
    """Allocate root-only trees with capacity for ``max_leaves`` leaves each."""
    forest = np.zeros((tree_count, 2 * max_leaves - 1), NODE)
    forest["bin"] = LAST_BIN
    return forest


def leaf_indices(tree: np.ndarray) -> np.ndarray:
    return np.flatnonzero(tree["left"] == np.arange(len(tree)))


def split_leaves(
    tree: np.ndarray,
    leaves: np.ndarray,
    features: np.ndarray,
    bins: np.ndarray,
    gains: np.ndarray,
) -> None:
    """Split each of ``leaves`` into two children, in place."""
    children = 2 * len(leaf_indices(tree)) - 1 + np.arange(2 * len(leaves))
    tree["left"][children], tree["depth"][children] = children, np.repeat(
        tree["depth"][leaves] + 1, 2
    )
    for field, values in {
        "left": children[::2],
        "input": features,
        "bin": bins,
        "gain": gains,
    }.items():
        tree[field][leaves] = values


def paths_to(tree: np.ndarray, nodes: np.ndarray) -> list[Path]:
    paths: dict[int, Path] = {0: ()}
    internal = np.flatnonzero(tree["left"] > np.arange(len(tree)))
    for node, (left, feature, threshold) in zip(
        internal.tolist(), tree[["left", "input", "bin"]][internal].tolist()
    ):
        for is_right in (False, True):
            paths[left + is_right] = (*paths[node], (feature, threshold, is_right))
    return [paths[node] for node in nodes.tolist()]


def path_bounds(path: Path) -> frozenset:
    """Return a path's tightest bound per feature and direction. Paths with equal bounds select the same rows."""
    return frozenset(
        {
            (feature, is_right): threshold for feature, threshold, is_right in path
        }.items()
    )


class BinnedRows:
    """Bitmap index for evaluating many trees on the same rows; ``codes`` has one row of bin indices per feature.

    Every possible split is precomputed as a bitmap with one bit per row, so traversal only has to combine bitmaps.
    """

    def __init__(self, codes: np.ndarray):
        self.codes, self.count = codes, codes.shape[1]
        self.widths = [int(feature_codes.max(initial=0)) + 1 for feature_codes in codes]
        self._all = _pack_bits(np.ones(self.count, bool))
        self._none = np.zeros_like(self._all)
        # A single large allocation gets huge pages, which are far cheaper to fault in than many small pages.
        bitmaps = np.zeros((sum(self.widths), len(self._all)), np.uint8)
        self._above = list(
            map(self._answers, codes, np.split(bitmaps, np.cumsum(self.widths)[:-1]))
        )

    def ranks(self, tree: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's leaf rank and the left-to-right array of leaves that those ranks index."""
        left_children, features, bins = (
            tree[field].tolist() for field in ("left", "input", "bin")
        )
        # One row bitmap per bit of the rank in Gray code, where adjacent leaves differ by only one bit.
        gray_bitmaps = list(
            np.zeros(
                ((len(leaf_indices(tree)) - 1).bit_length(), len(self._all)), np.uint8
            )
        )
        # Stack entries are (node, rows at or after its first leaf, rows after its last leaf).
        leaves, stack = [], [(0, self._all, self._none)]
        while stack:
            node, start_mask, end_mask = stack.pop()
            if rank := len(leaves):
                gray_bitmaps[(rank & -rank).bit_length() - 1] ^= start_mask
            while left_children[node] != node:
                right_mask = start_mask & self._above[features[node]][bins[node]]
                right_mask |= end_mask
                stack.append((left_children[node] + 1, right_mask, end_mask))
                node, end_mask = left_children[node], right_mask
            leaves.append(node)
        ranks = np.zeros(self.count, np.min_scalar_type(len(leaves)))
        bits = self._none
        for gray_bitmap in reversed(gray_bitmaps):
            bits = bits ^ gray_bitmap
            ranks += ranks
            ranks += np.unpackbits(bits, count=self.count)
        return ranks, np.array(leaves)

    def places(self, tree: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Return the position of each row's leaf in ``leaves``, which must list all the tree's leaves in any order."""
        node_positions = np.empty(len(tree), np.intp)
        node_positions[leaves] = np.arange(len(leaves))
        return self._at_leaves(tree, node_positions)

    def values(self, tree: np.ndarray) -> np.ndarray:
        """Return the tree's contribution to each row's prediction."""
        return self._at_leaves(tree, tree["value"])

    def total(self, forest: np.ndarray) -> np.ndarray:
        """Sum all trees' contributions to each row's prediction. Small trees are paired to share a lookup table."""
        total = np.zeros(self.count)
        step = 2 if forest.shape[1] <= _PAIRED_NODES else 1
        for start in range(0, len(forest), step):
            indices, leaves = self.ranks(forest[start])
            table = forest[start]["value"][leaves]
            for tree in forest[start + 1 : start + step]:
                ranks, leaves = self.ranks(tree)
                table = np.add.outer(table, tree["value"][leaves])
                indices = indices * np.uint16(len(leaves)) + ranks
            for row in range(0, self.count, _CACHED_ROWS):
                total[row : row + _CACHED_ROWS] += table.take(
                    indices[row : row + _CACHED_ROWS], mode="clip"
                )
        return total

    def members(self, paths: Iterable[Path]) -> Iterator[np.ndarray]:
        """Yield the sorted indices of the rows that follow each path."""
        return map(set_bits, self.marks(paths))

    def marks(self, paths: Iterable[Path]) -> Iterator[np.ndarray]:
        """Yield a bitmap of the rows that follow each path. Sorting the paths maximizes reuse of shared prefixes."""
        prev_path, masks = (), [self._all]
        for path in paths:
            while path[: len(masks) - 1] != prev_path[: len(masks) - 1]:
                masks.pop()
            for feature, threshold, is_right in path[len(masks) - 1 :]:
                right_mask = masks[-1] & self._above[feature][threshold]
                masks.append(
                    right_mask
                    if is_right
                    else np.bitwise_xor(masks[-1], right_mask, right_mask)
                )
            prev_path = path
            yield masks[-1]

    def _at_leaves(self, tree: np.ndarray, node_values: np.ndarray) -> np.ndarray:
        ranks, leaves = self.ranks(tree)
        return node_values[leaves].take(ranks, mode="clip")

    def _answers(self, codes: np.ndarray, bitmaps: np.ndarray) -> list[np.ndarray]:
        """Fill ``bitmaps`` with the ``code > bin`` mask of each bin, comparing bitwise from the lowest bit."""
        num_bins = len(bitmaps)
        for bit in range((num_bins - 1).bit_length()):
            has_bit = _pack_bits(codes & (1 << bit))
            lower = bitmaps[: 1 << bit]
            upper = bitmaps[1 << bit : 2 << bit]
            np.bitwise_and(lower[: len(upper)], has_bit, upper)
            lower |= has_bit
        return [*bitmaps, *[self._none] * (LAST_BIN + 1 - num_bins)]


def set_bits(bits: np.ndarray) -> np.ndarray:
    """Return the indices of the set bits in a packed bitmap. Only nonzero words are unpacked."""
    words = bits.view(np.uint64)
    [word_indices] = (words != 0).nonzero()
    words = words.take(word_indices)
    [bit_indices] = np.unpackbits(words.view(np.uint8)).view(bool).nonzero()
    bit_indices += ((word_indices - np.arange(len(word_indices))) << 6).repeat(
        np.bitwise_count(words)
    )
    return bit_indices


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack flags into a bitmap, zero-padded to whole 64-bit words."""
    bits = np.zeros(-(-len(flags) // 64) * 8, np.uint8)
    bits[: -(-len(flags) // 8)] = np.packbits(flags)
    return bits


def locality_order(codes: np.ndarray) -> np.ndarray:
    """Return row indices in Z-order over feature quartiles, which tends to keep a leaf's rows close together."""
    quartiles = np.empty_like(codes)
    for feature_codes, quartile in zip(codes, quartiles):
        counts = np.bincount(feature_codes)
        quartile[:] = ((4 * counts.cumsum() - 2 * counts) // len(feature_codes)).astype(
            np.uint8
        )[feature_codes]
    return np.lexsort(
        np.packbits(np.concatenate([quartiles & 2, quartiles & 1]), axis=0)[::-1]
    )


def find_leaves(tree: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return the index of the leaf that each row reaches in a single tree."""
    ranks, leaves = BinnedRows(codes).ranks(tree)
    return leaves.take(ranks)
