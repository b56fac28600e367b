"""A Patricia trie of byte strings that tracks each key's minimum owner and can spill subtrees to limit memory use."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

# Approximate memory overhead per node, excluding its label.
_NODE_BYTES = 300


class Entry(NamedTuple):
    """A key, the minimum owner it was inserted with, and its occurrence count."""

    key: bytes
    owner: int
    copies: int


class _Node:
    """A trie node with its incoming edge ``label``. It is terminal if it has ``copies``, and closed once spilled."""

    __slots__ = ("children", "closed", "copies", "label", "owner", "weight")

    def __init__(self, label: bytes):
        self.label, self.children = label, {}
        self.owner, self.copies = None, 0
        self.closed, self.weight = False, 0


class PatriciaTrie:
    def __init__(self):
        self._root = _Node(b"")
        self.size = _NODE_BYTES

    def insert(self, entry: Entry) -> bool:
        """Insert an entry and return True, or return False if its key falls in a closed subtree."""
        key, node, depth = entry.key, self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = node.children[key[depth]] = _Node(key[depth:])
                self.size += len(child.label) + _NODE_BYTES
            elif child.closed:
                return False
            elif not key.startswith(child.label, depth):
                prefix_length = _common_prefix_length(child.label, key, depth)
                split_node = node.children[key[depth]] = _Node(
                    child.label[:prefix_length]
                )
                child.label = child.label[prefix_length:]
                split_node.children[child.label[0]] = child
                child = split_node
                self.size += _NODE_BYTES
            node, depth = child, depth + len(child.label)
        node.owner = min(node.owner, entry.owner) if node.copies else entry.owner
        node.copies += entry.copies
        return True

    def entries(self) -> Iterator[Entry]:
        return _entries(self._root, b"")

    def spill(self, close: bool) -> Iterator[Entry]:
        """Evict whole subtrees totalling about half the trie and yield their entries. At least one key is retained.

        With ``close``, later inserts into these subtrees are rejected, so keys left in the trie have complete counts.
        """
        self._weigh()
        target_size, node, prefix = self.size // 2, self._root, b""
        while self.size > target_size and (
            subtrees := [child for child in node.children.values() if not child.closed]
        ):
            prefix += node.label
            largest, *others = sorted(subtrees, key=lambda child: -child.weight)
            # Under a terminal node the largest subtree can spill too, unless the trie would shrink far below target.
            spill_all = bool(node.copies) and (
                not largest.children or self.size - largest.weight >= target_size // 2
            )
            for child in [*others, largest] if spill_all else others:
                if self.size > target_size:
                    yield from _entries(child, prefix)
                    self._detach(node, child, close)
            node = largest

    def _detach(self, parent: _Node, child: _Node, close: bool) -> None:
        self.size -= child.weight
        child.label, child.children, child.copies, child.closed = (
            child.label[:1],
            {},
            0,
            True,
        )
        if not close:
            del parent.children[child.label[0]]

    def _weigh(self) -> None:
        nodes = [self._root]
        for node in nodes:
            nodes.extend(node.children.values())
        for node in reversed(nodes):
            children_weight = sum(child.weight for child in node.children.values())
            node.weight = (
                0 if node.closed else len(node.label) + _NODE_BYTES + children_weight
            )


def _entries(root: _Node, prefix: bytes) -> Iterator[Entry]:
    stack = [(root, prefix)]
    while stack:
        node, key = stack.pop()
        key += node.label
        if node.copies:
            yield Entry(key, node.owner, node.copies)
        stack.extend((child, key) for child in node.children.values())


def _common_prefix_length(label: bytes, key: bytes, start: int) -> int:
    """Return the length of the common prefix of ``label`` and ``key[start:]``.

    Assumes that the first byte matches and the full label does not.
    """
    low, high = 1, len(label)
    while high - low > 1:
        middle = min(2 * low, (low + high) // 2)
        low, high = (
            (middle, high)
            if key.startswith(label[low:middle], start + low)
            else (low, middle)
        )
    return low
