"""Minimum bin slack packing (Gupta and Ho, 1999; Fleszar and Hindi, 2002) on a histogram of item lengths."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A packing pattern shared by ``repeats`` bins. ``items`` maps each item length to its count per bin."""

    items: Counter[int]
    repeats: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> Iterator[BinPattern]:
    """Fill each bin with the longest remaining item plus the subset of other items that minimizes slack.

    Removing items never enables a tighter fit, so each pattern is repeated for as long as enough items remain. The
    runtime therefore depends on the capacity and is nearly independent of the number of items.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError("every item must have a length from 1 to the capacity")
    remaining = {
        length: histogram[length]
        for length in sorted(histogram, reverse=True)
        if histogram[length]
    }
    while remaining:
        max_length = next(iter(remaining))
        remaining[max_length] -= 1
        items = Counter([max_length]) + best_fit_subset(
            remaining, capacity - max_length
        )
        remaining[max_length] += 1
        repeats = min(remaining[length] // count for length, count in items.items())
        for length, count in items.items():
            remaining[length] -= repeats * count
            if not remaining[length]:
                del remaining[length]
        yield BinPattern(items, repeats)


def best_fit_subset(available: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the items with the largest total length within ``capacity``, using a bitset subset-sum search.

    Lengths are tried in the order of ``available``, stopping as soon as an exact fit exists. Passing the longest first
    saves short items, which fill gaps best, for later bins.
    """
    reachable, capacity_mask = 1, (2 << capacity) - 1
    steps = []
    for length, count in available.items():
        if length > capacity:
            continue
        # Binary splitting: groups of 1, 2, 4, ... items can be combined into any feasible item count.
        count = min(count, capacity // length)
        group_size = 1
        while count:
            group_size = min(group_size, count)
            steps.append((reachable, length, group_size))
            reachable |= reachable << length * group_size & capacity_mask
            count = count - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    items = Counter()
    for prev_reachable, length, group_size in reversed(steps):
        if not prev_reachable >> total & 1:
            items[length] += group_size
            total -= length * group_size
    return items
