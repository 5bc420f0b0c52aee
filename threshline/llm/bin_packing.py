"""Bin packing over a histogram of item sizes.

Items of equal size are interchangeable, so identical bins are represented as one pattern with a
repeat count. Runtime and plan size therefore depend on the bin capacity, not on the item count.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """``repeats`` bins with the same ``(size, copies)`` pairs and remaining capacity ``room``."""

    room: int
    content: tuple[tuple[int, int], ...]
    repeats: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Apply dominance reduction, then pack the remaining items with best-fit decreasing."""
    fixed, remaining = reduce_by_dominance(histogram, capacity)
    return fixed + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[PackingPattern], dict[int, int]]:
    """Apply the Martello-Toth reduction and return the fixed bins and the remaining histogram.

    Item set A dominates B if B can be partitioned into subsets that are each no larger than a
    distinct item of A. A set that dominates every feasible set with the same first item is a bin in
    some optimal packing. Removing items preserves dominance, so all its repeats are fixed at once.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed: list[PackingPattern] = []
    while True:
        n_fixed_before = len(fixed)
        for size in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[size]
                and (dominant := _find_dominant_items(counts, size)) is not None
            ):
                content = Counter([size, *dominant])
                repeats = min(
                    int(counts[item]) // copies for item, copies in content.items()
                )
                counts[list(content)] -= repeats * np.array(list(content.values()))
                free_space = capacity - size - sum(dominant)
                fixed.append(
                    PackingPattern(free_space, tuple(content.items()), repeats)
                )
        if len(fixed) == n_fixed_before:
            return fixed, {
                size: int(counts[size]) for size in np.flatnonzero(counts).tolist()
            }


def _find_dominant_items(counts: np.ndarray, size: int) -> list[int] | None:
    """Return up to two items that form a provably dominant set with ``size``, otherwise None."""
    free_space = len(counts) - 1 - size
    sizes = np.arange(free_space + 1)
    candidates = np.repeat(
        sizes, np.minimum(counts[: free_space + 1] - (sizes == size), 3)
    )
    if not len(candidates):
        return []
    largest = int(candidates[-1])
    max_items = np.searchsorted(np.cumsum(candidates[:3]), free_space, "right")
    if largest == free_space or max_items == 1:
        return [largest]
    if max_items == 3:
        return None

    n_pairs = np.minimum(
        np.searchsorted(candidates, free_space - candidates, "right"),
        np.arange(len(candidates)),
    )
    larger = candidates[n_pairs > 0]
    smaller = candidates[n_pairs[n_pairs > 0] - 1]
    if largest >= (larger + smaller).max():
        return [largest]
    if largest + smaller.max() <= free_space:
        return [largest, int(smaller.max())]
    return None


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each item, largest first, to the fullest bin with enough remaining capacity."""
    patterns: list[PackingPattern] = []
    for size, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(patterns, size, key=lambda pattern: pattern.room)
            best_fit = (
                patterns.pop(index)
                if index < len(patterns)
                else PackingPattern(capacity, (), remaining)
            )
            # The selected bin remains the best fit until it cannot hold another item of this size.
            copies = min(best_fit.room // size, remaining)
            n_bins = min(best_fit.repeats, remaining // copies)
            content = (*best_fit.content, (size, copies))
            insort(
                patterns, PackingPattern(best_fit.room - size * copies, content, n_bins)
            )
            if best_fit.content and n_bins < best_fit.repeats:
                insort(patterns, best_fit._replace(repeats=best_fit.repeats - n_bins))
            remaining -= n_bins * copies
    return patterns
