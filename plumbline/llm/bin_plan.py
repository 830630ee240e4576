"""Bin packing on a histogram of lengths, with a runtime independent of the number of items.

``counts[length]`` is the number of items of that length. A plan lists bin layouts and the number of bins using each.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np


class BinGroup(NamedTuple):
    """A group of bins with the same layout: ``(length, items per bin)`` pairs in descending order of length."""

    room: int
    layout: tuple[tuple[int, int], ...]
    count: int


def plan_bins(counts: np.ndarray, capacity: int) -> list[BinGroup]:
    """Fix the bins guaranteed to be in an optimal packing, then pack the remaining items by best-fit decreasing."""
    fixed_groups, remaining_counts = reduce_by_dominance(counts, capacity)
    return fixed_groups + best_fit_decreasing(remaining_counts, capacity)


def reduce_by_dominance(
    counts: np.ndarray, capacity: int
) -> tuple[list[BinGroup], np.ndarray]:
    """Apply the reduction of Martello and Toth (1990), returning the fixed bins and the remaining counts.

    A set of items dominates another if the other can be partitioned into subsets that each fit into one item of the
    first. If a set of up to three items dominates all other sets containing a given item, it is a bin in some optimal
    packing. Removing items preserves dominance, so the bin is repeated as many times as the counts allow.
    """
    counts, fixed_groups, prev_num_fixed = counts.copy(), [], -1
    while len(fixed_groups) > prev_num_fixed:
        prev_num_fixed = len(fixed_groups)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[length]
                and (
                    dominant_items := _find_dominant_items(
                        counts, length, capacity - length
                    )
                )
                is not None
            ):
                layout = sorted(
                    Counter([length, *dominant_items]).items(), reverse=True
                )
                num_bins = int(
                    min(counts[item] // items_per_bin for item, items_per_bin in layout)
                )
                for item, items_per_bin in layout:
                    counts[item] -= num_bins * items_per_bin
                fixed_groups.append(
                    BinGroup(
                        capacity - length - sum(dominant_items), tuple(layout), num_bins
                    )
                )
    return fixed_groups, counts


def _find_dominant_items(
    counts: np.ndarray, length: int, free_space: int
) -> list[int] | None:
    """Find up to two items that dominate all other ways to fill ``free_space``, or None if no such set is found."""
    lengths = np.flatnonzero(counts[: free_space + 1])
    items = np.repeat(lengths, np.minimum(counts[lengths] - (lengths == length), 3))
    if len(items) < 2 or items[-1] == free_space or items[:2].sum() > free_space:
        return items[-1:].tolist()
    if len(items) > 2 and items[:3].sum() <= free_space:
        return None
    # At most two more items fit. Pair each item with the longest preceding item that fits alongside it.
    pair_indices = (
        np.minimum(
            np.searchsorted(items, free_space - items, "right"), np.arange(len(items))
        )
        - 1
    )
    longer = items[pair_indices >= 0]
    shorter = items[pair_indices[pair_indices >= 0]]
    undominated = shorter[longer + shorter > items[-1]]
    if not len(undominated):
        return items[-1:].tolist()
    return (
        items[[-1, pair_indices[-1]]].tolist()
        if pair_indices[-1] >= 0 and undominated.max() <= shorter[-1]
        else None
    )


def best_fit_decreasing(counts: np.ndarray, capacity: int) -> list[BinGroup]:
    """Assign each item, longest first, to the fullest bin with enough free space.

    The best bin for an item remains the best for further items of that length as long as they fit, so bins are filled
    one group at a time. Each length adds at most two groups.
    """
    groups = [BinGroup(capacity, (), int(counts.sum()))]
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining_items = int(counts[length])
        while remaining_items:
            free_space, layout, available_bins = groups.pop(
                bisect_left(groups, (length,))
            )
            items_per_bin = min(free_space // length, remaining_items)
            used_bins = min(available_bins, remaining_items // items_per_bin)
            remaining_items -= used_bins * items_per_bin
            insort(
                groups,
                BinGroup(
                    free_space - items_per_bin * length,
                    (*layout, (length, items_per_bin)),
                    used_bins,
                ),
            )
            if available_bins > used_bins:
                insort(groups, BinGroup(free_space, layout, available_bins - used_bins))
    return [group for group in groups if group.layout]
