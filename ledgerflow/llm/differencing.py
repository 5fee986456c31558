"""Multiway number partitioning using the largest differencing method (Karmarkar and Karp, 1982)."""

from __future__ import annotations

import heapq
from collections import defaultdict
from itertools import cycle, islice, takewhile

import numpy as np

# Maximum partner bins to try per overfull bin before falling back to adding bins.
_MAX_PARTNER_ATTEMPTS = 32


def partition(sizes: list[int], n_bins: int) -> list[int]:
    """Assign each item to one of ``n_bins`` bins so that the bin totals are nearly equal.

    Each item starts as a partial partition with one non-empty bin. The two most imbalanced partitions
    are merged, pairing the heaviest bins of one with the lightest of the other, until one remains.
    A partition is a heap of its non-empty bins, each identified by the index of one of its items.
    """
    parents = list(range(len(sizes)))
    queue = [(-size, item, size, [(size, item)]) for item, size in enumerate(sizes)]
    heapq.heapify(queue)
    while len(queue) > 1:
        (_, partition_id, max_load, bins), (_, _, other_max_load, other_bins) = (
            heapq.heappop(queue),
            heapq.heappop(queue),
        )
        max_load = max(max_load, other_max_load)
        if len(bins) < len(other_bins):
            bins, other_bins = other_bins, bins
        other_bins.sort(reverse=True)
        n_empty = n_bins - len(bins)
        merged = other_bins[:n_empty]
        for load, member in other_bins[n_empty:]:
            min_load, parents[member] = heapq.heappop(bins)
            merged.append((min_load + load, parents[member]))
            max_load = max(max_load, min_load + load)
        for merged_bin in merged:
            heapq.heappush(bins, merged_bin)
        min_load = bins[0][0] if len(bins) == n_bins else 0
        heapq.heappush(queue, (min_load - max_load, partition_id, max_load, bins))

    while parents != (grandparents := [parents[member] for member in parents]):
        parents = grandparents
    return parents


def pack_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return a zero-based window index for each item, with no window exceeding ``capacity``.

    Items are first partitioned using a lower bound on the window count, and those that fit in each
    window are grouped into a bundle. While any window overflows, enough windows are added to cover
    the overflow, and the bundles and leftover items are partitioned again.
    """
    if sizes.max(initial=0) > capacity:
        raise ValueError(
            f"a piece of {sizes.max()} tokens doesn't fit a window of {capacity}"
        )
    n_windows = max(
        1, -(-int(sizes.sum()) // capacity), int((2 * sizes > capacity).sum())
    )
    items = sizes.tolist()
    bundles = _bundle_items(
        items,
        _rebalance_overfull_bins(items, partition(items, n_windows), capacity),
        capacity,
    )
    loads = np.bincount(bundles, sizes).astype(np.int64)
    while True:
        windows = np.unique(partition(loads.tolist(), n_windows), return_inverse=True)[
            1
        ]
        overflow = int((np.bincount(windows, loads) - capacity).clip(0).sum())
        if not overflow:
            return windows[bundles]
        n_windows += -(-overflow // capacity)


def _bundle_items(sizes: list[int], bins: list[int], capacity: int) -> np.ndarray:
    """Assign bundle ids: items that fit in a bin, largest first, share an id, and the rest each get their own."""
    loads: dict[int, int] = defaultdict(int)
    bundle_ids = list(bins)
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        if loads[bins[item]] + sizes[item] <= capacity:
            loads[bins[item]] += sizes[item]
        else:
            bundle_ids[item] = len(sizes) + item
    return np.unique(bundle_ids, return_inverse=True)[1]


def _rebalance_overfull_bins(
    sizes: list[int], bins: list[int], capacity: int
) -> list[int]:
    """Rebalance each overfull bin pairwise with lighter bins, accepting splits that reduce the heavier load."""
    members: dict[int, list[int]] = defaultdict(list)
    for item, bin_id in enumerate(bins):
        members[bin_id].append(item)
    loads = {
        bin_id: sum(sizes[item] for item in items) for bin_id, items in members.items()
    }
    partners = cycle(sorted(members, key=loads.get))
    for heavy in sorted(members, key=loads.get, reverse=True):
        underfull_bins = (
            bin_id
            for bin_id in islice(partners, len(members))
            if loads[bin_id] < capacity
        )
        for light in takewhile(
            lambda _: loads[heavy] > capacity,
            islice(underfull_bins, _MAX_PARTNER_ATTEMPTS),
        ):
            items = members[heavy] + members[light]
            sides = partition([sizes[item] for item in items], 2)
            halves = [
                [item for item, side in zip(items, sides) if side == bin_id]
                for bin_id in set(sides)
            ]
            (low, light_items), (high, heavy_items) = sorted(
                (sum(sizes[item] for item in half), half) for half in halves
            )
            if low <= capacity and high < loads[heavy]:
                members[light], loads[light], members[heavy], loads[heavy] = (
                    light_items,
                    low,
                    heavy_items,
                    high,
                )
    bin_by_item = {item: bin_id for bin_id, items in members.items() for item in items}
    return [bin_by_item[item] for item in range(len(sizes))]
