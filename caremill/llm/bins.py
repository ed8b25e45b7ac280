"""Bin packing within a single partition, and a lower bound on the optimal bin count."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np

_STAIRCASE_STEPS = 20


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's 0-based bin, assigning the largest first to the fullest bin that fits."""
    assignments = np.empty(len(sizes), np.int64)
    num_bins = 0
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    # Bit n is set when at least one bin has exactly n units of free space.
    free_space_mask = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        if candidate_mask := free_space_mask >> size:
            free_space = size + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        assignments[item] = bin_id
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << free_space - size
    return assignments


def bin_count_lower_bound(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the bins needed, given distinct item ``sizes`` and their ``counts``.

    A dual feasible function rescales items so that any feasible packing stays feasible. The total
    rescaled size therefore gives a valid bound, often tighter than the one from the original sizes.
    """
    return max(
        -(-int(counts @ scaled_sizes) // scaled_capacity)
        for scaled_sizes, scaled_capacity in _apply_dual_feasible_functions(
            sizes, capacity
        )
    )


def _apply_dual_feasible_functions(
    sizes: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the rescaled integer sizes and capacity for each dual feasible function.

    The function families are described by Clautiaux, Alves and Valério de Carvalho (2010).
    """
    yield sizes, capacity
    slack = capacity - sizes
    is_large = 2 * sizes > capacity
    thresholds = np.unique(np.where(is_large, slack + 1, sizes))
    for threshold in thresholds[2 * thresholds <= capacity].tolist():
        # Martello and Toth: drop small items; round up items that leave room only for small ones.
        yield np.where(
            slack < threshold, capacity, np.where(sizes < threshold, 0, sizes)
        ), capacity
        # Carlier, Clautiaux and Moukrim: quantize sizes to integer multiples of the threshold.
        capacity_units = capacity // threshold
        doubled_units = 2 * np.where(
            is_large, capacity_units - slack // threshold, sizes // threshold
        )
        yield np.where(
            sizes == slack, capacity_units, doubled_units
        ), 2 * capacity_units
    for num_steps in range(1, _STAIRCASE_STEPS + 1):
        # Fekete and Schepers: a staircase function that preserves sizes at its breakpoints.
        step, remainder = np.divmod(sizes * (num_steps + 1), capacity)
        yield np.where(
            remainder == 0, sizes * num_steps, step * capacity
        ), capacity * num_steps
