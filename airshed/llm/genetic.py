"""A single island (subpopulation) of a grouping genetic algorithm for bin packing.

See Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing", 1996. A packing is an array
that maps each item to a bin index, numbered consecutively from 0. Each gene is a whole bin.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

POPULATION_SIZE = 6
INJECTED_BINS = 6
ELIMINATED_BINS = 6


class Island:
    """Evolves a population of packings for one list of item lengths."""

    def __init__(
        self, lengths: np.ndarray, capacity: int, rng: np.random.Generator
    ) -> None:
        self.lengths = lengths
        self.capacity = capacity
        self.random = rng
        volume_bound = -(-int(lengths.sum()) // capacity)
        self.fewest_possible = max(
            volume_bound, np.count_nonzero(2 * lengths > capacity)
        )

    def fills(self, bins: np.ndarray) -> np.ndarray:
        """Return the total item length per bin, ignoring unassigned items (bin -1)."""
        return np.bincount(bins + 1, self.lengths)[1:].astype(np.int64)

    def cost(self, bins: np.ndarray) -> tuple[int, int]:
        """Return a sort key that prefers fewer bins, then uneven fills.

        Uneven fills rank higher because a nearly empty bin is easier to eliminate.
        """
        fills = self.fills(bins)
        return len(fills), -int(fills @ fills)

    def best_fit(self, bins: np.ndarray) -> np.ndarray:
        """Pack the unassigned items (bin -1) using best-fit decreasing."""
        fills = self.fills(bins)
        bins = np.append(np.cumsum(fills > 0) - 1, -1)[bins]
        residual = self.capacity - fills[fills > 0]
        stride = len(bins)
        # Encode each open bin's residual capacity and index as one sortable integer.
        open_bins = np.sort(
            (residual * stride + np.arange(len(residual)))[residual > 0]
        ).tolist()
        unassigned = np.flatnonzero(bins < 0)
        unassigned = unassigned[np.argsort(-self.lengths[unassigned], kind="stable")]
        n_bins, assignments = len(residual), []
        for length in self.lengths[unassigned].tolist():
            idx = bisect_left(open_bins, length * stride)
            if idx < len(open_bins):
                bin_key = open_bins.pop(idx) - length * stride
            else:
                bin_key = (self.capacity - length) * stride + n_bins
                n_bins = n_bins + 1
            assignments.append(bin_key % stride)
            if bin_key >= stride:
                insort(open_bins, bin_key)
        bins[unassigned] = assignments
        return bins

    def exact_fit(self) -> np.ndarray:
        """Build an initial packing from exactly filled bins, using best fit for leftover items.

        Each bin takes the longest remaining item and up to two more. Among pairs that fill the
        bin exactly, the most balanced is chosen, which saves short items for last.
        """
        by_length: dict[int, list[int]] = defaultdict(list)
        order = self.random.permutation(len(self.lengths))
        for item, length in zip(
            order.tolist(), self.lengths[order].tolist(), strict=True
        ):
            by_length[length].append(item)
        # Bitsets of the remaining lengths and of the residual capacity each leaves in an empty bin.
        length_bits = sum(1 << length for length in by_length)
        residual_bits = sum(1 << self.capacity - length for length in by_length)
        bins, n_bins = np.full(len(self.lengths), -1), 0

        def pop_item(length: int) -> int:
            nonlocal length_bits, residual_bits
            if len(by_length[length]) == 1:
                length_bits, residual_bits = (
                    length_bits ^ 1 << length,
                    residual_bits ^ 1 << self.capacity - length,
                )
            return by_length[length].pop()

        while length_bits:
            longest = length_bits.bit_length() - 1
            first, residual = pop_item(longest), self.capacity - longest
            half = (
                residual // 2
                if len(by_length[residual // 2]) > 1
                else (residual - 1) // 2
            )
            candidate_bits = (
                (length_bits | 1) & residual_bits >> longest & (1 << half + 1) - 1
            )
            if candidate_bits:
                shorter = 0 if candidate_bits & 1 else candidate_bits.bit_length() - 1
                for item in (
                    first,
                    *(pop_item(size) for size in (shorter, residual - shorter) if size),
                ):
                    bins[item] = n_bins
                n_bins += 1
        return self.best_fit(bins)

    def _some(self, choices: np.ndarray, max_size: int) -> np.ndarray:
        if not len(choices):
            return choices
        return self.random.choice(choices, self.random.integers(max_size) + 1)

    def cross(self, host: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform crossover by injecting donor bins that are fuller than their items' host bins.

        Host bins containing the injected items are eliminated. As a mutation, so are the emptiest
        bin and a few random underfilled bins. Displaced items are reinserted using best fit.
        """
        host_fills = self.fills(host)
        donor_fills = self.fills(donor)
        fuller_bins = donor[donor_fills[donor] > host_fills[host]]
        candidate_bins = fuller_bins[donor_fills[fuller_bins] >= donor_fills.mean()]
        injected = np.isin(donor, self._some(candidate_bins, INJECTED_BINS))
        eliminated = np.zeros(len(host_fills), bool)
        eliminated[host[injected]] = True
        eliminated[
            self._some(np.flatnonzero(host_fills < self.capacity), ELIMINATED_BINS)
        ] = True
        eliminated[host_fills.argmin()] = True
        child = np.where(eliminated[host], -1, host)
        child[injected] = len(host_fills) + donor[injected]
        return self.best_fit(child)

    def founders(self) -> list[np.ndarray]:
        """Return the initial population. It includes best-fit decreasing, so no result is worse."""
        return [self.best_fit(np.full(len(self.lengths), -1)), self.exact_fit()]

    def evolve(self, packings: list[np.ndarray], n_offspring: int) -> list[np.ndarray]:
        """Run up to ``n_offspring`` crossovers and return the fittest packings, best first.

        Stops early if a packing reaches the lower bound on the number of bins.
        """
        population = {self.cost(bins): bins for bins in packings}
        for _ in range(n_offspring):
            costs = sorted(population)[:POPULATION_SIZE]
            if costs[0][0] == self.fewest_possible:
                break
            first, second, donor = self.random.integers(len(costs), size=3)
            child = self.cross(
                population[costs[min(first, second)]], population[costs[donor]]
            )
            population = {cost: population[cost] for cost in costs} | {
                self.cost(child): child
            }
        return [population[cost] for cost in sorted(population)[:POPULATION_SIZE]]
