"""A single island of Falkenauer's grouping genetic algorithm (1996) for bin packing.

A packing is an array of each item's bin index, numbered consecutively from 0. Genes are whole
bins, so crossover preserves the sets of items that fill a bin well.
"""

from dataclasses import dataclass

import numpy as np

_INJECTED_BINS = 12
_DISSOLVED_BINS = 24


@dataclass(frozen=True)
class Island:
    """Evolves packings of items with the given ``sizes`` into bins of a fixed ``capacity``."""

    sizes: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self, count: int) -> list[np.ndarray]:
        """Seed the population with best-fit decreasing and, unless optimal, perturbed variants."""
        unassigned = np.full(len(self.sizes), -1)
        population = [self.best_fit(unassigned, shake=0)]
        while len(population) < count and not self.is_optimal(population[0]):
            population.append(self.best_fit(unassigned, shake=0.02 * len(population)))
        return population

    def evolve(
        self, population: list[np.ndarray], size: int, births: int
    ) -> list[np.ndarray]:
        """Run up to ``births`` steady-state iterations; return the top ``size``, best first."""
        ranked = sorted(
            ((self.cost(individual), individual) for individual in population),
            key=_cost_key,
        )[:size]
        min_bins = self.lower_bound()
        for _ in range(births):
            (num_bins, _), _ = ranked[0]
            if num_bins == min_bins:
                break
            # Select each parent by binary tournament.
            recipient_idx, donor_idx = self.random.integers(
                len(ranked), size=(2, 2)
            ).min(axis=1)
            child = self.cross(ranked[recipient_idx][1], ranked[donor_idx][1])
            ranked = sorted([*ranked, (self.cost(child), child)], key=_cost_key)[:size]
        return [packing for _, packing in ranked]

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject some of the donor's fullest bins into the recipient, then repair the child.

        Recipient bins that contain an injected item are removed, along with a few underfilled bins
        as a mutation. Their remaining items are reinserted by best fit.
        """
        free_space = self.room(recipient)
        donor_free_space = self.room(donor)
        is_injected = self._draw(donor_free_space + 1.0, _INJECTED_BINS)[donor]
        is_removed = self._draw(
            1 / (free_space + 1.0), self.random.integers(2, _DISSOLVED_BINS)
        )
        is_removed[recipient[is_injected]] = True
        child = np.where(
            is_injected,
            len(free_space) + donor,
            np.where(is_removed[recipient], -1, recipient),
        )
        return self.best_fit(child, shake=self.random.choice([0, 0.05]))

    def best_fit(self, partial_packing: np.ndarray, shake: float) -> np.ndarray:
        """Place unassigned items (bin -1) by best-fit decreasing; ``shake`` jitters their order."""
        is_assigned = partial_packing >= 0
        loads = np.bincount(
            partial_packing[is_assigned], self.sizes[is_assigned]
        ).astype(np.int64)
        packing = partial_packing.copy()
        packing[is_assigned] = (np.cumsum(loads > 0) - 1)[partial_packing[is_assigned]]
        free_space = self.capacity - loads[loads > 0]

        unassigned = np.flatnonzero(~is_assigned)
        jittered_sizes = self.sizes[unassigned] * self.random.uniform(
            1 - shake, 1 + shake, len(unassigned)
        )
        unassigned = unassigned[np.argsort(-jittered_sizes, kind="stable")]
        usable_bins = np.flatnonzero(
            free_space >= self.sizes[unassigned].min(initial=self.capacity)
        )
        space_index = _FreeSpaceIndex(self.capacity, len(free_space))
        for bin_id, remaining in zip(
            usable_bins.tolist(), free_space[usable_bins].tolist()
        ):
            space_index.add(bin_id, remaining)
        packing[unassigned] = [
            space_index.place(size) for size in self.sizes[unassigned].tolist()
        ]
        return packing

    def room(self, packing: np.ndarray) -> np.ndarray:
        """Return the free space in each bin."""
        return self.capacity - np.bincount(packing, self.sizes).astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Return a cost favoring fewer bins, then uneven loads, which are closer to freeing a bin."""
        loads = np.bincount(packing, self.sizes)
        return len(loads), -float(np.square(loads).sum())

    def is_optimal(self, packing: np.ndarray) -> bool:
        """Return whether the bin count equals the lower bound, which proves optimality."""
        return packing.max() + 1 == self.lower_bound()

    def lower_bound(self) -> int:
        """Return the Martello-Toth bound: an item leaving no space for size k counts as a full bin."""
        counts = np.bincount(self.sizes, minlength=self.capacity + 1)
        volume_below = np.cumulative_sum(
            counts * np.arange(len(counts)), include_initial=True
        )
        count_below = np.cumulative_sum(counts, include_initial=True)
        small_cutoffs = np.arange((self.capacity + 1) // 2 + 1)
        large_cutoffs = self.capacity - small_cutoffs + 1
        shared_bins = np.ceil(
            (volume_below[large_cutoffs] - volume_below[small_cutoffs]) / self.capacity
        )
        num_over_half = len(self.sizes) - count_below[self.capacity // 2 + 1]
        return int(
            max(
                (len(self.sizes) - count_below[large_cutoffs] + shared_bins).max(),
                num_over_half,
            )
        )

    def _draw(self, inverse_weights: np.ndarray, count: int) -> np.ndarray:
        """Return a mask of ``count`` randomly sampled bins, weighted by ``1 / inverse_weights``."""
        sample_keys = self.random.exponential(inverse_weights)
        count = min(count, len(sample_keys))
        return sample_keys <= np.partition(sample_keys, count - 1)[count - 1]


class _FreeSpaceIndex:
    """Open bins indexed by free space, with a bitset for constant-time best-fit lookup."""

    def __init__(self, capacity: int, num_bins: int) -> None:
        self._capacity, self._count = capacity, num_bins
        self._bins: dict[int, list[int]] = {}
        self._rooms = 0

    def add(self, bin_id: int, free_space: int) -> None:
        self._bins.setdefault(free_space, []).append(bin_id)
        self._rooms |= 1 << free_space

    def place(self, size: int) -> int:
        if fit_mask := self._rooms >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = self._bins[free_space].pop()
            if not self._bins[free_space]:
                self._rooms ^= 1 << free_space
        else:
            bin_id, free_space = self._count, self._capacity
            self._count += 1
        self.add(bin_id, free_space - size)
        return bin_id


def _cost_key(entry: tuple[tuple[int, float], np.ndarray]) -> tuple[int, float]:
    return entry[0]
