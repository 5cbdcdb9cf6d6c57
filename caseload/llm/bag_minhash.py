"""Bags of word shingles and their BagMinHash signatures.

See Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets" (2018). Weights are discretised
into levels; here a level is one occurrence of a shingle, so there is no rounding. Each level of
each shingle has a rate-1 Poisson process whose points are assigned to random signature slots, and
each slot keeps its earliest point. The probability that two bags collide in a slot is then exactly
their weighted Jaccard similarity.

Levels are not simulated individually. A range of levels is treated as one process, which is split
in half only if its first point is early enough to affect the signature. A process stops once its
time reaches the maximum time in the signature. Each step is vectorized over all texts in a batch.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from caseload.llm.arrays import GOLDEN_RATIO_64, RaggedArray, mix64, concat_ranges
from caseload.llm.words import hash_ngrams, hash_whitespace_tokens


class ShingleBags(NamedTuple):
    """The sorted, distinct shingle hashes of each text, with their occurrence counts."""

    shingles: RaggedArray
    weights: np.ndarray

    def occurrences(self) -> RaggedArray:
        """Expand each bag into a set with one member per occurrence, preserving overlap sizes."""
        ordinals = concat_ranges(np.zeros_like(self.weights), self.weights).astype(
            np.uint64
        )
        members = mix64(
            np.repeat(self.shingles.values, self.weights) + ordinals * GOLDEN_RATIO_64
        )
        return RaggedArray(
            members, np.append(0, np.cumsum(self.weights))[self.shingles.bounds]
        )

    def digests(self) -> np.ndarray:
        """Return a digest of two 64-bit hashes per bag. Equal bags have equal digests."""
        entry_hashes = mix64(
            self.shingles.values + self.weights.astype(np.uint64) * GOLDEN_RATIO_64
        )
        halves = (
            self.shingles._replace(values=half).sums()
            for half in (entry_hashes, mix64(entry_hashes))
        )
        return np.stack(list(halves), axis=1)


def build_shingle_bags(texts: pa.Array, width: int) -> ShingleBags:
    """Build each text's bag of ``width``-word shingles. A shorter or empty text is one shingle."""
    words = hash_whitespace_tokens(texts)
    starts = words.bounds + np.arange(len(words.bounds)) * width
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.lengths)] = words.values
    counts = np.maximum(words.lengths - width + 1, 1)
    ngrams = RaggedArray.of_lengths(
        mix64(hash_ngrams(padded, width)[concat_ranges(starts[:-1], counts)]), counts
    )
    for i in range(len(texts)):
        ngrams.row(i).sort()
    is_first = np.ones(len(ngrams.values), bool)
    is_first[1:] = ngrams.values[1:] != ngrams.values[:-1]
    is_first[ngrams.bounds[:-1]] = True
    first_indices = np.flatnonzero(is_first)
    distinct = RaggedArray(
        ngrams.values[first_indices], np.searchsorted(first_indices, ngrams.bounds)
    )
    return ShingleBags(distinct, np.diff(first_indices, append=len(is_first)))


def compute_signatures(bags: ShingleBags, num_slots: int) -> np.ndarray:
    """Compute each bag's signature: the ID of the earliest point in each of ``num_slots`` slots."""
    num_bags = len(bags.shingles.bounds) - 1
    min_times = np.full(num_bags * num_slots, np.inf)
    signatures = np.zeros(num_bags * num_slots, np.uint64)
    stop_times = np.full(num_bags, np.inf)
    bag_ids = bags.shingles.owners()
    shingles = bags.shingles.values
    points = _PoissonPoints(bag_ids, shingles, np.zeros(len(bag_ids))).advanced(1)
    processes = _PoissonProcesses.above_first_level(bag_ids, shingles, bags.weights)
    while len(points.bag) or len(processes.bag):
        slots = points.bag * num_slots + (
            mix64(~points.state) % np.uint64(num_slots)
        ).astype(np.int64)
        np.minimum.at(min_times, slots, points.time)
        min_indices = np.flatnonzero(min_times[slots] == points.time)
        signatures[slots[min_indices]] = points.state[min_indices]
        updated_bags = np.flatnonzero(np.bincount(points.bag[min_indices]))
        stop_times[updated_bags] = min_times.reshape(num_bags, num_slots)[
            updated_bags
        ].max(axis=1)

        points = points.advanced(1)
        if len(processes.bag):
            leaf_points, processes = _select_processes(
                processes, processes.time < stop_times[processes.bag]
            ).halved()
            points = _PoissonPoints(*map(np.concatenate, zip(points, leaf_points)))
        points = _select_processes(points, points.time < stop_times[points.bag])
    return signatures.reshape(num_bags, num_slots)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and hash each band."""
    bands = mix64(signatures).reshape(len(signatures), num_bands, -1)
    return bands.sum(axis=2, dtype=np.uint64).view(np.int64)


class _PoissonPoints(NamedTuple):
    """The next point of each Poisson process. ``state`` is the process's RNG counter."""

    bag: np.ndarray
    state: np.ndarray
    time: np.ndarray

    def advanced(self, rate: np.ndarray | int) -> _PoissonPoints:
        state = self.state + GOLDEN_RATIO_64
        uniform = ((mix64(state) >> np.uint64(11)).view(np.int64) + 1) * 2.0**-53
        return _PoissonPoints(self.bag, state, self.time - np.log(uniform) / rate)


class _PoissonProcesses(NamedTuple):
    """Poisson processes covering the levels in ``(low, high]``, each with its next point."""

    bag: np.ndarray
    state: np.ndarray
    time: np.ndarray
    weight: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def above_first_level(
        cls, bag: np.ndarray, shingle: np.ndarray, weight: np.ndarray
    ) -> _PoissonProcesses:
        """Create a root process for each level range ``(2**k, 2**(k + 1)]`` with ``2**k < weight``."""
        repeated = np.flatnonzero(weight > 1)
        num_ranges = np.frexp(weight[repeated] - 1)[1].astype(np.int64)
        indices = np.repeat(repeated, num_ranges)
        low = 1 << concat_ranges(np.zeros_like(num_ranges), num_ranges)
        initial = _PoissonPoints(
            bag[indices],
            mix64(shingle[indices] ^ low.view(np.uint64)),
            np.zeros(len(indices)),
        )
        return cls(*initial.advanced(low), weight[indices], low, 2 * low)

    def halved(self) -> tuple[_PoissonPoints, _PoissonProcesses]:
        """Return the points of single-level (leaf) processes, and the rest split in half.

        A random bit selects the half that inherits the current point; its sibling draws a later
        one. Halves whose levels all exceed the weight are dropped.
        """
        is_leaf = self.high - self.low == 1
        leaves = _select_processes(self, is_leaf)
        parents = _select_processes(self, ~is_leaf)
        half = (parents.high - parents.low) // 2
        state = mix64(parents.state ^ half.view(np.uint64))
        in_upper_half = (state >> np.uint64(63)).view(np.int64)
        inherited = _PoissonPoints(parents.bag, state, parents.time)
        sibling = _PoissonPoints(parents.bag, mix64(state), parents.time).advanced(half)
        halves = (
            _PoissonProcesses(
                *points,
                parents.weight,
                parents.low + side * half,
                parents.low + (side + 1) * half,
            )
            for points, side in (
                (inherited, in_upper_half),
                (sibling, 1 - in_upper_half),
            )
        )
        children = _PoissonProcesses(*map(np.concatenate, zip(*halves)))
        return _PoissonPoints(*leaves[:3]), _select_processes(
            children, children.low < children.weight
        )


def _select_processes(processes: tuple, mask: np.ndarray) -> tuple:
    indices = np.flatnonzero(mask)
    return type(processes)(*(column[indices] for column in processes))
