"""Multi-probe locality-sensitive hashing (LSH) with 2-stable (Gaussian) projections.

Datar et al. (2004) hash a vector to the slots ``floor((a . x + b) / w)`` of several projections. Lv
et al., "Multi-Probe LSH" (2007), also probe the buckets that differ by one in some slots. A
neighbour most likely lies just across the slot boundaries nearest to the query, so buckets are
probed in order of the sum of squared distances to the boundaries crossed.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, replace

import numpy as np

# Number of perturbations ranked for each query and table.
_NUM_RANKED_PERTURBATIONS = 512
# Tuning grid: projections per table, and slot widths as multiples of typical neighbour distance.
_PROJECTION_COUNTS = (1, 2, 4, 6, 8, 10, 12, 16, 20)
_BUCKET_WIDTHS = (2.0, 3.0)
# Ranking and looking up a bucket costs about as much as scoring this many candidates.
_PROBE_COST = 8


@dataclass(frozen=True)
class HashFamily:
    """The hash functions of all LSH tables and the number of probes per table."""

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    perturbations: np.ndarray
    probes: int

    @classmethod
    def draw(
        cls,
        dimensions: int,
        num_tables: int,
        num_projections: int,
        width: float,
        seed: int = 0,
    ) -> HashFamily:
        """Sample a random hash family that probes every ranked bucket."""
        rng = np.random.default_rng(seed)
        shape = (num_tables, num_projections)
        directions = rng.standard_normal((*shape, dimensions)) / width
        perturbations = generate_perturbation_sets(
            num_projections, _NUM_RANKED_PERTURBATIONS
        )
        multipliers = rng.integers(1, 1 << 44, shape)
        return cls(
            directions,
            rng.random(shape),
            multipliers,
            perturbations,
            len(perturbations),
        )

    @property
    def tables(self) -> int:
        """The number of hash tables."""
        return len(self.shifts)

    def part(self, table_slice: slice) -> HashFamily:
        """Return a hash family restricted to the given tables."""
        params = (
            self.directions[table_slice],
            self.shifts[table_slice],
            self.multipliers[table_slice],
        )
        return HashFamily(*params, self.perturbations, self.probes)

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return each point's bucket key in each table, a linear combination of its slots."""
        return (
            np.floor(self._project(points)).astype(np.int64) * self.multipliers
        ).sum(axis=2)

    def probe_sequences(self, points: np.ndarray) -> np.ndarray:
        """Return the buckets to probe for each point and table, lowest cost first."""
        slot_offsets = self._project(points) % 1
        distances = np.concatenate([slot_offsets, 1 - slot_offsets], axis=2)
        boundary_order = np.argsort(distances, axis=2)
        boundary_deltas = np.concatenate([-self.multipliers, self.multipliers], axis=1)[
            None
        ].astype(float)
        costs = (
            np.take_along_axis(distances, boundary_order, 2) ** 2 @ self.perturbations.T
        )
        key_deltas = (
            np.take_along_axis(boundary_deltas, boundary_order, 2)
            @ self.perturbations.T
        )
        probe_order = np.argsort(costs, axis=2)[:, :, : self.probes]
        return self.buckets(points)[:, :, None] + np.take_along_axis(
            key_deltas, probe_order, 2
        ).astype(np.int64)

    def _project(self, points: np.ndarray) -> np.ndarray:
        return np.tensordot(points, self.directions, (1, 2)) + self.shifts


def generate_perturbation_sets(num_projections: int, max_sets: int) -> np.ndarray:
    """Return up to ``max_sets`` perturbation sets with the lowest expected cost, as 0/1 rows.

    Column j represents a query's j-th nearest boundary. The two boundaries of a slot have mirrored
    ranks and are never crossed together. The first set is empty and probes the query's own bucket.
    """
    rank = np.arange(1, num_projections + 1)
    near_costs = rank * (rank + 1) / (4 * (num_projections + 1) * (num_projections + 2))
    expected_costs = [
        *near_costs,
        *(1 - rank / (num_projections + 1) + near_costs)[::-1],
    ]
    selected, heap = [()], [(expected_costs[0], (0,))]
    while heap and len(selected) < max_sets:
        cost, boundaries = heapq.heappop(heap)
        last = boundaries[-1]
        is_valid = len(expected_costs) - 1 - last not in boundaries
        if is_valid:
            selected.append(boundaries)
        if last + 1 < len(expected_costs):
            expanded_cost = cost + expected_costs[last + 1]
            heapq.heappush(
                heap,
                (expanded_cost - expected_costs[last], (*boundaries[:-1], last + 1)),
            )
            if is_valid:
                heapq.heappush(heap, (expanded_cost, (*boundaries, last + 1)))
    return np.array(
        [
            [idx in boundaries for idx in range(len(expected_costs))]
            for boundaries in selected
        ],
        float,
    )


def tune_hash_family(
    queries: np.ndarray,
    neighbours: np.ndarray,
    query_indices: np.ndarray,
    sample: np.ndarray,
    num_rows: int,
    num_tables: int,
    target_recall: float,
) -> HashFamily:
    """Return the cheapest hash family that reaches ``target_recall`` on the true ``neighbours``.

    ``query_indices`` maps each neighbour to its query. ``sample`` is a uniform sample of the
    ``num_rows`` indexed points, used to estimate the number of candidates.
    """
    distances = np.linalg.norm(queries[query_indices] - neighbours, axis=1)
    typical_distance = max(np.quantile(distances, 0.75), 1e-3)
    # Exhaustive fallback: slots wider than the unit sphere put all points within one slot of a query.
    exhaustive = HashFamily.draw(queries.shape[1], 1, 1, 1e3)
    options = [(np.inf, exhaustive)]
    for num_projections in _PROJECTION_COUNTS:
        for width in _BUCKET_WIDTHS:
            family = HashFamily.draw(
                queries.shape[1], num_tables, num_projections, width * typical_distance
            )
            probe_keys = family.probe_sequences(queries)
            hits = _hits(probe_keys, query_indices, family.buckets(neighbours))
            required_probes = np.where(
                hits.any(axis=1), hits.argmax(axis=1) + 1, hits.shape[1] + 1
            )
            num_probes = int(
                np.quantile(required_probes, target_recall, method="higher")
            )
            if num_probes <= family.probes:
                collisions = _count_collisions(
                    probe_keys[:, :, :num_probes], family.buckets(sample)
                )
                cost = (
                    _PROBE_COST * num_tables * num_probes
                    + num_rows * collisions / len(queries) / len(sample)
                )
                options.append((cost, replace(family, probes=num_probes)))
    return min(options, key=lambda option: option[0])[1]


def _hits(
    probe_keys: np.ndarray, query_indices: np.ndarray, buckets: np.ndarray
) -> np.ndarray:
    """Return a mask of the probes at which each neighbour is found by its query in any table."""
    hits = np.zeros((len(query_indices), probe_keys.shape[2]), bool)
    for query_idx, sequences in enumerate(probe_keys):
        mask = query_indices == query_idx
        hits[mask] = (sequences == buckets[mask, :, None]).any(axis=1)
    return hits


def _count_collisions(probe_keys: np.ndarray, buckets: np.ndarray) -> int:
    """Count the matches between probed bucket keys and the points' keys in ``buckets``."""
    sorted_probes = np.sort(probe_keys, axis=None)
    point_keys = buckets.ravel()
    return int(
        (
            sorted_probes.searchsorted(point_keys, "right")
            - sorted_probes.searchsorted(point_keys, "left")
        ).sum()
    )
