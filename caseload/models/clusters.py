"""K-means clustering of the cohort on age, BMI and comorbidity.

A single k-means run can converge to a poor local optimum, and random initialisation depends on how
the rows are partitioned. So Spark first aggregates patients into a coarse grid of bounded size,
k-means is restarted many times on that grid, and only the best run is refined on the patient rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from caseload.functions.criteria import is_plausible
from caseload.operators.cohorts import filter_cohort
from caseload.operators.demographics import with_age
from caseload.plans.local import local_table
from caseload.plans.scratch import materialize

MEASURES = ("age", "bmi", "comorbidity")

# Maps a z-score to a grid bin. Bins are a quarter of a standard deviation wide near the mean and
# widen with distance, so extreme outliers stay separate while a measure occupies at most 360 bins
# for any 64-bit patient count.
_GRID_BIN_SQL = "floor(8 * asinh({z} / 2))"
_NUM_RESTARTS = 20
_GRID_ITERATIONS = 100

_SCHEMA = """cluster_no INT, patient_count BIGINT,
    avg_age DOUBLE, avg_bmi DOUBLE, avg_comorbidity DOUBLE, within_ss DOUBLE"""


def cluster_cohort(
    patients: DataFrame,
    k: int = 5,
    seed: int = 42,
    tolerance: float = 0.02,
    disease: str | None = None,
) -> DataFrame:
    """Group cohort patients with plausible measures into ``k`` clusters, by ascending mean age.

    Each measure is scaled by its standard deviation; ``within_ss`` is in scaled units and the means
    are in the original units. At most a ``tolerance`` fraction of patients is closer to another
    cluster's mean than to their own. Fewer than ``k`` clusters are returned only if there are fewer
    than ``k`` distinct points.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    features = materialize(with_age(filter_cohort(patients, disease)).select(*MEASURES))
    points = features.filter(is_plausible(*MEASURES))
    num_points, means, stddevs = points.selectExpr(
        "count(*)",
        _measure_array_sql("avg({})"),
        _measure_array_sql("if(min({0}) = max({0}), 1, stddev_pop({0}))"),
    ).first()
    if not num_points:
        return local_table(patients.sparkSession, [], _SCHEMA)

    scale = 1 / _round_for_determinism(stddevs)
    cells, weights = _aggregate_grid(points, _round_for_determinism(means), scale)
    rng = np.random.default_rng(seed)
    runs = (_cluster_grid(cells * scale, weights, k, rng) for _ in range(_NUM_RESTARTS))
    _, centres = min(runs, key=lambda run: run[0])
    clusters = _refine_centres(
        points, centres / scale, scale, k, tolerance * num_points
    )
    rows = [
        (
            cluster_no,
            cluster.n,
            *cluster.means,
            cluster.n * float(scale**2 @ cluster.variances),
        )
        for cluster_no, cluster in enumerate(
            sorted(clusters, key=lambda cluster: cluster.means), 1
        )
    ]
    return local_table(patients.sparkSession, rows, _SCHEMA)


def _measure_array_sql(template: str) -> str:
    return f"array({', '.join(map(template.format, MEASURES))})"


def _round_for_determinism(values) -> np.ndarray:
    """Round off the low-order bits of aggregated values, which vary with summation order."""
    mantissa, exponent = np.frexp(np.asarray(values, dtype=float))
    return np.ldexp(np.rint(mantissa * 2.0**36), exponent - 36)


def _aggregate_grid(
    points: DataFrame, means: np.ndarray, scale: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and patient count of each non-empty grid cell, in deterministic order."""
    bin_exprs = [
        _GRID_BIN_SQL.format(z=f"({measure} - {mean}D) * {factor}D")
        for measure, mean, factor in zip(MEASURES, means, scale)
    ]
    cells = (
        points.groupBy(F.expr(f"concat_ws(',', {', '.join(bin_exprs)}) AS cell"))
        .agg(
            F.expr(f"{_measure_array_sql('avg({})')} AS means"), F.expr("count(*) AS n")
        )
        .toArrow()
        .sort_by("cell")
    )
    return _round_for_determinism(cells["means"].to_pylist()), cells[
        "n"
    ].to_numpy().astype(float)


def _cluster_grid(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ once on the grid and return the cost and centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return sum(
            (centres[:, [axis]] - cells[:, axis]) ** 2 for axis in range(len(MEASURES))
        )

    seed_indices, sampling_weights = [], weights
    while len(seed_indices) < k and sampling_weights.any():
        seed_indices.append(
            rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * squared_distances(cells[seed_indices]).min(axis=0)
    centres = cells[seed_indices]
    for _ in range(_GRID_ITERATIONS):
        nearest = squared_distances(centres).argmin(axis=0)
        membership = (np.unique(nearest)[:, None] == nearest) * weights
        centres, prev_centres = (
            membership @ cells / membership.sum(axis=1, keepdims=True),
            centres,
        )
        if np.array_equal(centres, prev_centres):
            break
    return weights @ squared_distances(centres).min(axis=0), centres


def _squared_distances_sql(centres: np.ndarray, scale: np.ndarray) -> str:
    """Build SQL for the array of squared distances from a patient to each centre."""

    def squared_distance_sql(centre: np.ndarray) -> str:
        diffs = (
            f"(({m} - {coord}D) * {factor}D)"
            for m, coord, factor in zip(MEASURES, centre, scale)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return f"array({', '.join(map(squared_distance_sql, centres))})"


def _refine_centres(
    points: DataFrame,
    centres: np.ndarray,
    scale: np.ndarray,
    k: int,
    max_reassigned: float,
) -> list[Row]:
    """Run Lloyd iterations on all patients until at most ``max_reassigned`` would switch cluster."""
    clusters, prev_centres = None, centres
    while True:
        distances = points.selectExpr(
            "*",
            f"{_squared_distances_sql(centres, scale)} AS now",
            f"{_squared_distances_sql(prev_centres, scale)} AS before",
        )
        next_clusters = sorted(
            distances.groupBy(F.expr("array_position(now, array_min(now)) AS centre"))
            .agg(
                F.expr("count(*) AS n"),
                F.expr(
                    f"{_measure_array_sql('if(min({0}) = max({0}), min({0}), avg({0}))')} AS means"
                ),
                F.expr(f"{_measure_array_sql('var_pop({})')} AS variances"),
                F.expr(
                    "count_if(try_element_at(now, int(array_position(before, array_min(before))))"
                    " > array_min(now)) AS moved"
                ),
            )
            .collect()
        )
        if (
            clusters
            and sum(cluster.moved for cluster in next_clusters) <= max_reassigned
        ):
            return clusters
        clusters, prev_centres = (
            next_clusters,
            centres[[cluster.centre - 1 for cluster in next_clusters]],
        )
        centres = np.array([cluster.means for cluster in clusters])
        if len(clusters) < k and any(any(cluster.variances) for cluster in clusters):
            farthest_first = F.expr(
                f"array_min({_squared_distances_sql(centres, scale)})"
            ).desc()
            centres = np.vstack(
                [centres, points.orderBy(farthest_first, *MEASURES).first()]
            )
            clusters = None
