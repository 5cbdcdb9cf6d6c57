"""Raking (iterative proportional fitting) of the cohort to the full patient population."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.operators.rates import population_counts
from caseload.plans.concurrency import run_concurrently
from caseload.plans.grouping import null_safe_join, sum_by, with_total
from caseload.plans.scratch import materialize

DIMENSIONS = ("age_group", "gender", "income_level", "country")
NUM_ITERATIONS = 20

# Stop once no factor's relative change exceeds this; later sweeps would only add rounding noise.
_ROUNDING_TOLERANCE = 1e-13


def rake_cohort_weights(
    patients: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    sweeps: int = NUM_ITERATIONS,
    disease: str | None = None,
) -> DataFrame:
    """Return ``patient_count`` and ``weight`` for each combination of ``dimensions`` in the cohort.

    Weights start at 1. Each sweep rescales them one dimension at a time, so that the cohort's
    marginal distribution matches that of all patients. After ``sweeps`` sweeps, converged or not,
    the weighted counts sum to the cohort size.

    A weight is the product of one factor per dimension, so the patients are scanned once into a
    contingency table that is never rewritten, and each step replaces only one dimension's factors.
    """
    dimensions = list(dimensions)
    counts = materialize(population_counts(patients, dimensions, disease))
    cells = counts.filter("cohort_count > 0").selectExpr(
        *dimensions, "cohort_count AS patient_count"
    )
    init_tasks = (partial(_init_factors, counts, dimension) for dimension in dimensions)
    factors = dict(
        zip(dimensions, run_concurrently(patients.sparkSession, *init_tasks))
    )
    for _ in range(sweeps):
        for dimension in dimensions:
            factors[dimension] = materialize(_refit_factors(cells, factors, dimension))
        changes = reduce(
            DataFrame.union,
            (factor_df.select("change") for factor_df in factors.values()),
        )
        if changes.filter(F.col("change") > _ROUNDING_TOLERANCE).isEmpty():
            break
    return _apply_factors(cells, factors)


def _init_factors(table: DataFrame, dimension: str) -> DataFrame:
    """Initialise each cohort category with a ``factor`` of 1 and its ``target`` weighted count."""
    categories = sum_by(table, [dimension], "patient_count", "cohort_count").filter(
        "cohort_count > 0"
    )
    with_totals = with_total(
        with_total(categories), value="cohort_count", name="cohort_size"
    )
    target_sql = "patient_count / total_patients * cohort_size AS target"
    return materialize(with_totals.selectExpr(dimension, target_sql, "1D AS factor"))


def _refit_factors(
    cells: DataFrame, factors: dict[str, DataFrame], dimension: str
) -> DataFrame:
    """Refit one dimension's factors to match its targets, holding the other factors fixed."""
    other_factors = {
        name: factor_df for name, factor_df in factors.items() if name != dimension
    }
    margin = _apply_factors(cells, other_factors).groupBy(dimension)
    margin = margin.agg(F.expr("sum(weight * patient_count) AS reached"))
    return null_safe_join(margin, factors[dimension], [dimension]).selectExpr(
        dimension,
        "target",
        "abs(target / reached / factor - 1) AS change",
        "target / reached AS factor",
    )


def _apply_factors(cells: DataFrame, factors: dict[str, DataFrame]) -> DataFrame:
    weighted = cells.withColumn("weight", F.lit(1.0))
    for dimension, factor_df in factors.items():
        joined = null_safe_join(
            weighted, factor_df.select(dimension, "factor"), [dimension]
        )
        weighted = joined.selectExpr(*cells.columns, "weight * factor AS weight")
    return weighted
