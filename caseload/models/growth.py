"""Exponential growth trends over birth years, with non-negative forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.ages import AS_OF_YEAR
from caseload.operators.forecast import plausible_year_counts

# Upper bound of the decay rate search, higher than any 64-bit count can require.
_MAX_DECAY = 50
_BISECTION_STEPS = 64


def fit_growth_trend_by_disease(
    patients: DataFrame, as_of_year: int = AS_OF_YEAR, years: int = 100
) -> DataFrame:
    """Fit a Poisson trend per disease over the last ``years`` birth years.

    Missing years count as 0. The expected count changes by ``yearly_factor`` per year and reaches
    ``expected_<year>`` in the year after ``as_of_year``. Diseases with patients in fewer than two
    distinct years are excluded.

    The likelihood depends on the data only through the patient count and the mean age, so all
    diseases are fitted from one aggregate, each by solving a single equation in one unknown.
    """
    max_age = years - 1
    summary = (
        plausible_year_counts(patients, as_of_year, max_age)
        .selectExpr("*", f"{as_of_year:d} - year AS age")
        .groupBy("disease")
        .agg(
            F.expr("count(*) AS year_count"),
            F.expr("sum(patient_count) AS patient_count"),
            F.expr("sum(age * patient_count) / sum(patient_count) AS from_newest"),
            F.expr(
                f"sum(({max_age} - age) * patient_count) / sum(patient_count) AS from_oldest"
            ),
        )
        .filter("year_count >= 2")
    )
    # Counts decay geometrically from whichever end of the series is closer to the mean year.
    peak_count_sql = f"patient_count * expm1(-decay) / expm1(-decay * {years})"
    return summary.selectExpr(
        "*",
        "from_newest < from_oldest AS rising",
        f"{_solve_decay_sql('least(from_newest, from_oldest)', years)} AS decay",
    ).selectExpr(
        "disease",
        "patient_count",
        "exp(if(rising, decay, -decay)) AS yearly_factor",
        f"{peak_count_sql} * exp(if(rising, decay, -decay * {years})) AS expected_{as_of_year + 1}",
    )


def _solve_decay_sql(target_mean: str, num_terms: int) -> str:
    """Build SQL that solves for the decay rate d >= 0 by bisection.

    At the solution, the mean of t = 0 .. num_terms - 1 weighted by exp(-d * t) is ``target_mean``.
    """
    midpoint = f"(low + {_MAX_DECAY} * pow(0.5D, step))"
    # Near 0 the closed form suffers catastrophic cancellation, so use its series expansion.
    mean_at_midpoint = f"""if({midpoint} * {num_terms} < 1e-3,
        ({num_terms} - 1) / 2 - {midpoint} * ({num_terms} * {num_terms} - 1) / 12,
        1 / expm1({midpoint}) - {num_terms} / expm1({midpoint} * {num_terms}))"""
    return f"""aggregate(sequence(1, {_BISECTION_STEPS}), 1e-300D,
        (low, step) -> if({mean_at_midpoint} > {target_mean}, {midpoint}, low))"""
