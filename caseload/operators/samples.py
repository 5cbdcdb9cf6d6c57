"""Reproducible patient sampling: matched controls and fixed-size samples per disease."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.ages import age_group_labels
from caseload.operators.cohorts import resolve_disease, with_cohort_flag
from caseload.operators.demographics import with_age_group
from caseload.plans.grouping import count_by
from caseload.plans.sampling import stratified_sample, row_position

SEED = 42
SAMPLE_SIZE = 1_000
MATCH_KEYS = ["country", "gender", "age_group"]


def matched_controls(
    patients: DataFrame,
    controls_per_case: int = 1,
    seed: int = SEED,
    unique: bool = False,
    disease: str | None = None,
) -> DataFrame:
    """Sample controls with other diseases, matched to the cohort on country, gender and age group.

    Each stratum yields ``controls_per_case`` controls per cohort patient, capped at the number
    available. The sample is deterministic for a given seed, regardless of input order. Set
    ``unique`` only if the input has no duplicate rows; it skips counting duplicates.
    """
    flagged = with_cohort_flag(patients, resolve_disease(patients, disease))
    diagnosed = with_age_group(flagged.filter("disease IS NOT NULL"))
    quotas = diagnosed.groupBy(*MATCH_KEYS).agg(
        F.expr("count_if(NOT in_cohort) AS available"),
        F.expr(
            f"least(count_if(in_cohort) * {controls_per_case:d}, count_if(NOT in_cohort)) AS quota"
        ),
    )
    columns = list(dict.fromkeys([*patients.columns, "age_group"]))
    candidates = diagnosed.filter("NOT in_cohort").select(*columns)
    return stratified_sample(candidates, MATCH_KEYS, quotas, seed, unique).select(
        *columns
    )


def sample_each_disease(
    patients: DataFrame, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Sample up to ``size`` patients per non-null disease and add sampling weights.

    Each row includes its disease's ``patient_count``, the ``sample_size`` and their ratio,
    ``weight``. Sampling is based on row position, so it is reproducible for the same seed and
    input files, and shuffles little more than the sample itself.
    """
    diagnosed = patients.filter("disease IS NOT NULL")
    quotas = count_by(diagnosed, "disease", name="available").selectExpr(
        "*", f"least(available, {size:d}) AS quota"
    )
    indexed = diagnosed.withColumn("_position", row_position(diagnosed))
    return (
        stratified_sample(indexed, ["disease"], quotas, seed, unique=True)
        .drop("_position")
        .withColumnsRenamed({"available": "patient_count", "quota": "sample_size"})
        .selectExpr("*", "patient_count / sample_size AS weight")
    )


def estimate_age_group_prevalence(sample: DataFrame) -> DataFrame:
    """Estimate the percentage of each disease's patients per age group, including empty groups.

    ``sample`` is the output of :func:`sample_each_disease`.
    """
    age_labels = [*map(repr, age_group_labels()), "string(NULL)"]
    counts_sql = ", ".join(
        f"struct({label} AS age_group, count_if(age_group <=> {label}) AS drawn)"
        for label in age_labels
    )
    return (
        with_age_group(sample)
        .groupBy("disease", "patient_count", "sample_size")
        .agg(F.expr(f"array({counts_sql}) AS bands"))
        .selectExpr("*", "inline(bands)")
        .selectExpr(
            "disease",
            "age_group",
            "patient_count",
            "sample_size",
            "drawn * 100D / sample_size AS estimated_pct",
        )
    )
