"""Disease ranking and cohort selection.

A *cohort* is the set of patients with one disease: the ``disease`` argument if given, otherwise the
most common. If the most common value is null, the cohort is empty, since null matches no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.functions.statistics import percentage
from caseload.plans.grouping import (
    count_by,
    null_safe_join,
    most_frequent_first,
    sum_by,
    top_per_group,
    with_total,
)

TOP_K = 10


def top_diseases(patients: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` diseases by descending patient count. Null is included in the ranking."""
    return top_k_by_count(count_by(patients, "disease"), k)


def top_k_by_count(disease_counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` rows by descending ``patient_count``, breaking ties by ``disease``."""
    return disease_counts.orderBy(*most_frequent_first("disease")).limit(k)


def top_disease(patients: DataFrame) -> DataFrame:
    """Return the most common ``disease`` and its cohort size, ``total_patients``.

    The result is empty if there are no patients.
    """
    return top_diseases(patients, 1).selectExpr(
        "disease", "if(disease IS NULL, 0, patient_count) AS total_patients"
    )


def cohort_disease(patients: DataFrame, disease: str | None = None) -> Column:
    """Return the cohort's disease as a lazy scalar that Spark pushes to scans like a literal."""
    if disease is not None:
        return F.lit(disease)
    return top_diseases(patients, 1).select("disease").scalar()


def resolve_disease(patients: DataFrame, disease: str | None = None) -> str | None:
    """Resolve the cohort's disease eagerly, so a job with several actions ranks only once."""
    if disease is not None:
        return disease
    top_row = top_diseases(patients, 1).first()
    return top_row["disease"] if top_row else None


def filter_cohort(
    table: DataFrame, disease: str | None = None, top: DataFrame | None = None
) -> DataFrame:
    """Filter ``table`` to the cohort's disease.

    To filter the cause list, pass ``top=top_disease(patients)``.
    """
    if disease is None and top is not None:
        return table.filter(F.col("disease") == top.select("disease").scalar())
    return table.filter(F.col("disease") == cohort_disease(table, disease))


def cohort_size(patients: DataFrame, disease: str | None = None) -> DataFrame:
    """Return one row with ``total_patients`` (0 if none), the denominator for cohort shares."""
    if disease is not None:
        return count_by(filter_cohort(patients, disease), name="total_patients")
    return top_disease(patients).selectExpr(
        "coalesce(max(total_patients), 0) AS total_patients"
    )


def with_cohort_flag(patients: DataFrame, disease: str | None = None) -> DataFrame:
    """Add a non-null ``in_cohort`` flag to every patient."""
    in_cohort = F.col("disease") == cohort_disease(patients, disease)
    return patients.withColumn("in_cohort", F.coalesce(in_cohort, F.lit(False)))


def label_with_cohort(
    report: DataFrame, patients: DataFrame, disease: str | None = None
) -> DataFrame:
    """Prepend the cohort's ``disease`` and ``total_patients`` columns to a report."""
    return report.select(
        cohort_disease(patients, disease).alias("disease"),
        cohort_size(patients, disease).scalar().alias("total_patients"),
        "*",
    )


def count_with_share(df: DataFrame, *keys: str) -> DataFrame:
    """Return ``patient_count`` grouped by ``keys``, with its ``percentage`` of the total."""
    counts = with_total(count_by(df, *keys))
    share = percentage("patient_count", "total_patients")
    return counts.withColumn("percentage", share).drop("total_patients")


def top_diseases_by_region(patients: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` diseases per country and region, with their share of its patients."""
    region_keys = ["country", "region"]
    counts = count_by(patients, *region_keys, "disease")
    top_ranked = top_per_group(
        counts, region_keys, most_frequent_first("disease"), k, "disease_rank"
    )
    totals = sum_by(counts, region_keys, total_patients="patient_count")
    share = percentage("patient_count", "total_patients").alias("percentage")
    return null_safe_join(top_ranked, totals, region_keys).select(
        *region_keys, "disease_rank", "disease", "patient_count", share
    )
