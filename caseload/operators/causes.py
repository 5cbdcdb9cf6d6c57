"""Compare literature estimates for causes and risk factors with observed patient data.

A cause is a ``subgroup_id`` within a disease; the codes are not unique across diseases. Patients
are always aggregated before joining to the cause list, so no join processes patient-level rows.
Totals are also computed before the join, so the denominator includes patients with unlisted causes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.criteria import is_smoker
from caseload.functions.parsing import split_distinct_items
from caseload.functions.statistics import percentage
from caseload.operators.cohorts import (
    filter_cohort,
    label_with_cohort,
    top_k_by_count,
    top_diseases,
)
from caseload.plans.components import connected_groups
from caseload.plans.grouping import (
    count_by,
    null_safe_join,
    most_frequent_first,
    sum_by,
    top_per_group,
    with_total,
)
from caseload.plans.scratch import materialize

CAUSE_KEYS = ["disease", "subgroup_id"]
SHARE_COLUMNS = ["estimated_contribution_pct", "actual_contribution_pct"]


def cause_contributions(
    patients: DataFrame,
    disease_groups: DataFrame,
    disease: str | None = None,
    labelled: bool = False,
) -> DataFrame:
    """Return each listed cause's estimated and actual cohort share, by descending actual share.

    Weights are not normalised. A cause without patients has a null actual share, and unlisted
    causes are omitted, so the actual shares may sum to less than 100. ``labelled`` adds the
    cohort's disease and size as columns.
    """
    report = (
        _cohort_shares(patients, disease_groups, disease)
        .select("subgroup_id", "cause_description", *SHARE_COLUMNS)
        .orderBy(*most_frequent_first("subgroup_id", "actual_contribution_pct"))
    )
    return label_with_cohort(report, patients, disease) if labelled else report


def risk_factor_contributions(
    patients: DataFrame,
    disease_groups: DataFrame,
    disease: str | None = None,
    labelled: bool = False,
) -> DataFrame:
    """Like :func:`cause_contributions`, with each cause's patients split by smoking status.

    The estimate is repeated on each row of a cause and must not be summed. ``labelled`` puts the
    cohort's disease and size beside the rows.
    """
    report = (
        _cohort_shares(patients, disease_groups, disease, "smoking_status")
        .select("subgroup_id", "risk_factor", "smoking_status", *SHARE_COLUMNS)
        .orderBy(
            *most_frequent_first("subgroup_id", "actual_contribution_pct"),
            F.asc_nulls_last("smoking_status"),
        )
    )
    return label_with_cohort(report, patients, disease) if labelled else report


def leading_causes(cause_counts: DataFrame, disease_groups: DataFrame) -> DataFrame:
    """Compute the top disease's cause shares from ``patient_count`` per disease and subgroup."""
    top_disease = top_k_by_count(sum_by(cause_counts, ["disease"], "patient_count"), 1)
    listed_causes = disease_groups.join(
        top_disease.toDF("disease", "total_patients"), "disease"
    )
    shares = _with_shares(_with_counts(listed_causes, cause_counts, CAUSE_KEYS))
    return shares.select("disease", "total_patients", "subgroup_id", *SHARE_COLUMNS)


def leading_causes_by_country(
    patients: DataFrame, disease_groups: DataFrame
) -> DataFrame:
    """Return the cause shares for the most common disease in each country."""
    counts = count_by(patients, "country", *CAUSE_KEYS)
    disease_totals = sum_by(
        counts, ["country", "disease"], total_patients="patient_count"
    )
    sort_order = most_frequent_first("disease", "total_patients")
    listed_causes = top_per_group(
        disease_totals, ["country"], sort_order, 1, "rank"
    ).join(disease_groups, "disease")
    shares = _with_shares(_with_counts(listed_causes, counts, ["country", *CAUSE_KEYS]))
    return shares.select(
        "country", "disease", "total_patients", "subgroup_id", *SHARE_COLUMNS
    )


def cause_contributions_by_disease(
    patients: DataFrame, disease_groups: DataFrame
) -> DataFrame:
    """Return cause shares and smoker contributions for every listed disease that has patients."""
    counts = materialize(_cause_counts(patients))
    totals = sum_by(counts, ["disease"], total_patients="patient_count")
    shares = _with_shares(
        disease_groups.join(totals, "disease").join(counts, CAUSE_KEYS, "left")
    )
    smoker_pct = percentage("smoker_count", "total_patients").alias(
        "smoker_contribution_pct"
    )
    return shares.select(
        *CAUSE_KEYS, "cause_description", "risk_factor", *SHARE_COLUMNS, smoker_pct
    )


def cause_weight_fit(patients: DataFrame, disease_groups: DataFrame) -> DataFrame:
    """Compute Pearson's ``chi_square`` per disease for observed cause counts vs. listed weights.

    Only weights in (0, 1] are used, and duplicate causes keep their largest weight. A disease needs
    at least two such causes and a patient with one of them. The test is unreliable where
    ``min_expected``, the smallest expected count, is below about 5.
    """
    weights = (
        disease_groups.dropna(subset=CAUSE_KEYS)
        .filter("weight > 0 AND weight <= 1")
        .groupBy(*CAUSE_KEYS)
        .agg(F.max("weight").alias("weight"))
    )
    causes = weights.join(
        count_by(patients, *CAUSE_KEYS, name="observed"), CAUSE_KEYS, "left"
    )
    causes = causes.fillna(0, ["observed"])
    totals = sum_by(
        causes, ["disease"], matched_patients="observed", weight_total="weight"
    )
    return (
        causes.join(totals.filter("matched_patients > 0"), "disease")
        .selectExpr("*", "matched_patients * weight / weight_total AS expected")
        .groupBy("disease")
        .agg(
            F.expr("count(*) AS cause_count"),
            F.expr("sum(observed) AS matched_patients"),
            F.expr(
                "sum(try_divide(pow(observed - expected, 2), expected)) AS chi_square"
            ),
            F.expr("min(expected) AS min_expected"),
        )
        .filter("cause_count >= 2")
    )


def explode_risk_factors(disease_groups: DataFrame) -> DataFrame:
    """Explode each cause row into one row per distinct ``factor``, lower-cased and trimmed."""
    factor = F.explode(split_distinct_items(F.lower("risk_factor")))
    return disease_groups.filter("disease IS NOT NULL").select(
        *CAUSE_KEYS, factor.alias("factor")
    )


def risk_factor_burden(patients: DataFrame, disease_groups: DataFrame) -> DataFrame:
    """Count the causes, diseases, patients and smokers associated with each risk factor."""
    factors = (
        explode_risk_factors(disease_groups)
        .filter("subgroup_id IS NOT NULL")
        .distinct()
    )
    return (
        factors.join(_cause_counts(patients), CAUSE_KEYS, "left")
        .groupBy("factor")
        .agg(
            F.expr("count(*) AS cause_count"),
            F.expr("count(DISTINCT disease) AS disease_count"),
            F.expr("coalesce(sum(patient_count), 0) AS patient_count"),
            F.expr("coalesce(sum(smoker_count), 0) AS smoker_count"),
        )
    )


def disease_families(patients: DataFrame, disease_groups: DataFrame) -> DataFrame:
    """Group listed diseases into connected components by shared risk factor and count patients.

    Each component is a ``family``, labelled with its lexicographically smallest disease name. A
    disease with no shared risk factors forms its own family.
    """
    components = connected_groups(
        explode_risk_factors(disease_groups), "disease", "factor", "family"
    )
    members = (
        disease_groups.select("disease")
        .dropna()
        .distinct()
        .join(components, "disease", "left")
        .join(count_by(patients, "disease"), "disease", "left")
        .selectExpr(
            "disease",
            "coalesce(family, disease) AS family",
            "coalesce(patient_count, 0) AS patient_count",
        )
    )
    family_totals = members.groupBy("family").agg(
        F.expr("count(*) AS family_size"),
        F.expr("sum(patient_count) AS family_patients"),
    )
    return members.join(family_totals, "family").select(
        "disease", "family", "family_size", "patient_count", "family_patients"
    )


def _cause_counts(patients: DataFrame) -> DataFrame:
    return patients.groupBy(*CAUSE_KEYS).agg(
        F.expr("count(*) AS patient_count"),
        F.count_if(is_smoker()).alias("smoker_count"),
    )


def _cohort_shares(
    patients: DataFrame,
    disease_groups: DataFrame,
    disease: str | None,
    *extra_keys: str,
) -> DataFrame:
    top_disease = top_diseases(patients, 1)
    counts = with_total(
        count_by(
            filter_cohort(patients, disease, top_disease), "subgroup_id", *extra_keys
        )
    )
    listed_causes = filter_cohort(disease_groups, disease, top_disease)
    return _with_shares(_with_counts(listed_causes, counts, ["subgroup_id"]))


def _with_counts(
    listed_causes: DataFrame, counts: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Left-join counts onto the listed causes; a null ``subgroup_id`` never matches.

    The null check applies only to the left side. With a plain equi-join, Spark would push it down
    to the patient scan, which could then no longer be reused for the totals derived from ``counts``.
    """
    return null_safe_join(
        listed_causes, counts, join_keys, "left", where="subgroup_id IS NOT NULL"
    )


def _with_shares(causes: DataFrame) -> DataFrame:
    return causes.withColumns(
        {
            "estimated_contribution_pct": F.expr("weight * 100"),
            "actual_contribution_pct": percentage("patient_count", "total_patients"),
        }
    )
