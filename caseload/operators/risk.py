"""High-risk patient reports: obese smokers with comorbidities."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.criteria import (
    BMI_THRESHOLD,
    MIN_COMORBIDITY,
    SMOKER_STATUS,
    is_high_risk,
    is_smoker,
)
from caseload.functions.parsing import is_finite
from caseload.functions.statistics import percentage
from caseload.operators.cohorts import filter_cohort, label_with_cohort
from caseload.operators.demographics import with_age_group
from caseload.plans.grouping import row_weight_sql, count_by, null_safe_join, with_total
from caseload.plans.ordered import SLICE_ROWS, OrderedGroups, total
from caseload.plans.scratch import materialize

SEGMENT_KEYS = ["region", "income_level", "gender"]


def high_risk_segments(
    patients: DataFrame,
    bmi_above: float = BMI_THRESHOLD,
    smoker: str = SMOKER_STATUS,
    min_comorbidity: int = MIN_COMORBIDITY,
    disease: str | None = None,
    labelled: bool = False,
) -> DataFrame:
    """Aggregate the cohort's high-risk patients by region, income level and gender.

    Segments are sorted by count descending. Averages cover high-risk patients only, and any NaN
    BMI propagates to ``avg_bmi``. ``labelled`` adds the cohort's disease and size as columns.
    """
    weight = row_weight_sql(patients)
    report = (
        filter_cohort(patients, disease)
        .filter(is_high_risk(bmi_above, smoker, min_comorbidity))
        .groupBy(*SEGMENT_KEYS)
        .agg(
            F.expr(f"sum({weight}) AS high_risk_count"),
            F.expr(f"sum(bmi * {weight}) / sum({weight}) AS avg_bmi"),
            F.expr(
                f"sum(double(comorbidity) * {weight}) / sum({weight}) AS avg_comorbidity"
            ),
        )
        .orderBy(F.desc("high_risk_count"), *map(F.asc_nulls_last, SEGMENT_KEYS))
    )
    return label_with_cohort(report, patients, disease) if labelled else report


def high_risk_segments_by_disease(patients: DataFrame, **criteria) -> DataFrame:
    """Return the high-risk segments of every disease, with each segment's high-risk percentage.

    ``criteria`` accepts the same risk criteria as :func:`high_risk_segments`.
    """
    return (
        patients.filter("disease IS NOT NULL")
        .withColumn("high_risk", is_high_risk(**criteria))
        .groupBy("disease", *SEGMENT_KEYS)
        .agg(
            F.expr("count(*) AS patient_count"),
            F.expr("count_if(high_risk) AS high_risk_count"),
            F.expr("count_if(high_risk) * 100D / count(*) AS high_risk_pct"),
            F.expr("avg(bmi) FILTER (WHERE high_risk) AS avg_bmi"),
            F.expr("avg(comorbidity) FILTER (WHERE high_risk) AS avg_comorbidity"),
        )
        .filter("high_risk_count > 0")
    )


def high_risk_threshold_sweep(
    patients: DataFrame,
    bmi_thresholds: Sequence[int] = (25, 30, 35, 40),
    comorbidity_thresholds: Sequence[int] = (0, 1, 2, 3),
    disease: str | None = None,
) -> DataFrame:
    """Compute the cohort's high-risk count and percentage for every combination of criteria.

    All combinations are conditional counts in a single pass, so patient rows are neither
    duplicated nor shuffled, and combinations with no matches still appear in the output.
    """
    count_exprs = [
        f"""struct({bmi:d} AS bmi_above, {comorbidity:d} AS min_comorbidity, {smokers_only} AS smokers_only,
            count_if(bmi > {bmi} AND comorbidity >= {comorbidity} AND (smoker OR NOT {smokers_only}))
            AS patient_count)"""
        for bmi, comorbidity, smokers_only in product(
            bmi_thresholds, comorbidity_thresholds, ("true", "false")
        )
    ]
    return (
        filter_cohort(patients, disease)
        .withColumn("smoker", is_smoker())
        .selectExpr(
            f"array({', '.join(count_exprs)}) AS cells", "count(*) AS total_patients"
        )
        .selectExpr("inline(cells)", "total_patients")
        .withColumn("percentage", percentage("patient_count", "total_patients"))
        .drop("total_patients")
    )


def high_risk_bmi_ranks(patients: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Return high-risk patients with a finite BMI and their exact BMI percentile among peers.

    Peers are all patients with a finite BMI and the same gender and age group. These keys have low
    cardinality, so patient rows are never sorted by group. Instead, percentiles are computed over
    the distinct BMI values and joined back to the high-risk rows.
    """
    peer_keys = ["gender", "age_group"]
    binned = with_age_group(patients).drop("age")
    bmi_counts = materialize(count_by(binned, *peer_keys, "bmi")).filter(
        is_finite("bmi")
    )
    ordered = OrderedGroups(bmi_counts, peer_keys, ["bmi"], slice_rows)
    cumulative_counts = ordered.preceding(
        with_total(bmi_counts, peer_keys, name="peer_count"),
        lighter=total("patient_count"),
    )
    percentiles = cumulative_counts.filter(f"bmi > {BMI_THRESHOLD}").selectExpr(
        *peer_keys,
        "bmi",
        "peer_count",
        "(coalesce(lighter, 0) + patient_count) * 100D / peer_count AS bmi_percentile",
    )
    return null_safe_join(
        binned.filter(is_high_risk()), materialize(percentiles), [*peer_keys, "bmi"]
    )
