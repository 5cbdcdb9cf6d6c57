"""Anonymize patient records for external research by generalizing location, gender and age.

A group is *safe* if it meets the minimum size (k-anonymity) and has at least two distinct diseases
(l-diversity). Both checks need only a count and the min and max disease, so they run on aggregates
with one row per group and age, and the result is joined back to the patient records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions.criteria import is_plausible
from caseload.operators.demographics import with_age
from caseload.operators.disclosure import MIN_GROUP_SIZE
from caseload.plans.grouping import null_safe_join
from caseload.plans.scratch import materialize

QUASI_IDENTIFIERS = ["country", "region", "gender"]
PASSTHROUGH_COLUMNS = ["disease", "subgroup_id", "smoking_status", "bmi", "comorbidity"]


def anonymized_rows(
    patients: DataFrame, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Return the records that are safe to release, with birth dates generalized to age ranges.

    Unsafe groups are merged into one ``pooled`` group with null country, region and gender. Each
    safe group, and the pooled group, is split into the narrowest safe age ranges, youngest first;
    any unsafe remainder is merged into the last range. Records without a plausible age are
    suppressed, as is the pooled group if it is still unsafe.
    """
    is_safe = f"n >= {min_group_size:d} AND (least < greatest) IS TRUE"
    valid_patients = with_age(patients).filter(is_plausible("age"))
    row_stats = valid_patients.selectExpr(
        *QUASI_IDENTIFIERS, "age", "1L AS n", "disease AS least", "disease AS greatest"
    )
    age_stats = materialize(_merge_group_stats(row_stats, *QUASI_IDENTIFIERS, "age"))
    masked_columns = ", ".join(
        f"if({is_safe}, {column}, NULL) AS {column}" for column in QUASI_IDENTIFIERS
    )
    groups = _merge_group_stats(age_stats, *QUASI_IDENTIFIERS).selectExpr(
        *QUASI_IDENTIFIERS, f"(NOT ({is_safe}) AS pooled, {masked_columns}) AS shown"
    )
    stats_with_group = null_safe_join(age_stats, groups, QUASI_IDENTIFIERS)
    age_ranges = _build_age_ranges(
        _merge_group_stats(stats_with_group, "shown", "age"), min_group_size
    )
    lookup = materialize(
        stats_with_group.select(*QUASI_IDENTIFIERS, "age", "shown").join(
            age_ranges, ["shown", "age"]
        )
    )
    anonymized = null_safe_join(
        valid_patients.select(*QUASI_IDENTIFIERS, "age", *PASSTHROUGH_COLUMNS),
        lookup,
        [*QUASI_IDENTIFIERS, "age"],
    )
    return anonymized.select("shown.*", "age_from", "age_to", *PASSTHROUGH_COLUMNS)


def _merge_group_stats(stats: DataFrame, *keys: str) -> DataFrame:
    return stats.groupBy(*keys).agg(
        F.expr("sum(n) AS n"),
        F.expr("min(least) AS least"),
        F.expr("max(greatest) AS greatest"),
    )


def _build_age_ranges(age_stats: DataFrame, min_group_size: int) -> DataFrame:
    """Map each age in a safe group to ``age_from`` and ``age_to`` (at most 121 ages per group)."""
    merged_count = "s.n + a.n"
    min_disease = "least(s.least, a.least)"
    max_disease = "greatest(s.greatest, a.greatest)"

    def build_accumulator(*values: str) -> str:
        return "({} AS ends, {} AS n, {} AS least, {} AS greatest)".format(*values)

    empty_stats = ("0L", "string(NULL)", "string(NULL)")
    range_ends_expr = f"""aggregate(ages, {build_accumulator("CAST(array() AS ARRAY<INT>)", *empty_stats)}, (s, a) -> if(
        {merged_count} >= {min_group_size:d} AND {min_disease} < {max_disease},
        {build_accumulator("array_append(s.ends, a.age)", *empty_stats)},
        {build_accumulator("s.ends", merged_count, min_disease, max_disease)})).ends AS ends"""
    age_range_window = Window.partitionBy("shown", "earlier_ranges")
    return (
        age_stats.groupBy("shown")
        .agg(F.expr("sort_array(collect_list((age, n, least, greatest))) AS ages"))
        .selectExpr("shown", "ages.age AS ages", range_ends_expr)
        .filter("size(ends) > 0")
        .selectExpr(
            "shown", "slice(ends, 1, size(ends) - 1) AS cuts", "explode(ages) AS age"
        )
        .selectExpr(
            "shown", "age", "size(filter(cuts, cut -> cut < age)) AS earlier_ranges"
        )
        .select(
            "shown",
            "age",
            F.min("age").over(age_range_window).alias("age_from"),
            F.max("age").over(age_range_window).alias("age_to"),
        )
    )
