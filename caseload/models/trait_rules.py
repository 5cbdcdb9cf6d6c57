"""Association rules from combinations of patient traits to diseases."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions.criteria import BMI_THRESHOLD
from caseload.operators.demographics import with_age_group
from caseload.plans.grouping import count_by, null_safe_join, sum_by
from caseload.plans.scratch import materialize

TRAITS = ("age_group", "gender", "income_level", "smoking_status", "country", "obese")

# Explode this many traits between aggregations, so rows fan out 8x per step instead of 64x.
_TRAITS_PER_STEP = 3


def mine_disease_trait_rules(
    patients: DataFrame,
    min_patients: int = 5,
    min_support: float = 0.001,
    traits: Sequence[str] = TRAITS,
) -> DataFrame:
    """Find trait patterns for which a disease is more common than it is overall (``lift`` > 1).

    A pattern fixes one or more traits; its other trait columns are null and act as wildcards. A rule
    needs at least ``min_patients`` patients and a ``min_support`` fraction of all patients with a
    disease. ``pattern_count`` is the number of patients matching the pattern, and ``confidence`` is
    the fraction of them with the disease.

    Patients are counted once per disease and full combination of traits, and patterns are built
    from those counts. As in Apriori, values that are infrequent within a disease are pruned first.
    """
    if not 0 < min_support <= 1:
        raise ValueError(
            f"min_support must be above 0 and at most 1, got {min_support}"
        )
    traits = list(traits)
    diagnosed = with_age_group(patients.filter("disease IS NOT NULL"))
    counts = materialize(
        count_by(
            diagnosed.selectExpr("*", f"bmi > {BMI_THRESHOLD} AS obese"),
            "disease",
            *traits,
        )
    )
    num_patients = sum_by(counts, [], "patient_count").first()[0] or 0
    min_count = max(min_patients, math.ceil(Fraction(str(min_support)) * num_patients))
    support_filter = f"patient_count >= {min_count:d}"

    # A null disease represents the total over all diseases, which gives each pattern's count.
    counts = counts.withColumn("disease", F.expr("explode(array(disease, NULL))"))
    keys = ["disease", "disease_count"]
    pruned = sum_by(
        _mask_rare_values(counts, traits, support_filter),
        [*keys, *traits],
        "patient_count",
    )
    # Window partitions are bounded: a pattern is frequent in at most 1 / min_support diseases.
    pattern_count = F.max("patient_count").over(Window.partitionBy(*traits))
    exact_product = "CAST({} AS DECIMAL(19, 0)) * CAST({} AS DECIMAL(18, 0))".format
    return (
        _pattern_counts(pruned, keys, traits)
        .filter(support_filter)
        .withColumn("pattern_count", pattern_count)
        .filter(
            f"{exact_product('patient_count', num_patients)} > {exact_product('pattern_count', 'disease_count')}"
        )
        .selectExpr(
            "disease",
            *traits,
            "pattern_count",
            "patient_count",
            "patient_count / pattern_count AS confidence",
            f"patient_count / pattern_count * {num_patients:d} / disease_count AS lift",
        )
    )


def _mask_rare_values(
    counts: DataFrame, traits: list[str], support_filter: str
) -> DataFrame:
    """Keep diseases that meet minimum support and null out their infrequent trait values."""
    grouped_by_trait = counts.groupingSets(
        [["disease"], *(["disease", t] for t in traits)], "disease", *traits
    )
    frequent_values = (
        grouped_by_trait.agg(F.expr("sum(patient_count) AS patient_count"))
        .filter(support_filter)
        .groupBy("disease")
        .agg(
            F.expr("max(patient_count) AS disease_count"),
            *(F.expr(f"collect_list({trait}) AS common_{trait}") for trait in traits),
        )
    )
    return null_safe_join(
        counts, materialize(frequent_values), ["disease"]
    ).withColumns(
        {t: F.expr(f"if(array_contains(common_{t}, {t}), {t}, NULL)") for t in traits}
    )


def _pattern_counts(counts: DataFrame, keys: list[str], traits: list[str]) -> DataFrame:
    """Aggregate counts into every matching pattern. A null trait matches only the wildcard."""
    for start in range(0, len(traits), _TRAITS_PER_STEP):
        for trait in traits[start : start + _TRAITS_PER_STEP]:
            pattern_values = (
                f"if({trait} IS NULL, array({trait}), array({trait}, NULL))"
            )
            counts = counts.withColumn(trait, F.expr(f"explode({pattern_values})"))
        counts = sum_by(counts, [*keys, *traits], "patient_count")
    return counts
