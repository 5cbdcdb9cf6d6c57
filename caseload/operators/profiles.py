"""Summary statistics with one row per disease."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions.criteria import is_high_risk, is_plausible, is_smoker
from caseload.functions.parsing import is_finite
from caseload.operators.demographics import with_age
from caseload.plans.grouping import count_by, null_safe_join, with_total
from caseload.plans.ordered import SLICE_ROWS, OrderedGroups
from caseload.plans.scratch import materialize


def disease_profiles(patients: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Summarise each disease: rank, size, countries, median age, mean BMI, smoking and high risk.

    The median is exact and covers plausible ages; the mean covers finite BMI values.
    """
    aggregates = materialize(_tallies(patients))
    countries = aggregates.filter("by_country").groupBy("disease")
    country_counts = countries.agg(F.expr("count(country) AS country_count"))
    metrics = _summarize_age_histogram(aggregates.filter("NOT by_country"))
    profiles = materialize(null_safe_join(metrics, country_counts, ["disease"]))
    return _with_rank(with_total(profiles), slice_rows).selectExpr(
        "disease",
        "disease_rank",
        "patient_count",
        "patient_count * 100D / total_patients AS percentage",
        "country_count",
        "median_age",
        "avg_bmi",
        "smoker_pct",
        "high_risk_count",
    )


def _with_rank(diseases: DataFrame, slice_rows: int) -> DataFrame:
    """Rank diseases within log2 buckets of patient count, offset by the sizes of higher buckets."""
    bucketed = diseases.selectExpr(
        "*",
        "length(bin(patient_count)) AS magnitude",
        "-patient_count AS rarity",
        "disease IS NULL AS unnamed",
    )
    ranking = OrderedGroups(
        bucketed, ["magnitude"], ["rarity", "unnamed", "disease"], slice_rows
    )
    bucket_sizes = count_by(bucketed, "magnitude", name="n").selectExpr(
        "collect_list(struct(*))"
    )
    offset = (
        "aggregate(classes, 0L, (sum, c) -> sum + if(c.magnitude > magnitude, c.n, 0))"
    )
    return (
        ranking.numbered(bucketed, "position")
        .withColumn("classes", bucket_sizes.scalar())
        .withColumn("disease_rank", F.expr(f"int({offset} + position)"))
    )


def _tallies(patients: DataFrame) -> DataFrame:
    """Aggregate each disease by plausible age and by country (``by_country``) in one pass."""
    patients_with_age = with_age(patients).withColumn(
        "age", F.when(is_plausible("age"), F.col("age"))
    )
    grouping_sets = [("disease", "age"), ("disease", "country")]
    return patients_with_age.groupingSets(
        grouping_sets, "disease", "age", "country"
    ).agg(
        F.expr("grouping(country) = 0 AS by_country"),
        F.expr("count(*) AS n"),
        F.sum(F.when(is_finite("bmi"), F.col("bmi"))).alias("bmi_sum"),
        F.count_if(is_finite("bmi")).alias("bmi_count"),
        F.count_if(is_smoker()).alias("smokers"),
        F.count_if(is_high_risk()).alias("high_risk"),
    )


def _summarize_age_histogram(histogram: DataFrame) -> DataFrame:
    """Summarise the histogram of plausible ages, finding the median without sorting patient rows."""
    age_count = F.expr("sum(if(age IS NULL, 0, n))")
    window = Window.partitionBy("disease")
    lower_median = "min(if(2 * aged_so_far >= aged, age, NULL))"
    upper_median = "min(if(2 * aged_so_far > aged, age, NULL))"
    return (
        histogram.withColumns(
            {
                "aged": age_count.over(window),
                "aged_so_far": age_count.over(window.orderBy("age")),
            }
        )
        .groupBy("disease")
        .agg(
            F.expr("sum(n) AS patient_count"),
            F.expr(f"({lower_median} + {upper_median}) / 2 AS median_age"),
            F.expr("try_divide(sum(bmi_sum), sum(bmi_count)) AS avg_bmi"),
            F.expr("sum(smokers) * 100D / sum(n) AS smoker_pct"),
            F.expr("sum(high_risk) AS high_risk_count"),
        )
    )
