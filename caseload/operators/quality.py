"""Data quality checks that detect bad input before it distorts a report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.ages import AS_OF_YEAR, age, parse_year_prefix
from caseload.functions.parsing import is_finite, to_double, to_int
from caseload.functions.statistics import percentage
from caseload.operators.causes import CAUSE_KEYS
from caseload.plans.grouping import count_by, sum_by, with_total
from caseload.plans.scratch import materialize
from caseload.plans.splits import partition_per_split, small_splits

# Input bytes per task when counting distinct rows; expands to about 150 MB in memory.
SPLIT_BYTES = 4 << 20


def with_quality_issues(
    raw_patients: DataFrame, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Add ``problems`` to raw patient rows: comma-separated failed checks, empty for a clean row.

    ``no_disease``       the name is null, empty or all spaces
    ``no_age``           no age can be derived from the birth date
    ``negative_age``     the birth year is in the future
    ``year_conflict``    the age reports and the forecast would parse different birth years
    ``bad_bmi``          the value is non-null but does not parse as a finite number
    ``bad_comorbidity``  the value is non-null but does not parse as an integer
    """
    parsed_columns = {
        "_age": age("patient_birth_date", as_of_year),
        "_year": parse_year_prefix("patient_birth_date"),
        "_bmi": to_double("bmi"),
        "_comorbidity": to_int("comorbidity"),
    }
    checks = {
        "no_disease": "coalesce(trim(disease_name), '') = ''",
        "no_age": "_age IS NULL",
        "negative_age": "_age < 0",
        "year_conflict": f"_age IS NOT NULL AND NOT (_year <=> {as_of_year:d} - _age)",
        "bad_bmi": "bmi IS NOT NULL AND _finite_bmi IS NOT TRUE",
        "bad_comorbidity": "comorbidity IS NOT NULL AND _comorbidity IS NULL",
    }
    issue_exprs = ", ".join(
        f"if({check}, '{issue}', NULL)" for issue, check in checks.items()
    )
    return (
        raw_patients.withColumns(parsed_columns)
        .withColumn("_finite_bmi", is_finite("_bmi"))
        .select(
            *raw_patients.columns, F.expr(f"concat_ws(',', {issue_exprs}) AS problems")
        )
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Profile each string column: null, distinct and padded counts, maximum length and mode.

    All columns share one pass and one shuffle of their distinct values. The counts are exact.
    """
    value_counts = count_by(
        raw.unpivot([], raw.columns, "column_name", "value"),
        "column_name",
        "value",
        name="n",
    )
    # Add a placeholder row per column so that an empty table still has a profile.
    placeholders = raw.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(raw.columns)), F.expr("string(NULL)"), F.expr("0L")
    )
    is_padded = "startswith(value, ' ') OR endswith(value, ' ')"
    return (
        value_counts.union(placeholders)
        .groupBy("column_name")
        .agg(
            F.expr("sum(n) AS row_count"),
            F.expr("sum(if(value IS NULL, n, 0)) AS null_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr(f"sum(if({is_padded}, n, 0)) AS padded_count"),
            F.expr("max(length(value)) AS max_length"),
            F.expr("min_by(value, struct(value IS NULL, -n, value)) AS top_value"),
            F.expr("max(if(value IS NULL, 0, n)) AS top_count"),
        )
    )


def duplicate_patient_counts(
    raw_patients: DataFrame, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Measure how much exact duplicates of raw rows inflate each disease's patient count.

    Each task holds all its distinct rows in memory, before and after the shuffle. The result is
    therefore materialised eagerly, with one task per ``split_bytes`` of input in both stages.
    """
    duplicate_stats = (
        count_by(raw_patients, *raw_patients.columns, name="copies")
        .groupBy(F.col("disease_name").alias("disease"))
        .agg(
            F.expr("sum(copies) AS patient_count"),
            F.expr("count(*) AS distinct_rows"),
            F.expr("max(copies) AS max_copies"),
            F.expr("(sum(copies) - count(*)) * 100D / sum(copies) AS repeat_pct"),
        )
    )
    with small_splits(raw_patients.sparkSession, split_bytes), partition_per_split(
        raw_patients
    ):
        return materialize(duplicate_stats)


def check_disease_groups(patients: DataFrame, disease_groups: DataFrame) -> DataFrame:
    """Audit the cause list, returning one row for each disease in either table.

    ``repeated_keys`` counts cause rows beyond the first per key, ``bad_weights`` those whose
    weight is not between 0 and 1, and ``unused_causes`` those that no patient has. ``weight_total``
    sums the valid weights. A disease with ``cause_rows`` 0 is missing from the list.
    """
    listed_causes = disease_groups.selectExpr(
        *CAUSE_KEYS,
        "1L AS cause_rows",
        "if(weight BETWEEN 0 AND 1, 0L, 1L) AS bad_weights",
        "if(weight BETWEEN 0 AND 1, weight, NULL) AS weight_total",
    )
    combined = count_by(patients, *CAUSE_KEYS).unionByName(
        listed_causes, allowMissingColumns=True
    )
    causes = sum_by(
        combined,
        CAUSE_KEYS,
        "patient_count",
        "cause_rows",
        "bad_weights",
        "weight_total",
    )
    return (
        causes.filter("disease IS NOT NULL")
        .fillna(0, ["patient_count", "cause_rows", "bad_weights"])
        .selectExpr("*", "patient_count = 0 OR subgroup_id IS NULL AS unused")
        .groupBy("disease")
        .agg(
            F.expr("sum(patient_count) AS patient_count"),
            F.expr("sum(cause_rows) AS cause_rows"),
            F.expr("sum(greatest(cause_rows - 1, 0)) AS repeated_keys"),
            F.expr("sum(bad_weights) AS bad_weights"),
            F.expr("sum(weight_total) AS weight_total"),
            F.expr("sum(if(unused, cause_rows, 0)) AS unused_causes"),
        )
    )


def unmatched_patient_causes(
    patients: DataFrame, disease_groups: DataFrame
) -> DataFrame:
    """Count patients excluded from cause reports, with the ``reason`` and share of their disease."""
    listed_diseases = disease_groups.selectExpr("disease", "true AS listed").distinct()
    reason = """CASE
        WHEN disease IS NULL THEN 'no_disease'
        WHEN listed IS NULL THEN 'unknown_disease'
        WHEN subgroup_id IS NULL THEN 'no_subgroup'
        ELSE 'unknown_subgroup'
    END AS reason"""
    share = percentage("patient_count", "total_patients").alias("percentage")
    return (
        with_total(count_by(patients, *CAUSE_KEYS), ["disease"])
        .join(
            disease_groups.selectExpr(*CAUSE_KEYS, "true AS matched").distinct(),
            CAUSE_KEYS,
            "left",
        )
        .filter("matched IS NULL")
        .join(listed_diseases, "disease", "left")
        .select(*CAUSE_KEYS, F.expr(reason), "patient_count", share)
    )
