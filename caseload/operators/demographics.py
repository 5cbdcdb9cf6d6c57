"""Patient demographics by age, gender, location and income."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions import ages
from caseload.functions.ages import AGE_BIN_EDGES, AS_OF_YEAR
from caseload.functions.statistics import percentage
from caseload.operators.cohorts import (
    filter_cohort,
    count_with_share,
    label_with_cohort,
)
from caseload.plans.grouping import (
    ROW_WEIGHT_COLUMN,
    count_by,
    null_safe_join,
    most_frequent_first,
    sum_by,
    with_total,
)
from caseload.plans.scratch import materialize

DIMENSIONS = ("country", "region", "income_level", "gender")

# Geographic hierarchy in drill-down order. The cube crosses each level with the trait dimensions.
CUBE_GEOGRAPHY = ("country", "region")
CUBE_TRAITS = ("income_level", "gender", "age_group")
CUBE_COLUMNS = (*CUBE_GEOGRAPHY, *CUBE_TRAITS)
GRAND_TOTAL = "total"


def with_age(
    patients: DataFrame, as_of_year: int = AS_OF_YEAR, strict: bool = False
) -> DataFrame:
    """Add ``age`` as of ``as_of_year``. Unparseable dates yield null, or raise if ``strict``."""
    age = ages.age(as_of_year=as_of_year)
    if strict:
        message = F.expr(
            "concat('no age in birth date: ', coalesce(birth_date, 'null'))"
        )
        age = F.coalesce(age, F.raise_error(message))
    return patients.withColumn("age", age)


def with_age_group(
    patients: DataFrame, edges: Sequence[int] = AGE_BIN_EDGES
) -> DataFrame:
    """Bin ``age`` into ``age_group``, first deriving ``age`` with the defaults if it is missing."""
    patients_with_age = patients if "age" in patients.columns else with_age(patients)
    return patients_with_age.withColumn("age_group", ages.age_group(edges=edges))


def age_gender_distribution(
    patients: DataFrame,
    as_of_year: int = AS_OF_YEAR,
    disease: str | None = None,
    labelled: bool = False,
) -> DataFrame:
    """Return the cohort's ``count`` per gender and age, sorted by age then gender, nulls first.

    ``labelled`` adds the cohort's disease and size as columns.
    """
    cohort = with_age(filter_cohort(patients, disease), as_of_year)
    report = count_by(cohort, "gender", "age", name="count").orderBy("age", "gender")
    return label_with_cohort(report, patients, disease) if labelled else report


def age_group_prevalence(
    patients: DataFrame,
    as_of_year: int = AS_OF_YEAR,
    edges: Sequence[int] = AGE_BIN_EDGES,
    disease: str | None = None,
    labelled: bool = False,
) -> DataFrame:
    """Return each age group's count and share of the cohort, sorted by age with unknown ages first.

    This is the cohort's age distribution. For the disease rate within each age group, see
    :func:`caseload.operators.rates.age_specific_rates`. ``labelled`` adds the cohort's disease and
    size as columns.
    """
    cohort = with_age_group(
        with_age(filter_cohort(patients, disease), as_of_year), edges
    )
    report = (
        count_with_share(cohort, "age_group")
        .toDF("age_group", "disease_count", "prevalence_percentage")
        .orderBy(F.expr("int(regexp_substr(age_group, '[0-9]+'))"))
    )
    return label_with_cohort(report, patients, disease) if labelled else report


def demographics_by(
    patients: DataFrame,
    dimension: str,
    disease: str | None = None,
    labelled: bool = False,
) -> DataFrame:
    """Return the cohort's count and share per value of ``dimension``, by descending count.

    ``labelled`` adds the cohort's disease and size as columns.
    """
    shares = count_with_share(filter_cohort(patients, disease), dimension)
    report = shares.orderBy(*most_frequent_first(dimension))
    return label_with_cohort(report, patients, disease) if labelled else report


def demographics_by_country(patients: DataFrame, **options) -> DataFrame:
    """Apply :func:`demographics_by` to country."""
    return demographics_by(patients, "country", **options)


def demographics_by_region(patients: DataFrame, **options) -> DataFrame:
    """Apply :func:`demographics_by` to region, merging same-named regions across countries."""
    return demographics_by(patients, "region", **options)


def demographics_by_income(patients: DataFrame, **options) -> DataFrame:
    """Apply :func:`demographics_by` to income level."""
    return demographics_by(patients, "income_level", **options)


def demographics_by_gender(patients: DataFrame, **options) -> DataFrame:
    """Apply :func:`demographics_by` to gender."""
    return demographics_by(patients, "gender", **options)


def patient_demographics(
    patients: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    disease: str | None = None,
    labelled: bool = False,
) -> DataFrame:
    """Break down the cohort by each dimension in a single pass, sorting each by descending count.

    ``labelled`` adds the cohort's disease and size as columns.
    """
    counts = with_total(category_counts(filter_cohort(patients, disease), dimensions))
    share = (
        f"patient_count * 100D / (total_patients DIV {len(dimensions)}) AS percentage"
    )
    report = counts.selectExpr("dimension", "category", "patient_count", share).orderBy(
        F.array_position(F.lit(list(dimensions)), F.col("dimension")),
        *most_frequent_first("category"),
    )
    return label_with_cohort(report, patients, disease) if labelled else report


def category_counts(df: DataFrame, dimensions: Sequence[str], *keys: str) -> DataFrame:
    """Count patients by ``keys``, ``dimension`` (column name) and ``category`` (column value)."""
    # Without the aliases, Spark does not reuse the shuffle when these counts are used twice.
    id_columns = [
        F.col(column).alias(column)
        for column in df.columns
        if column in (*keys, ROW_WEIGHT_COLUMN)
    ]
    unpivoted = df.unpivot(id_columns, list(dimensions), "dimension", "category")
    return count_by(unpivoted, *keys, "dimension", "category")


def demographics_by_disease(patients: DataFrame) -> DataFrame:
    """Compare each disease's demographic and age breakdowns with the overall distribution."""
    category_keys = ["dimension", "category"]
    dimensions = [*DIMENSIONS, "age_group"]
    counts = materialize(
        category_counts(with_age_group(patients), dimensions, "disease")
    )
    single_dimension_counts = counts.filter("dimension = 'age_group'")
    disease_totals = sum_by(
        single_dimension_counts, ["disease"], disease_total="patient_count"
    )
    category_totals = sum_by(
        counts, category_keys, category_total="patient_count"
    ).withColumn(
        "total_patients", sum_by(single_dimension_counts, [], "patient_count").scalar()
    )
    return null_safe_join(
        counts.join(disease_totals, "disease"), category_totals, category_keys
    ).select(
        "disease",
        *category_keys,
        "patient_count",
        percentage("patient_count", "disease_total").alias("percentage"),
        percentage("category_total", "total_patients").alias("overall_percentage"),
    )


def cube_groupings() -> list[tuple[str, ...]]:
    """Return the cube's 24 grouping sets: each geographic level with each subset of the traits."""
    return [
        CUBE_GEOGRAPHY[:depth] + traits
        for depth in range(len(CUBE_GEOGRAPHY) + 1)
        for size in range(len(CUBE_TRAITS) + 1)
        for traits in combinations(CUBE_TRAITS, size)
    ]


def cube_cells(patients: DataFrame, disease: str | None = None) -> DataFrame:
    """Return the cohort's ``patient_count`` at the cube's finest grain."""
    return count_by(with_age_group(filter_cohort(patients, disease)), *CUBE_COLUMNS)


def roll_up_cube(cells: DataFrame) -> DataFrame:
    """Compute all subtotals of :func:`cube_cells`. ``grouped_by`` lists the grouping columns."""
    grouping_names_expr = ", ".join(
        f"if(grouping({column}) = 0, '{column}', NULL)" for column in CUBE_COLUMNS
    )
    return (
        cells.groupingSets(cube_groupings(), *CUBE_COLUMNS)
        .agg(
            F.expr(f"concat_ws(',', {grouping_names_expr}) AS names"),
            F.expr("sum(patient_count) AS patients"),
        )
        .selectExpr(
            f"if(names = '', '{GRAND_TOTAL}', names) AS grouped_by",
            *CUBE_COLUMNS,
            "patients AS patient_count",
        )
    )


def demographics_cube(patients: DataFrame, disease: str | None = None) -> DataFrame:
    """Build the cohort's drill-down cube by geography, income, gender and age group, with subtotals.

    Columns not in a row's ``grouped_by`` are null; a null in a grouping column is a real category.
    Patients are pre-aggregated at the finest grain, and only those counts are expanded into the 24
    grouping sets.
    """
    cells = cube_cells(patients, disease)
    return (
        roll_up_cube(cells)
        .withColumn("total_patients", sum_by(cells, [], "patient_count").scalar())
        .withColumn("percentage", percentage("patient_count", "total_patients"))
        .drop("total_patients")
    )
