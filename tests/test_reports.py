"""Test the standard reports against manually computed results, including row order."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.errors import PySparkException

from caseload.operators import causes, cohorts, demographics, forecast, queries, risk
from caseload.sources import tables
from tests import golden
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def clinic(tmp_path_factory):
    folder = tmp_path_factory.mktemp("clinic")
    golden.write_inputs(folder)
    return str(folder)


@pytest.fixture(scope="module")
def patients(spark, clinic):
    return tables.patients(spark, clinic)


@pytest.fixture(scope="module")
def groups(spark, clinic):
    return tables.disease_groups(spark, clinic)


BY_COUNTRY = [("A", 7, 70.0), ("B", 3, 30.0)]
BY_REGION = [("North", 5, 50.0), ("South", 4, 40.0), (None, 1, 10.0)]
BY_INCOME = [("Low", 5, 50.0), ("High", 3, 30.0), ("Medium", 2, 20.0)]
BY_GENDER = [("Male", 5, 50.0), ("Female", 4, 40.0), (None, 1, 10.0)]
BREAKDOWNS = dict(
    zip(demographics.DIMENSIONS, [BY_COUNTRY, BY_REGION, BY_INCOME, BY_GENDER])
)

EXPECTED = {
    queries.top_diseases: [("Alpha", 10), ("Beta", 2), ("Gamma", 2), (None, 1)],
    queries.top_disease: [("Alpha", 10)],
    queries.cohort_size: [(10,)],
    queries.current_count: [(10,)],
    queries.birth_year_counts: [
        (year, 2 if year == 1985 else 1)
        for year in (1945, 1946, 1965, 1966, 1985, 1986, 2005, 2006, 2030)
    ],
    queries.cause_contributions: [
        ("S1", "c1", 62.5, 50.0),
        ("S2", "c2", 25.0, 30.0),
        ("S3", "c3", 0.0, None),
    ],
    queries.age_gender_distribution: [
        ("Male", -5, 1),
        ("Female", 19, 1),
        ("Female", 20, 1),
        ("Male", 39, 1),
        ("Male", 40, 2),
        ("Female", 59, 1),
        ("Male", 60, 1),
        ("Female", 79, 1),
        (None, 80, 1),
    ],
    queries.age_group_prevalence: [
        ("0-19", 2, 20.0),
        ("20-39", 2, 20.0),
        ("40-59", 3, 30.0),
        ("60-79", 2, 20.0),
        ("80+", 1, 10.0),
    ],
    queries.demographics_by_country: BY_COUNTRY,
    queries.demographics_by_region: BY_REGION,
    queries.demographics_by_income: BY_INCOME,
    queries.demographics_by_gender: BY_GENDER,
    queries.patient_demographics: [
        (name, *row) for name, rows in BREAKDOWNS.items() for row in rows
    ],
    queries.risk_factor_contributions: [
        ("S1", "r1", "Yes", 62.5, 30.0),
        ("S2", "r2", "Yes", 25.0, 30.0),
        ("S1", "r1", "No", 62.5, 10.0),
        ("S1", "r1", "yes", 62.5, 10.0),
        ("S3", "r3", None, 0.0, None),
    ],
    queries.high_risk_segments: [
        ("North", "Low", "Female", 2, 33.0, 1.5),
        ("South", "High", "Male", 1, 30.5, 1.0),
    ],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_report_from_csv_inputs(spark, clinic, query):
    assert collect_rows(query(spark, clinic)) == EXPECTED[query]


def test_report_accepts_csv_paths_instead_of_folder(spark, clinic):
    paths = f"{clinic}/pat*.csv", f"{clinic}/disease_groups.csv"
    report = queries.cause_contributions(spark, *paths)
    assert collect_rows(report) == EXPECTED[queries.cause_contributions]


@pytest.mark.parametrize(
    "query",
    [
        queries.cause_contributions,
        queries.age_gender_distribution,
        queries.age_group_prevalence,
        queries.demographics_by_region,
        queries.patient_demographics,
        queries.risk_factor_contributions,
        queries.high_risk_segments,
    ],
    ids=lambda query: query.__name__,
)
def test_labelled_report_prepends_disease_and_cohort_size(spark, clinic, query):
    labelled_rows = collect_rows(query(spark, clinic, labelled=True))
    assert labelled_rows == [("Alpha", 10, *row) for row in EXPECTED[query]]


def test_top_disease_breaks_ties_alphabetically(patients):
    non_alpha_df = patients.filter("NOT (disease <=> 'Alpha')")
    assert collect_rows(cohorts.top_disease(non_alpha_df)) == [("Beta", 2)]
    assert collect_rows(cohorts.top_diseases(patients, k=2)) == [
        ("Alpha", 10),
        ("Beta", 2),
    ]


def test_explicit_disease_without_birth_dates_or_causes(patients, groups):
    def run_report(operator):
        return collect_rows(operator(patients, disease="Gamma"))

    assert run_report(cohorts.cohort_size) == [(2,)]
    assert run_report(forecast.current_count) == [(0,)]
    assert run_report(demographics.age_group_prevalence) == [(None, 2, 100.0)]
    assert run_report(forecast.forecast_counts) == []
    assert run_report(partial(causes.cause_contributions, disease_groups=groups)) == []


def test_explicit_disease_with_causes(patients, groups):
    report = causes.cause_contributions(patients, groups, disease="Beta", labelled=True)
    assert collect_rows(report) == [("Beta", 2, "S1", "c4, quoted", 100.0, 100.0)]
    assert [row.weight for row in cohorts.filter_cohort(groups, "Beta").collect()] == [
        1.0
    ]


def test_duplicate_causes_are_preserved_without_changing_percentages(patients, groups):
    report = causes.cause_contributions(patients, groups.union(groups))
    assert_same_rows(report, EXPECTED[queries.cause_contributions] * 2)


def test_age_groups_with_custom_year_and_edges_are_sorted_by_age(patients):
    report = demographics.age_group_prevalence(
        patients, as_of_year=2050, edges=(5, 50, 100)
    )
    assert collect_rows(report) == [
        ("5-49", 3, 30.0),
        ("50-99", 5, 50.0),
        ("100+", 2, 20.0),
    ]


def test_high_risk_segments_with_custom_criteria(patients):
    report = risk.high_risk_segments(
        patients, bmi_above=22.5, smoker="No", min_comorbidity=0
    )
    assert collect_rows(report) == [
        ("South", "High", "Male", 1, 33, 1),
        (None, "Low", "Male", 1, 24, 0),
    ]


def test_with_age_strict_mode_raises_only_on_unparseable_date(patients):
    assert (
        len(
            demographics.with_age(
                cohorts.filter_cohort(patients), strict=True
            ).collect()
        )
        == 10
    )
    with pytest.raises(PySparkException, match="no age in birth date: unknown"):
        demographics.with_age(patients, strict=True).collect()
