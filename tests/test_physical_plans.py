"""Test physical plans for patient scan counts, column pruning and predicate pushdown."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from caseload.operators import queries
from caseload.sources import queries as sources
from caseload.specs import spec_sql
from tests.support import assert_matches_sql

STANDARD_REPORTS = [
    queries.forecast_counts,
    queries.cause_contributions,
    queries.age_gender_distribution,
    queries.age_group_prevalence,
    queries.patient_demographics,
    queries.risk_factor_contributions,
    queries.high_risk_segments,
]
SINGLE_SCAN_QUERIES = [
    queries.top_diseases,
    queries.top_diseases_by_region,
    queries.leading_causes_by_country,
    queries.cause_weight_fit,
    queries.unmatched_patient_causes,
    queries.check_disease_groups,
    queries.match_disease_names,
    queries.profile_patient_columns,
    queries.backtest_forecasts,
    queries.cost_group_totals,
    queries.cause_contributions_by_disease,
    queries.demographics_by_disease,
    queries.regional_excess,
    queries.disease_profiles,
    queries.risk_odds_ratios,
]


def executed_plan(df) -> str:
    """Run the query and return its final physical plan, excluding the initial AQE plans."""
    df.collect()
    lines, initial_plan_depth = [], None
    plan = df._jdf.queryExecution().executedPlan().toString()
    for line in re.sub(r"\r|\n(?![ :+])", " ", plan).split("\n"):
        depth = re.match(r"[ :]*", line).end()
        if initial_plan_depth is None or depth <= initial_plan_depth:
            initial_plan_depth = depth if "== Initial Plan ==" in line else None
            lines.append(line)
    return "\n".join(lines)


def patient_scans(df) -> list[str]:
    plan = executed_plan(df)
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|InArrow", plan)
    assert not re.search(r"Window.*\n.*Sort.*\n.*\n.*Exchange SinglePartition", plan)
    return re.findall(r"FileScan.*patients\.parquet.*", plan)


@pytest.fixture(autouse=True)
def whole_paths(configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)


@pytest.mark.parametrize("query", SINGLE_SCAN_QUERIES)
def test_query_scans_patients_once(spark, folders, query, monkeypatch):
    scans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        scans.extend(patient_scans(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    scans.extend(patient_scans(query(spark, folders["sample"])))
    assert len(scans) == 1


@pytest.mark.parametrize("slice_rows", [3, 10_000])
def test_disease_ranking_avoids_single_partition_window_and_cross_join(
    spark, folders, slice_rows
):
    profiles = queries.disease_profiles(spark, folders["sample"], slice_rows=slice_rows)
    assert patient_scans(profiles) == []


@pytest.mark.parametrize("query", STANDARD_REPORTS)
def test_report_prunes_columns_and_pushes_down_cohort_filter(spark, folders, query):
    ranking_scan, cohort_scan = sorted(
        patient_scans(query(spark, folders["sample"])), key=len
    )
    assert ranking_scan.endswith("ReadSchema: struct<disease_name:string>")
    assert "EqualTo(disease_name," in cohort_scan and cohort_scan.count(":string") <= 7


@pytest.mark.parametrize(
    "query", [*STANDARD_REPORTS, queries.demographics_cube, queries.evaluate_forecast]
)
def test_report_with_explicit_disease_scans_patients_once(spark, folders, query):
    [scan] = patient_scans(query(spark, folders["awkward"], disease="Alpha"))
    assert "EqualTo(disease_name,Alpha)" in scan


@pytest.mark.parametrize(
    "query", [sources.load_patient_files, sources.check_patient_files]
)
def test_delivered_files_are_scanned_once(spark, folders, query):
    plan = executed_plan(query(spark, folders["sample"]))
    assert len(re.findall(r"FileScan.*csv_text", plan)) == 1


def test_regional_excess_salts_skewed_regions(spark, folders):
    result = queries.regional_excess(spark, folders["awkward"], task_rows=5)
    assert re.search(
        r"hashpartitioning\(country#\d+, region#\d+, salt#", executed_plan(result)
    )
    assert_matches_sql(result, folders["awkward"], spec_sql("regional_excess"))
