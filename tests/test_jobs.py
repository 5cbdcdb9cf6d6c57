"""Tests for batch job outputs, idempotent reruns and independence from batching."""

from __future__ import annotations

import math
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from caseload.jobs import publishing, registry, reports
from caseload.jobs.backfill import batches_by_hash, batches_by_time
from caseload.jobs.report_counts import refresh_report_counts
from caseload.sources import tables
from caseload.sources.csv_files import write_csv
from caseload.sources.layouts import ColumnError
from caseload.sources.store import TableStore
from caseload.specs import spec_sql
from tests import golden
from tests.support import (
    HEADER,
    assert_matches_sql,
    assert_same_rows,
    csv_text,
    delivery,
    make_input_df,
    high_risk,
    measured,
    patient,
    collect_rows,
    run_sql,
    write_data_folder,
    write_row_groups,
)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "output")


def test_report_failure_is_recorded_and_rerun_is_idempotent(
    spark, tmp_path, monkeypatch
):
    args = (spark, *golden.write_inputs(tmp_path), tmp_path / "output", [8, 1, 1])
    first_run = collect_rows(reports.run_reports(*args))
    assert first_run == [
        (1, "top_diseases", "done", 4, None),
        (8, "high_risk_segments", "done", 2, None),
    ]

    def failing_report(study):
        return study.disease_counts.selectExpr(
            "string(raise_error('disk on fire')) AS x"
        )

    covered = reports.REPORTS[1].covered
    with monkeypatch.context() as patch:
        patch.setitem(
            reports.REPORTS, 1, reports.Report("top_diseases", failing_report, covered)
        )
        failed, succeeded = reports.run_reports(*args).collect()
    assert (failed.status, failed.row_count, succeeded.status) == (
        "failed",
        None,
        "done",
    )
    assert "disk on fire" in failed.error
    assert "top_diseases" not in TableStore(spark, tmp_path / "output")

    assert collect_rows(reports.run_reports(*args)) == first_run
    output_store = TableStore(spark, tmp_path / "output")
    report_path = str(tmp_path / "output" / "top_diseases")
    assert output_store.read("top_diseases").count() == 4
    assert (
        spark.read.parquet(report_path).count()
        == pq.read_table(report_path).num_rows
        == 4
    )
    assert ("Alpha", 10) in collect_rows(
        output_store.read("coverage").select("disease", "total_patients")
    )


def test_custom_risk_criteria_are_applied_and_saved(spark, store):
    rows = [patient(bmi=26, comorbidity=2)] * 2 + [
        patient(bmi=29, comorbidity=5),
        high_risk(),
    ]
    inputs = make_input_df(spark, "patients", rows), make_input_df(
        spark, "disease_groups", []
    )
    study = reports.Study(*inputs, [8], bmi_above=25, smoker="No", min_comorbidity=2)
    with store.commit():
        reports.save_reports(study, store)
    assert collect_rows(store.read("high_risk_segments")) == [
        ("North", "Low", "Female", 3, 27.0, 3.0)
    ]
    assert collect_rows(store.read("coverage")) == [
        (8, "high_risk_segments", "Alpha", 4, 3, 25, "No", 2)
    ]


@pytest.mark.parametrize(("choices", "scans"), [([1], 1), (range(1, 9), 2)])
def test_study_limits_scans_and_materializes_only_aggregates(
    spark, tmp_path, choices, scans
):
    data = write_data_folder(
        tmp_path, patients=[patient(bmi=n / 1_000) for n in range(20_000)]
    )
    with measured(spark) as metrics:
        inputs = tables.patients(spark, data), tables.disease_groups(spark, data)
        study = reports.Study(*inputs, choices)
        assert all(study.report(choice).count() <= 5 for choice in choices)
    assert metrics["read"] // 20_000 == scans and metrics["written"] <= 5


def test_aggregates_do_not_grow_with_bmi_cardinality(spark, tmp_path):
    data = write_data_folder(
        tmp_path, patients=[high_risk(bmi=31 + n / 1_000) for n in range(2_001)]
    )
    with measured(spark) as metrics:
        study = reports.Study(
            tables.patients(spark, data), tables.disease_groups(spark, data)
        )
    assert metrics["written"] <= 5
    assert_same_rows(study.report(8), [("North", "Low", "Female", 2_001, 32.0, 2.0)])


@pytest.mark.parametrize("choice", [4, 5, 6])
def test_saving_full_cohort_report_scans_aggregate_once(spark, store, choice):
    rows = [patient(gender=f"G{n}") for n in range(50)]
    inputs = make_input_df(spark, "patients", rows), make_input_df(
        spark, "disease_groups", []
    )
    study = reports.Study(*inputs, [choice])
    with measured(spark) as metrics, store.commit():
        reports.save_reports(study, store)
    assert metrics["read"] == 50
    assert store.read("coverage").first().covered_patients == 50


def test_risk_aggregate_handles_boundary_null_and_non_finite_values(spark):
    rows = [
        *[high_risk(bmi=math.nextafter(30, 31))] * 1_000,
        *(
            high_risk(region=None, gender=None, bmi=bmi)
            for bmi in (32, 32, 38, 30, None)
        ),
        *(high_risk(region="East", bmi=bmi) for bmi in ("NaN", 40)),
        *(high_risk(region="West", bmi=bmi) for bmi in ("Infinity", 40)),
        high_risk(region="South", comorbidity=None),
    ]
    study = reports.Study(
        make_input_df(spark, "patients", rows),
        make_input_df(spark, "disease_groups", []),
        [8],
    )
    expected = [
        ("North", "Low", "Female", 1_000, 30.0, 2.0),
        (None, "Low", None, 3, 34.0, 2.0),
        ("East", "Low", "Female", 2, math.nan, 2.0),
        ("West", "Low", "Female", 2, math.inf, 2.0),
    ]
    assert_same_rows(study.report(8), expected)
    assert study.coverage().first().covered_patients == 1_007


def test_invalid_arguments_fail_before_writing_output(spark, tmp_path):
    patients_path, groups_path = golden.write_inputs(tmp_path)
    output_dir = tmp_path / "output"
    with pytest.raises(ValueError, match=r"1 to 8, got \[0, 9\]"):
        reports.run_reports(spark, patients_path, groups_path, output_dir, [0, 1, 9])
    with pytest.raises(ColumnError, match="weight"):
        reports.run_reports(spark, patients_path, patients_path, output_dir, [1])
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        reports.run_reports(
            spark, patients_path, f"{groups_path}.absent", output_dir, [1]
        )
    assert not output_dir.exists()


def test_cohort_reports_are_empty_when_top_disease_is_null(spark, folders):
    inputs = (
        loader(spark, folders["null_leads"])
        for loader in (tables.patients, tables.disease_groups)
    )
    study = reports.Study(*inputs)
    assert (study.disease, study.total_patients) == (None, 0)
    assert study.report(1).first().disease is None
    assert all(study.report(choice).isEmpty() for choice in range(2, 9))


def test_read_published_disease_prunes_to_one_partition(spark, folders, store):
    patients = tables.patients(spark, folders["awkward"])
    publishing.publish_patients(patients.limit(5), store, buckets=3)
    published = publishing.publish_patients(patients, store).collect()
    assert_same_rows([tuple(row)[:10] for row in published], collect_rows(patients))

    assert pq.read_table(f"{store.path}/patients").num_rows == len(published)

    reopened_store = TableStore(spark, store.path)
    for disease in ("Alpha", "alpha", "Gam'ma/2", "", " ", None, "n" * 2_100):
        disease_df = publishing.read_published_disease(reopened_store, disease)
        assert_same_rows(
            disease_df, [tuple(row) for row in published if row.disease == disease]
        )
        scan = disease_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numPartitions").value() == 1


@pytest.mark.parametrize("limited_by", ["session", "job"])
def test_publish_limits_task_size_without_shuffle(
    spark, tmp_path, store, configure, limited_by
):
    rows = [
        patient("Alpha" if n % 3 else f"Rare {n % 7}", bmi=n) for n in range(20_000)
    ]
    row_group_bytes = write_row_groups(tmp_path, rows, 500)
    options = {"split_bytes": row_group_bytes} if limited_by == "job" else {}
    if limited_by == "session":
        configure("spark.sql.files.maxPartitionBytes", row_group_bytes)
    with measured(spark) as metrics:
        publishing.publish_patients(tables.patients(spark, tmp_path), store, **options)
    assert (metrics["written"], metrics["shuffled"]) == (20_000, 0)
    assert metrics["task_rows"] <= 1_000


def test_read_published_disease_uses_data_skipping_within_bucket(
    spark, tmp_path, store
):
    data = write_data_folder(
        tmp_path, patients=[patient(f"D{n % 100}") for n in range(20_000)]
    )
    publishing.publish_patients(tables.patients(spark, data), store, buckets=1)
    with measured(spark) as metrics:
        assert len(publishing.read_published_disease(store, "D42").collect()) == 200
    assert metrics["read"] <= 5_000


@pytest.mark.parametrize("data", ["awkward", "null_leads", "empty"])
def test_publish_preserves_edge_case_rows_with_small_splits(
    spark, folders, store, data
):
    patients = tables.patients(spark, folders[data])
    published = publishing.publish_patients(patients, store, split_bytes=4_096)
    columns = ", ".join([*patients.columns, "age", "age_group", "high_risk"])
    sql = f"SELECT {columns} FROM ({{{{enriched_patients}}}})"
    assert_matches_sql(published, folders[data], sql)


def test_union_of_clean_and_quarantined_rows_equals_input(spark, folders, store):
    raw_df = tables.read_table(spark, folders["awkward"], "patients")
    invalid_df = publishing.validate_patients(raw_df, store)
    assert_same_rows(
        store.read("clean").union(invalid_df.drop("problems")), collect_rows(raw_df)
    )


@pytest.mark.parametrize(("rewrite_share", "parts"), [(0.1, 1), (100, 4)])
def test_merge_is_idempotent_and_order_independent(
    spark, folders, store, rewrite_share, parts
):
    data = folders["awkward"]
    early, middle, late = batches_by_time(
        tables.patient_updates(spark, data), "recorded_at"
    )
    for batch in (late, early, middle, early):
        registry.merge_patient_updates(batch, store, rewrite_share)

    assert len(store.folders("versions")) == parts
    assert_matches_sql(
        registry.read_current_patients(store), data, spec_sql("merge_patient_updates")
    )
    quarantine_sql = """SELECT DISTINCT update_id FROM patient_updates
        WHERE patient_id IS NULL OR recorded_at IS NULL"""
    assert_same_rows(
        store.read("quarantine").select("update_id"),
        run_sql(data, quarantine_sql).fetchall(),
    )


def test_refresh_counts_is_idempotent_and_order_independent(spark, folders, store):
    data = folders["awkward"]
    first, second, third = batches_by_hash(
        tables.read_table(spark, data, "patient_files"), "file_id"
    )
    for batch in (third, first, third, second, first):
        counts = refresh_report_counts(batch, store)
    assert_matches_sql(counts, data, spec_sql("refresh_report_counts"))


def test_csv_payloads_are_not_shuffled(spark, store, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = Random(1)
    payloads = [
        csv_text(patient(region=rng.randbytes(50_000).hex())) for _ in range(20)
    ]
    files = make_input_df(
        spark, "patient_files", [delivery(n, text) for n, text in enumerate(payloads)]
    )
    with measured(spark) as metrics:
        assert collect_rows(refresh_report_counts(files, store)) == [
            ("Alpha", "S1", "No", 20, 0)
        ]
    assert metrics["shuffle_bytes"] < len(payloads[0])


def test_corrected_file_retracts_superseded_counts(spark, store):
    def ingest(file_id, text, delivered):
        files = make_input_df(
            spark, "patient_files", [delivery(file_id, text, "ward.csv", delivered)]
        )
        return collect_rows(refresh_report_counts(files, store))

    assert ingest(1, csv_text(high_risk(), high_risk()), 0) == [
        ("Alpha", "S1", "Yes", 2, 2)
    ]
    assert ingest(2, csv_text(patient("Beta")), 0) == [("Beta", "S1", "No", 1, 0)]
    assert ingest(3, "not,a,header", 9) == [("Beta", "S1", "No", 1, 0)]
    assert ingest(4, HEADER, 1) == []


@pytest.mark.parametrize("count", [1, 4])
@pytest.mark.parametrize("cut", [batches_by_time, batches_by_hash])
def test_batches_contain_each_row_exactly_once(spark, folders, cut, count):
    updates = tables.patient_updates(spark, folders["awkward"]).select(
        "update_id", "recorded_at"
    )
    batches = cut(updates, "recorded_at", count)
    assert len(batches) == count
    assert_same_rows(
        [row for batch in batches for row in collect_rows(batch)], collect_rows(updates)
    )
