"""End-to-end CLI tests covering argument parsing, console output and saved tables."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from caseload.cli import main
from tests import golden
from tests.support import (
    arrow_table,
    csv_text,
    delivery,
    patient,
    collect_rows,
    update,
    write_data_folder,
)


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        assert main(list(map(str, args)), spark) == 0
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def inputs(tmp_path):
    patients_path, groups_path = golden.write_inputs(tmp_path)
    return ["--patients", patients_path, "--disease-groups", groups_path]


def test_reports_are_printed_with_cohort_header(run, inputs):
    stdout = run("reports", *inputs, "--choices", 3, "--disease", "Beta")
    assert stdout.startswith("Cohort: Beta (2 patients)\n3. cause_contributions")
    assert "c4, quoted" in stdout


def test_custom_risk_criteria_are_printed(run, inputs):
    stdout = run(
        "reports", *inputs, "--choices", 8, "--bmi-above", 20, "--smoker", "No"
    )
    assert "bmi > 20, smoking_status = No, comorbidity >= 1" in stdout


def test_intake_builds_reports_from_delivered_files(run, inputs, tmp_path):
    write_data_folder(tmp_path, patient_files=[delivery(1, csv_text(patient("Beta")))])
    io_args = [
        "--input",
        tmp_path / "patient_files.parquet",
        "--output",
        tmp_path / "out",
    ]
    assert "published" in run("intake", *io_args, *inputs[2:])
    assert pq.read_table(tmp_path / "out" / "top_diseases")["disease"].to_pylist() == [
        "Beta"
    ]


def test_show_prints_and_lists_saved_reports(run, inputs, tmp_path):
    assert "done" in run(
        "reports", *inputs, "--choices", 1, "--output", tmp_path / "out"
    )
    assert "Gamma" in run("show", tmp_path / "out", "top_diseases")
    table_names = [
        line.split()[0] for line in run("show", tmp_path / "out").splitlines()
    ]
    assert table_names == ["coverage", "status", "top_diseases"]


def test_unknown_report_number_is_usage_error(run, inputs):
    with pytest.raises(SystemExit, match="2"):
        run("reports", *inputs, "--choices", 9)


def test_missing_column_is_reported_without_traceback(run, inputs, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("reports", *inputs, "--patients", inputs[-1])
    assert "bmi (missing)" in capsys.readouterr().err


def test_listed_query_runs_with_options(run, inputs, spark, tmp_path):
    assert "top_diseases" in run("list")
    run(
        "query",
        "top_diseases",
        "--data",
        tmp_path,
        "--set",
        "k=1",
        "--save",
        tmp_path / "top",
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "top"))) == [("Alpha", 10)]


@pytest.mark.parametrize(
    ("command", "source", "table"),
    [
        ("merge-updates", "patient_updates", "versions"),
        ("refresh-counts", "patient_files", "counts"),
    ],
)
def test_batch_command_updates_output_table(run, tmp_path, command, source, table):
    write_data_folder(
        tmp_path,
        patient_updates=[update(1, 1, 1, patient())],
        patient_files=[delivery(1, csv_text(patient()))],
    )
    run(
        command, "--input", tmp_path / f"{source}.parquet", "--output", tmp_path / "out"
    )
    assert "Alpha" in run("show", tmp_path / "out", table)


def test_stream_processes_input_directory(run, inputs, tmp_path):
    pq.write_to_dataset(arrow_table("patients", [patient("Beta")]), tmp_path / "in")
    io_args = ["--input", tmp_path / "in", "--output", tmp_path / "out"]
    run("stream", "cause_contributions", *io_args, *inputs[2:])
    assert "Beta" in run("show", tmp_path / "out", "cause_contributions")
