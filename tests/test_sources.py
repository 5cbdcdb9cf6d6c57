"""Test ingestion from CSV inputs, delivered files and data folders."""

from __future__ import annotations

import gzip
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from caseload.sources import csv_files, deliveries, tables
from caseload.sources.layouts import PATIENTS, ColumnError
from tests.support import (
    HEADER,
    arrow_table,
    assert_same_rows,
    delivery,
    make_input_df,
    patient,
    collect_rows,
)

CSV_LINE = "1980-05-17,Female,Alpha,S1,North,Low,No,22.0,1.0,A"
EXPECTED_ROW = (
    "1980-05-17",
    "Female",
    "Alpha",
    "S1",
    "North",
    "Low",
    "No",
    22.0,
    1,
    "A",
)


def backwards(line: str) -> str:
    return ",".join(reversed(line.split(",")))


LAYOUTS = {
    "plain": f"{HEADER}\n{CSV_LINE}\n",
    "marked": f"\N{ZERO WIDTH NO-BREAK SPACE}{HEADER}\r\n{CSV_LINE}\r\n",
    "after blank lines": f"\n  \n{HEADER.upper()}\n\n{CSV_LINE}",
    "after a tab": f"\t\n{HEADER}\n{CSV_LINE}",
    "reordered [v2] 100%": f"{backwards(HEADER)}\n{backwards(CSV_LINE)}\n",
    "extra columns": f'"a, `b`",disease,{HEADER},,note,note\n1,2,{CSV_LINE},3,4,5\n',
    "short names": ",".join(f.alias or f.header for f in PATIENTS.fields)
    + f"\n{CSV_LINE}\n",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_columns_are_resolved_by_name(spark, tmp_path, layout):
    (tmp_path / "patients.csv").write_bytes(LAYOUTS[layout].encode())
    assert collect_rows(csv_files.load_patients(spark, tmp_path / "patients.csv")) == [
        EXPECTED_ROW
    ]


@pytest.mark.parametrize(
    ("suffix", "pack"), [(".csv", bytes), (".csv.gz", gzip.compress)]
)
def test_headers_are_resolved_per_file(spark, tmp_path, suffix, pack):
    for name, text in {**LAYOUTS, "empty": "", "header only": HEADER}.items():
        (tmp_path / f"{name}{suffix}").write_bytes(pack(text.encode()))
    assert collect_rows(csv_files.load_patients(spark, tmp_path)) == [
        EXPECTED_ROW
    ] * len(LAYOUTS)


def test_headers_are_detected_in_files_split_across_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 1_000)
    (tmp_path / "one.txt").write_text("\n".join([HEADER, *[CSV_LINE] * 100]))
    (tmp_path / "two.txt").write_text(
        "\n".join(map(backwards, [HEADER, *[CSV_LINE] * 100]))
    )
    assert (
        collect_rows(csv_files.load_patients(spark, tmp_path)) == [EXPECTED_ROW] * 200
    )


def test_rows_with_missing_or_extra_fields_are_preserved(spark, tmp_path):
    (tmp_path / "patients.csv").write_text(f"{HEADER}\n1990,Male\n{CSV_LINE},surplus\n")
    assert collect_rows(csv_files.load_patients(spark, tmp_path)) == [
        ("1990", "Male", *[None] * 8),
        EXPECTED_ROW,
    ]


@pytest.mark.parametrize(
    ("load", "text", "complaint"),
    [
        (
            csv_files.load_patients,
            HEADER.replace(",region", ""),
            r"region \(missing\)$",
        ),
        (csv_files.load_patients, HEADER + ",BMI", r"bmi \(repeated\)$"),
        (csv_files.load_patients, "", r"patient_birth_date \(missing\)"),
        (
            csv_files.load_disease_groups,
            "disease_name,subgroup_id,weight,cause_description",
            r"risk_factor \(missing\)$",
        ),
    ],
)
def test_invalid_header_raises_with_column_name(spark, tmp_path, load, text, complaint):
    (tmp_path / "input.csv").write_text(text)
    with pytest.raises(ColumnError, match=complaint):
        load(spark, tmp_path)


def test_reads_backslash_escaped_quotes(spark, tmp_path):
    (tmp_path / "patients.csv").write_text(HEADER + '\n,,"Beta, \\"late\\""')
    assert (
        csv_files.load_patients(spark, tmp_path, escape="\\").first().disease
        == 'Beta, "late"'
    )


def test_missing_input_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        csv_files.load_patients(spark, tmp_path / "absent.csv")


def test_missing_parquet_column_raises_with_column_name(spark, tmp_path):
    table = arrow_table("patients", [patient()]).drop_columns("country")
    pq.write_table(table, tmp_path / "patients.parquet")
    with pytest.raises(ColumnError, match="country"):
        tables.patients(spark, tmp_path)


def test_reads_partitioned_parquet_table(spark, tmp_path):
    table = arrow_table("patients", [patient(comorbidity=1)])
    pq.write_to_dataset(table, tmp_path / "patients.parquet", partition_cols=["region"])
    assert collect_rows(tables.patients(spark, tmp_path)) == [EXPECTED_ROW]


def test_csv_round_trip_with_special_characters(spark, tmp_path):
    # Generate random values from characters that have special meaning in CSV dialects.
    rng, alphabet = Random(3), '"",,  \\\\#\'\t\r\n;aé\U0001d538\N{LINE SEPARATOR}'
    values = [
        ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in EXPECTED_ROW]
        for _ in range(3_000)
    ]
    values += [[None] * 10, PATIENTS.headers, ["x" * 50_000] * 10]
    rows = [dict(zip(PATIENTS.headers, row)) for row in values]
    csv_files.write_csv(
        make_input_df(spark, "patients", rows, typed=False), tmp_path / "out"
    )

    def normalize_value(value):
        return (value or "").replace("\r", " ").replace("\n", " ") or None

    expected = [tuple(map(normalize_value, row)) for row in values]
    assert_same_rows(csv_files.read_csv(spark, tmp_path / "out", PATIENTS), expected)


def test_delivered_files_preserve_source_line_numbers(spark):
    quoted_line = '"","Male","Beta, ""late""", S1 '
    texts = [
        f"\n{HEADER}\r\n  \n{CSV_LINE}\n{quoted_line}",
        f"{HEADER},bmi\n{CSV_LINE}",
        None,
    ]
    files = make_input_df(
        spark, "patient_files", [delivery(n, text) for n, text in enumerate(texts)]
    )
    assert_same_rows(
        deliveries.load_patient_files(files),
        [
            (0, 4, *EXPECTED_ROW),
            (0, 5, None, "Male", 'Beta, "late"', " S1 ", *[None] * 6),
        ],
    )
    assert_same_rows(
        deliveries.rejected_files(files).select("file_id", "bad_columns"),
        [(1, "bmi"), (2, ",".join(sorted(PATIENTS.headers)))],
    )


def test_reads_long_fields_and_many_blank_lines_without_truncation(spark):
    disease_name = 'a,"' * 40_000
    text = "\n" * 50_000 + f'{HEADER}\n,,"' + disease_name.replace('"', '""') + '"'
    files = make_input_df(spark, "patient_files", [delivery(1, text)])
    [row] = deliveries.load_patient_files(files).collect()
    assert (row.line_no, row.disease) == (50_002, disease_name)


def test_reads_thousands_of_small_files(spark, tmp_path):
    for i in range(2_001):
        (tmp_path / f"{i}.csv").write_text(LAYOUTS["after a tab"])
    assert (
        collect_rows(csv_files.load_patients(spark, tmp_path)) == [EXPECTED_ROW] * 2_001
    )


def test_header_detection_does_not_scan_entire_file(spark, tmp_path):
    # The file is deliberately truncated so that a full scan fails.
    lines = [HEADER, *(f"{CSV_LINE}{i}" for i in range(200_000))]
    (tmp_path / "p.csv.gz").write_bytes(
        gzip.compress("\n".join(lines).encode(), 1)[:-5_000]
    )
    patients = csv_files.load_patients(spark, tmp_path)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        patients.count()


@pytest.mark.parametrize("path", ["parts", "parts/p.csv.gz", "parts/p*", "P.CSV"])
def test_accepts_csv_path_instead_of_data_folder(spark, tmp_path, path):
    (tmp_path / "parts").mkdir()
    (tmp_path / "parts" / "p.csv.gz").write_bytes(
        gzip.compress(LAYOUTS["plain"].encode())
    )
    (tmp_path / "P.CSV").write_text(LAYOUTS["plain"])
    assert collect_rows(tables.patients(spark, tmp_path / path)) == [EXPECTED_ROW]
