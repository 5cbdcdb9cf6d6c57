"""Helpers for building test inputs and comparing results. All patient test data is synthetic."""

from __future__ import annotations

import math
import os
import uuid
from collections import Counter, namedtuple
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from caseload.sources.layouts import DISEASE_GROUPS, PATIENTS
from caseload.sources.tables import SCHEMAS
from caseload.specs import expand

HEADER = ",".join(PATIENTS.headers)
START = datetime(2025, 1, 6)

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def sample_folder(name: str) -> str:
    """Return the path of a generated dataset under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def patient(disease: str | None = "Alpha", **values: object) -> dict:
    """Build a raw patient row. ``values`` overrides the defaults by typed column name."""
    row = {
        "birth_date": "1980-05-17",
        "gender": "Female",
        "disease": disease,
        "subgroup_id": "S1",
        "region": "North",
        "income_level": "Low",
        "smoking_status": "No",
        "bmi": "22.0",
        "comorbidity": "0",
        "country": "A",
    }
    assert values.keys() <= row.keys()
    row.update(values)
    return {
        f.header: None if row[f.name] is None else str(row[f.name])
        for f in PATIENTS.fields
    }


def high_risk(disease: str | None = "Alpha", **values: object) -> dict:
    """Build a raw patient row that meets the high-risk criteria unless overridden by ``values``."""
    return patient(
        disease, **{"bmi": 35, "smoking_status": "Yes", "comorbidity": 2, **values}
    )


def cause(
    disease, subgroup_id, weight="0.5", description="cause", risk_factor="risk"
) -> dict:
    """Build a raw ``disease_groups`` row."""
    return dict(
        zip(
            DISEASE_GROUPS.headers,
            (disease, subgroup_id, weight, description, risk_factor),
        )
    )


def day(offset: float | None) -> datetime | None:
    """Return the timestamp ``offset`` days after ``START``, which is a Monday."""
    return None if offset is None else START + timedelta(days=offset)


def update(
    update_id, patient_id, recorded, record=None, kind="change", received=None
) -> dict:
    """Build an update feed row. ``recorded`` and ``received`` are day offsets from ``START``."""
    return {
        "update_id": update_id,
        "patient_id": patient_id,
        "update_kind": kind,
        "recorded_at": day(recorded),
        "received_at": day((recorded or 0) if received is None else received),
        **(record or {}),
    }


def delivery(
    file_id: int, text: str | None, name: str | None = None, delivered: float = 0
) -> dict:
    """Build a ``patient_files`` row. ``delivered`` is a day offset from ``START``."""
    return {
        "file_id": file_id,
        "file_name": name or f"file-{file_id}.csv",
        "delivered_at": day(delivered),
        "csv_text": text,
    }


def csv_text(*rows: dict) -> str:
    """Format patient rows as CSV with the standard header. Values are not quoted or escaped."""
    return "\n".join(
        [HEADER, *(",".join(value or "" for value in row.values()) for row in rows)]
    )


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the named input table's schema."""
    columns = (column.split() for column in SCHEMAS[name].split(","))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    return pa.Table.from_pylist(list(rows), schema)


def make_input_df(
    spark: SparkSession, name: str, rows: Iterable[dict], typed: bool = True
) -> DataFrame:
    """Build a DataFrame for the named input table. If ``typed``, cast it as its loader does."""
    raw_df = spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name])
    layouts = {
        "patients": PATIENTS,
        "patient_updates": PATIENTS,
        "disease_groups": DISEASE_GROUPS,
    }
    return layouts[name].typed(raw_df) if typed and name in layouts else raw_df


def write_data_folder(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_row_groups(
    folder: Path, patients: Iterable[dict], row_group_size: int
) -> int:
    """Write patients in row groups of ``row_group_size`` rows; return the mean bytes per group."""
    path = folder / "patients.parquet"
    pq.write_table(
        arrow_table("patients", patients), path, row_group_size=row_group_size
    )
    return path.stat().st_size // pq.read_metadata(path).num_row_groups


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in an embedded DuckDB with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(expand(sql))


@cache
def people(data_dir: str) -> list[tuple]:
    """Return patients enriched with age, age group and cohort membership, computed in DuckDB."""
    enriched = run_sql(data_dir, "{{enriched_patients}}")
    return list(map(namedtuple("Person", enriched.columns)._make, enriched.fetchall()))


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Collect metrics for the Spark jobs run in the block. The counter is populated on exit.

    ``read``, ``written`` and ``shuffled`` are row counts, and ``shuffle_bytes`` is the shuffle
    write size. ``task_rows`` is the maximum number of input plus shuffle rows read by one task.
    """
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty(120_000)
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            read=stage.inputRecords(),
            written=stage.outputRecords(),
            shuffled=stage.shuffleWriteRecords(),
            shuffle_bytes=stage.shuffleWriteBytes(),
        )
        tasks = jvm_sc.statusStore().taskList(
            stage_id, stage.attemptId(), max(stage.numTasks(), 1)
        )
        task_metrics = (tasks.apply(i).taskMetrics() for i in range(tasks.size()))
        for task in (option.get() for option in task_metrics if option.isDefined()):
            num_rows = (
                task.inputMetrics().recordsRead()
                + task.shuffleReadMetrics().recordsRead()
            )
            metrics["task_rows"] = max(metrics["task_rows"], num_rows)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Sequence[tuple], expected: Sequence[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        rows_match = len(row) == len(expected_row) and all(
            map(_same_value, row, expected_row)
        )
        assert rows_match, f"{row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the SQL query result."""
    expected = run_sql(data_dir, sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(df, expected.fetchall())


def _same_value(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]
