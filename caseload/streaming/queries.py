"""Replay the streaming jobs over the historical data in a data folder.

Each function reads its tables from ``data_dir`` (see :mod:`caseload.sources.tables`), feeds them to
the job in ``batches`` batches, restarting it between batches, and returns the job's final result.
If ``output`` is set, all of the job's tables are persisted there.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from caseload.jobs.backfill import NUM_BATCHES, batches_by_hash, batches_by_time
from caseload.operators.causes import CAUSE_KEYS
from caseload.operators.risk import SEGMENT_KEYS
from caseload.plans.concurrency import parallelism
from caseload.sources import tables
from caseload.sources.layouts import PATIENTS
from caseload.streaming import cases, files, rankings, risk
from caseload.streaming.sink import replay

_RISK_COLUMNS = ["disease", "smoking_status", "bmi", "comorbidity"]


def stream_patient_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Replay file deliveries and return the ingestion summary for each file."""
    patient_files = tables.read_table(spark, data_dir, "patient_files")
    input_batches = batches_by_time(patient_files, "delivered_at", batches)
    return files.delivery_summary(
        replay(spark, input_batches, files.start_patient_files, output)
    )


def stream_top_diseases(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Replay patient rows and return the final disease ranking."""
    input_batches = _patient_batches(spark, data_dir, ["disease"], **options)
    return replay(spark, input_batches, rankings.start_top_diseases, output).read(
        "top_diseases"
    )


def stream_cause_contributions(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Replay patient rows and return the final cause contribution report."""
    disease_groups = tables.disease_groups(spark, data_dir)
    start_query = partial(
        rankings.start_cause_contributions, disease_groups=disease_groups
    )
    input_batches = _patient_batches(spark, data_dir, CAUSE_KEYS, **options)
    return replay(spark, input_batches, start_query, output).read("cause_contributions")


def stream_high_risk_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Replay patient updates and return all high-risk alerts raised."""
    input_batches = _update_batches(spark, data_dir, batches, _RISK_COLUMNS)
    return replay(spark, input_batches, risk.start_high_risk_alerts, output).read(
        "alerts"
    )


def stream_current_high_risk_segments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Replay patient updates and return the final high-risk segments."""
    input_batches = _update_batches(
        spark, data_dir, batches, [*_RISK_COLUMNS, *SEGMENT_KEYS]
    )
    return replay(
        spark, input_batches, risk.start_current_high_risk_segments, output
    ).read("segments")


def stream_daily_cases(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Replay patient updates and return on-time case counts per day and disease."""
    input_batches = _update_batches(spark, data_dir, batches, _RISK_COLUMNS)
    return replay(spark, input_batches, cases.start_daily_cases, output).read(
        "daily_cases"
    )


def stream_case_surges(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Replay patient updates and return the weeks flagged as surges after the final batch."""
    input_batches = _update_batches(spark, data_dir, batches, ["disease"])
    return replay(spark, input_batches, cases.start_case_surges, output).read("surges")


def _patient_batches(
    spark: SparkSession,
    data_dir: str,
    columns: list[str],
    batches: int = NUM_BATCHES,
    state_partitions: int | None = None,
) -> list[DataFrame]:
    """Split patients into batches for a stream with ``state_partitions`` (default: one per core)."""
    session = rankings.with_state_partitions(
        spark, state_partitions or parallelism(spark)
    )
    patients = tables.patients(session, data_dir)
    return [
        batch.select(*columns)
        for batch in batches_by_hash(patients, "birth_date", batches)
    ]


def _update_batches(
    spark: SparkSession, data_dir: str, count: int, columns: list[str]
) -> list[DataFrame]:
    updates = tables.patient_updates(spark, data_dir).drop(
        *set(PATIENTS.names) - set(columns)
    )
    return batches_by_time(updates, "received_at", count)
