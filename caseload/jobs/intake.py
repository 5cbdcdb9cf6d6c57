"""Ingest patient files from clinics, save the reports and reconcile row counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.jobs.reports import Study, save_reports
from caseload.operators.quality import with_quality_issues
from caseload.plans.concurrency import run_concurrently
from caseload.plans.grouping import with_group_aggregates
from caseload.plans.scratch import materialize
from caseload.sources.deliveries import check_patient_files, load_raw_patient_rows
from caseload.sources.layouts import PATIENTS
from caseload.sources.store import TableStore


def run_intake_pipeline(
    files_df: DataFrame, disease_groups: DataFrame, store: TableStore, **study_options
) -> DataFrame:
    """Validate delivered files, publish their valid rows and run the eight reports on those rows.

    For each file name, the latest accepted delivery is *current* and earlier accepted ones are
    *replaced*. One commit publishes ``files`` with each file's ``status``, ``quarantine`` with the
    current rows that have ``problems``, ``patients`` with the remaining current rows, and the
    reports. Returns the result of :func:`summarize_intake`.
    """
    with store.commit():
        delivery_times_df = files_df.select("file_id", "delivered_at")
        file_checks_df = materialize(
            check_patient_files(files_df).join(delivery_times_df, "file_id")
        )
        store.publish("files", _with_status(file_checks_df))
        current_files_df = (
            store.read("files").filter("status = 'current'").select("file_id")
        )
        raw_df = load_raw_patient_rows(files_df).join(
            materialize(current_files_df), "file_id"
        )
        checked_df = materialize(with_quality_issues(raw_df))
        valid_df = PATIENTS.typed(checked_df.filter("problems = ''").drop("problems"))
        run_concurrently(
            store.spark,
            lambda: store.publish("patients", valid_df),
            lambda: store.publish("quarantine", checked_df.filter("problems != ''")),
        )
        save_reports(
            Study(store.read("patients"), disease_groups, **study_options), store
        )
    return summarize_intake(store)


def summarize_intake(store: TableStore) -> DataFrame:
    """Return a ``row_count`` per ``item``, where an item is an intake outcome or a report."""
    line_count_sql = "coalesce(sum(data_lines), 0)"
    outcomes = {
        "rejected": (store.read("files").filter("status = 'rejected'"), line_count_sql),
        "replaced": (store.read("files").filter("status = 'replaced'"), line_count_sql),
        "quarantined": (store.read("quarantine"), "count(*)"),
        "published": (store.read("patients"), "count(*)"),
    }
    reports_df = store.read("status").join(store.read("coverage"), "report")
    return reduce(
        DataFrame.union,
        (
            df.selectExpr(repr(item), "NULL", count_sql)
            for item, (df, count_sql) in outcomes.items()
        ),
        reports_df.selectExpr("report AS item", "disease", "row_count"),
    )


def _with_status(file_checks_df: DataFrame) -> DataFrame:
    version_sql = "struct(delivered_at, file_id)"
    status_sql = f"""CASE WHEN NOT accepted THEN 'rejected'
        WHEN {version_sql} = latest THEN 'current' ELSE 'replaced' END"""
    latest_version = F.expr(f"max({version_sql}) FILTER (WHERE accepted)")
    with_latest_df = with_group_aggregates(
        file_checks_df, "file_name", latest=latest_version
    )
    return with_latest_df.withColumn("status", F.expr(status_sql)).drop(
        "latest", "accepted"
    )
