"""Streaming ingestion of delivered patient files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caseload.functions.criteria import is_high_risk
from caseload.plans.concurrency import run_concurrently
from caseload.sources.deliveries import check_headers, load_patient_files
from caseload.sources.store import TableStore
from caseload.streaming.sink import start_store_sink


def start_patient_files(files: DataFrame, output: str, **trigger) -> StreamingQuery:
    """Append accepted files' rows to ``patients`` and all header check results to ``file_log``."""

    def process_batch(batch: DataFrame, store: TableStore) -> None:
        run_concurrently(
            store.spark,
            lambda: store.append("patients", load_patient_files(batch)),
            lambda: store.append("file_log", check_headers(batch)),
        )

    return start_store_sink(files, output, process_batch, **trigger)


def delivery_summary(store: TableStore) -> DataFrame:
    """Return each logged file's validation result and its stored and high-risk row counts."""
    row_counts = (
        store.read("patients")
        .groupBy("file_id")
        .agg(
            F.expr("count(*) AS stored_rows"),
            F.count_if(is_high_risk()).alias("high_risk_rows"),
        )
    )
    file_statuses = store.read("file_log").select("file_id", "accepted")
    return file_statuses.join(row_counts, "file_id", "left").fillna(
        0, ["stored_rows", "high_risk_rows"]
    )
