"""Batch jobs exposed as queries over a data directory.

Each function reads its input from ``data_dir`` (see :mod:`caseload.sources.tables`), writes its
tables under ``output`` and returns a result based on them. ``output`` defaults to a scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseload.jobs import intake, publishing, registry, report_counts
from caseload.jobs.backfill import NUM_BATCHES, batches_by_time
from caseload.operators import samples, sketches
from caseload.plans.scratch import create_scratch_folder
from caseload.sources import tables
from caseload.sources.store import TableStore


def publish_patients(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Publish the typed patient table and return summary counts per disease."""
    patients = tables.patients(spark, data_dir)
    store = _create_store(spark, output)
    return publishing.summarize_published(
        publishing.publish_patients(patients, store, **options)
    )


def validate_patients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split patients into clean and quarantine tables, and return the quarantined rows."""
    raw_patients = tables.read_table(spark, data_dir, "patients")
    return publishing.validate_patients(raw_patients, _create_store(spark, output))


def anonymize_patients(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Publish patient rows with locations and ages generalized to prevent re-identification."""
    patients = tables.patients(spark, data_dir)
    return publishing.anonymize_patients(
        patients, _create_store(spark, output), **options
    )


def link_orphan_updates(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Match updates that lack a patient ID to patients, and store the backfilled feed."""
    raw_updates = tables.read_table(spark, data_dir, "patient_updates")
    return publishing.link_orphan_updates(
        raw_updates, _create_store(spark, output), **options
    )


def merge_patient_updates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Merge all updates in batches, in arrival order, and return the current patients."""
    store = _create_store(spark, output)
    for batch_df in batches_by_time(
        tables.patient_updates(spark, data_dir), "received_at", batches
    ):
        registry.merge_patient_updates(batch_df, store)
    return registry.read_current_patients(store)


def refresh_report_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Process all patient files in batches, in delivery order, and return the stored counts."""
    files_df = tables.read_table(spark, data_dir, "patient_files")
    store = _create_store(spark, output)
    for batch_df in batches_by_time(files_df, "delivered_at", batches):
        report_counts.refresh_report_counts(batch_df, store)
    return store.read("counts")


def deliveries_to_reports(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Ingest delivered files, save the eight reports and return a row count reconciliation."""
    files_df = tables.read_table(spark, data_dir, "patient_files")
    disease_groups = tables.disease_groups(spark, data_dir)
    return intake.run_intake_pipeline(
        files_df, disease_groups, _create_store(spark, output), **options
    )


def approx_distinct_patients(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Store monthly sketches per disease and use them to estimate distinct patient counts."""
    sketches_df = sketches.monthly_patient_sketches(
        tables.patient_updates(spark, data_dir), **options
    )
    return sketches.estimate_distinct_patients(
        _save_and_reload(_create_store(spark, output), "patient_sketches", sketches_df)
    )


def sampled_age_group_prevalence(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Store a weighted sample stratified by disease and use it to estimate age group prevalence."""
    sample_df = samples.sample_each_disease(tables.patients(spark, data_dir), **options)
    return samples.estimate_age_group_prevalence(
        _save_and_reload(_create_store(spark, output), "sample", sample_df)
    )


def _create_store(spark: SparkSession, output: str | None) -> TableStore:
    return TableStore(spark, output or create_scratch_folder(spark))


def _save_and_reload(store: TableStore, table: str, rows: DataFrame) -> DataFrame:
    with store.commit():
        store.publish(table, rows)
    return store.read(table)
