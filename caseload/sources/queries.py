"""Query entry points for reading delivered files from a data folder.

Each function reads its tables from ``data_dir`` (see :mod:`caseload.sources.tables`) and delegates
to the corresponding function in :mod:`caseload.sources.deliveries`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseload.sources import deliveries, tables


def load_patient_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed patient rows from all accepted files."""
    return deliveries.load_patient_files(_files(spark, data_dir))


def check_patient_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's validation result and its counts of data, short and long lines."""
    return deliveries.check_patient_files(_files(spark, data_dir))


def rejected_patient_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected files with their missing or duplicate header columns."""
    return deliveries.rejected_files(_files(spark, data_dir))


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "patient_files")
