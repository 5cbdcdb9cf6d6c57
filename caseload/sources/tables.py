"""Readers for the input tables in a data folder.

A data folder stores each table as a file or folder named ``<name>.parquet``. ``patients`` and
``disease_groups`` may instead be CSV with a header, named ``<name>.csv``. When only patients are
needed, any path that is not a data folder is treated as patient CSV input: a file with any name
(optionally compressed), a folder of part files or a glob.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caseload.sources.csv_files import read_csv
from caseload.sources.filesystem import (
    Folder,
    list_input_files,
    read_parquet_column_names,
)
from caseload.sources.layouts import DISEASE_GROUPS, PATIENTS, ColumnError

SCHEMAS = {
    "patients": PATIENTS.raw_schema,
    "disease_groups": DISEASE_GROUPS.raw_schema,
    "patient_files": (
        "file_id BIGINT, file_name STRING, delivered_at TIMESTAMP_NTZ, csv_text STRING"
    ),
    "patient_updates": (
        "update_id BIGINT, patient_id BIGINT, update_kind STRING, recorded_at TIMESTAMP_NTZ,"
        f" received_at TIMESTAMP_NTZ, {PATIENTS.raw_schema}"
    ),
    "disease_catalog": "disease_id BIGINT, subgrp_id STRING, disease_name STRING",
    "subgroup_costs": "subgrp_id STRING, group_name STRING, cost INT, group_ids STRING",
}
_CSV_LAYOUTS = {"patients": PATIENTS, "disease_groups": DISEASE_GROUPS}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` with its raw source values."""
    folder = Folder(spark, data_dir)
    if name == "patients" and not _is_data_folder(folder):
        return read_csv(spark, folder.path, PATIENTS)
    if (
        name in _CSV_LAYOUTS
        and not folder.has(f"{name}.parquet")
        and folder.has(f"{name}.csv")
    ):
        return read_csv(spark, f"{folder.path}/{name}.csv", _CSV_LAYOUTS[name])
    return read_parquet(spark, f"{folder.path}/{name}.parquet", SCHEMAS[name])


def _is_data_folder(folder: Folder) -> bool:
    paths = [
        *(f"{name}.parquet" for name in SCHEMAS),
        *(f"{name}.csv" for name in _CSV_LAYOUTS),
    ]
    return any(map(folder.has, paths))


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet with an explicit schema, raising an error if a column is missing.

    Spark would silently fill a missing column with nulls. Checking one footer gives the same
    information that schema inference uses, without launching a Spark job.
    """
    df = spark.read.schema(schema).parquet(str(path))
    files = list_input_files(df, 1)
    if not files:
        return df
    file_columns = {
        column.lower() for column in read_parquet_column_names(spark, files[0])
    }
    non_file_columns = [column for column in df.columns if column not in file_columns]
    missing = [column for column in non_file_columns if f"/{column}=" not in files[0]]
    if missing:
        raise ColumnError(f"{path} lacks required columns: {', '.join(missing)}")
    # Spark puts partition columns last, so restore the declared column order.
    return df.select(*StructType.fromDDL(schema).names) if non_file_columns else df


def patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed patients table. There is no patient ID; each row represents one patient."""
    return PATIENTS.typed(read_table(spark, data_dir, "patients"))


def disease_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed cause list: one row per disease and cause, with its literature weight."""
    return DISEASE_GROUPS.typed(read_table(spark, data_dir, "disease_groups"))


def patient_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the registry's change feed (inserts, updates, deletes) with typed patient columns."""
    return PATIENTS.typed(read_table(spark, data_dir, "patient_updates"))
