"""Read CSV files by header name and write them without data loss."""

from __future__ import annotations

import csv
import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions.parsing import quoted
from caseload.session import clone_session
from caseload.sources.filesystem import first_row_per_partition
from caseload.sources.layouts import DISEASE_GROUPS, PATIENTS, Layout

# RFC 4180: quotes inside a field are doubled, and whitespace is part of the value.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Scan settings that assign exactly one whole file to each task.
_ONE_FILE_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": 1 << 38,
    "spark.sql.files.openCostInBytes": 1 << 38,
    "spark.sql.files.maxPartitionNum": (1 << 31) - 1,
}


def load_patients(spark: SparkSession, path: str, **csv_options) -> DataFrame:
    """Load the ten typed patient columns from a CSV file, folder or glob; see :func:`read_csv`."""
    return PATIENTS.typed(read_csv(spark, path, PATIENTS, **csv_options))


def load_disease_groups(spark: SparkSession, path: str, **csv_options) -> DataFrame:
    """Load the five typed columns of the cause list from CSV; see :func:`read_csv`."""
    return DISEASE_GROUPS.typed(read_csv(spark, path, DISEASE_GROUPS, **csv_options))


def read_csv(
    spark: SparkSession, path: str, layout: Layout, escape: str = '"'
) -> DataFrame:
    """Read the columns of ``layout`` as strings, resolving them against each file's own header.

    By default Spark applies one file's header to all files, which misaligns columns when their
    order differs. Extra columns are dropped and empty strings become null. A missing required
    column raises :class:`~caseload.sources.layouts.ColumnError` before any data row is read.
    ``escape`` is the escape character for quotes inside a field; Spark's default is a backslash.
    """
    path = str(path)
    by_header = _read_header_lines(spark, path).groupBy("line")
    sample_files = dict(by_header.agg(F.min("file")).collect()) or {"": path}
    # Read each header layout separately. The collected lists are no larger than Spark's file index.
    files = (
        dict(by_header.agg(F.collect_list("file")).collect())
        if len(sample_files) > 1
        else {}
    )
    dfs = []
    for line, sample_file in sorted(sample_files.items()):
        header = next(csv.reader([line]))
        positions = layout.locate(header, unquote(sample_file))
        names = [
            quoted(name) if i in positions else f"_{i}" for i, name in enumerate(header)
        ]
        reader = spark.read.schema(", ".join(f"{name} STRING" for name in names))
        paths = (
            sorted(_escape_glob(unquote(file)) for file in files[line])
            if files
            else [path]
        )
        df = reader.options(**_CSV_OPTIONS).csv(paths, escape=escape)
        dfs.append(df.selectExpr(*(names[i] for i in positions)).toDF(*layout.headers))
    return reduce(DataFrame.union, dfs)


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write ``df`` to a new folder of CSV files with headers.

    Each CR or LF inside a value is replaced with a space. Keeping one record per line lets readers
    split the files across tasks.
    """
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    replacements = {
        name: F.expr(f"replace(replace({quoted(name)}, chr(13), ' '), chr(10), ' ')")
        for name in string_columns
    }
    df.withColumns(replacements).write.csv(
        str(path), compression=compression, **_CSV_OPTIONS
    )


def _read_header_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return each ``file`` with the first ``line`` that Spark's CSV reader considers non-blank.

    Each file is read by its own task, which stops at that line.
    """
    lines_df = clone_session(spark, _ONE_FILE_PER_TASK).read.text(path)
    non_blank_df = lines_df.filter(
        r"_metadata.file_block_start = 0 AND value RLIKE r'[^\x00-\x20]'"
    )
    return first_row_per_partition(
        non_blank_df.selectExpr("_metadata.file_path AS file", "value AS line")
    )


def _escape_glob(file: str) -> str:
    """Escape glob metacharacters so Spark treats the file path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file)
