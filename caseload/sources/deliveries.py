"""Parse patient CSV files delivered by clinics: one table row per file, each with its own layout.

``files_df`` has a ``file_id`` and the file contents in ``csv_text``. Lines end in LF or CRLF, a
leading byte order mark is dropped, and lines containing only spaces are skipped. The first
remaining line is the header. A file is *accepted* if its header contains each patient column
exactly once, in any order or case. Headers are parsed once per file, and all parsing uses built-in
functions. Each file is read once and parsed without a shuffle. Because a file is stored as a single
value, Spark's 2 GB limit applies.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.sources.layouts import PATIENTS

# Matches a comma and the next field: quoted, possibly with commas (group 1), or unquoted (group 2).
_FIELD_PATTERN = r'\G,(?:"([^"]*+(?:""[^"]*+)*+)"(?=,|\z)|([^,]*))'


def load_patient_files(files_df: DataFrame) -> DataFrame:
    """Parse accepted files into rows of ``file_id``, ``line_no`` and the typed patient columns.

    ``line_no`` is the 1-based physical line number. Empty and missing fields are null, and extra
    fields are dropped. Rejected files are silently skipped; see :func:`rejected_files`.
    """
    return PATIENTS.typed(load_raw_patient_rows(files_df))


def load_raw_patient_rows(files_df: DataFrame) -> DataFrame:
    """Like :func:`load_patient_files`, but keep the source column names and raw string values."""
    lines_df = _explode_lines(files_df, "accepted", ["positions"]).filter("is_data")
    value_exprs = [
        f"nullif(get(fields, positions[{i}]), '') AS {header}"
        for i, header in enumerate(PATIENTS.headers)
    ]
    fields_df = lines_df.selectExpr("*", f"{_split_fields_sql('line')} AS fields")
    return fields_df.selectExpr("file_id", "line_no", *value_exprs)


def check_patient_files(files_df: DataFrame) -> DataFrame:
    """Validate each file's header and count its data lines and those with too few or many fields."""
    status_columns = ["file_name", "accepted", "bad_columns"]
    return (
        _explode_lines(files_df, "true", [*status_columns, "width"])
        .selectExpr(
            "*",
            f"if(is_data, size({_split_fields_sql('line')}) - width, NULL) AS surplus",
        )
        .groupBy("file_id", *status_columns)
        .agg(
            F.expr("count(surplus) AS data_lines"),
            F.expr("count_if(surplus < 0) AS short_lines"),
            F.expr("count_if(surplus > 0) AS long_lines"),
        )
    )


def check_headers(files_df: DataFrame) -> DataFrame:
    """Replace ``csv_text`` with ``accepted`` and ``bad_columns`` (missing or duplicate columns)."""
    metadata_columns = [column for column in files_df.columns if column != "csv_text"]
    return _with_header_metadata(files_df).select(
        *metadata_columns, "accepted", "bad_columns"
    )


def rejected_files(files_df: DataFrame) -> DataFrame:
    """Return the files that :func:`load_patient_files` skips, with their ``bad_columns``."""
    return check_headers(files_df).filter("NOT accepted").drop("accepted")


def _split_fields_sql(line: str) -> str:
    """Build SQL to split a line into fields. LF is a safe interim delimiter, as no line has one."""
    delimited = f"substring(regexp_replace(concat(',', {line}), r'{_FIELD_PATTERN}', '\\n$1$2'), 2)"
    unquoted = f"""split(replace({delimited}, '""', '"'), '\\n')"""
    return f"""if(contains({line}, '"'), {unquoted}, split({line}, ','))"""


def _with_header_metadata(files_df: DataFrame) -> DataFrame:
    """Add the header's line number, field count, column positions and validation result."""
    pattern = r"r'\A\x{FEFF}?+((?: *\r?\n)*+)([^\n]*?)(?:\r?\n|\z)'"
    skipped, header = (
        f"regexp_extract(coalesce(csv_text, ''), {pattern}, {n})" for n in (1, 2)
    )
    lowercase_header = f"translate({header}, '{ascii_uppercase}', '{ascii_lowercase}')"
    aliases = " ".join(
        f"WHEN '{field.alias.lower()}' THEN '{field.header}'"
        for field in PATIENTS.fields
        if field.alias
    )
    required = f"array({', '.join(map(repr, PATIENTS.headers))})"
    bad_columns = f"filter({required}, name -> size(array_remove(names, name)) != size(names) - 1)"
    # Filters are not pushed down through a generator, so they cannot cause repeated header parsing.
    metadata_expr = f"""inline(array(struct(
        size(split({skipped}, '\\n')) AS header_no,
        size(names) AS width,
        transform({required}, name -> int(array_position(names, name)) - 1) AS positions,
        size(bad) = 0 AS accepted,
        array_join(sort_array(bad), ',') AS bad_columns)))"""
    return (
        files_df.selectExpr("*", f"{lowercase_header} AS head")
        .selectExpr(
            "*",
            f"transform({_split_fields_sql('head')}, name -> CASE name {aliases} ELSE name END) AS names",
        )
        .selectExpr("*", f"{bad_columns} AS bad")
        .select(*files_df.columns, F.expr(metadata_expr))
    )


def _explode_lines(
    files_df: DataFrame, condition: str, extra_columns: list[str]
) -> DataFrame:
    """Explode files matching ``condition`` into lines; other files get one row with a null line."""
    with_header_df = _with_header_metadata(files_df)
    lines = rf"if({condition}, split(replace(csv_text, '\r\n', '\n'), '\n'), NULL)"
    columns = [
        "file_id",
        "header_no",
        *extra_columns,
        f"posexplode_outer({lines}) AS (offset, line)",
    ]
    return with_header_df.selectExpr(*columns).selectExpr(
        "file_id",
        *extra_columns,
        "offset + 1 AS line_no",
        "line",
        "coalesce(offset >= header_no AND trim(line) != '', false) AS is_data",
    )
