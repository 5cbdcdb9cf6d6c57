"""Lenient parsers for string columns.

Malformed values become null and never fail a job, whether or not ANSI mode is enabled.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(column: str) -> str:
    """Quote a column name as an SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def to_double(column: str) -> Column:
    """Parse a signed decimal with optional exponent, NaN or Infinity, trimming whitespace."""
    return F.expr(f"try_cast({quoted(column)} AS DOUBLE)")


def to_int(column: str) -> Column:
    """Parse a signed decimal without an exponent as a 32-bit integer, truncating toward zero.

    A plain ``try_cast`` rejects the ``1.0`` that spreadsheets write for a count, which would
    silently exclude those patients from the high-risk group. Nearly all values are single digits,
    so they take a fast path that skips the regex.
    """
    column_sql = quoted(column)
    return F.expr(rf"""CASE
            WHEN octet_length({column_sql}) = 1 THEN try_cast({column_sql} AS INT)
            WHEN {column_sql} RLIKE r'^\s*[+-]?\d+(\.\d*)?\s*\z'
                THEN try_cast(substring_index({column_sql}, '.', 1) AS INT)
            WHEN {column_sql} RLIKE r'^\s*[+-]?\.\d+\s*\z' THEN 0
        END""")


def is_finite(column: str) -> Column:
    """Return whether a double is neither infinite nor NaN, which Spark orders above infinity."""
    return F.expr(f"abs({quoted(column)}) < double('Infinity')")


def split_distinct_items(column: Column | str) -> Column:
    """Split a comma-separated string into distinct, trimmed, non-empty items."""
    return F.array_distinct(F.array_remove(F.split(F.trim(column), " *, *"), ""))


def fingerprint(expressions: Iterable[str]) -> Column:
    """Return a 128-bit hash of the given SQL expressions.

    ``xxhash64`` skips nulls, so null flags are included to distinguish (x, null) from (null, x).
    """
    hash_args = ", ".join(f"{expr}, {expr} IS NULL" for expr in expressions)
    return F.expr(
        f"named_struct('high', xxhash64({hash_args}), 'low', xxhash64(1, {hash_args}))"
    )
