"""Helpers for document tables, which must have a ``doc_id`` and a ``text`` column.

Both may contain nulls or duplicates, and additional columns are allowed. Results are joined back on
a composite key of ID and text hash, so rows with the same ID but different text remain distinct. A
column added by an operator overwrites any input column of the same name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key() -> Column:
    """Return the non-null join key ``doc``, which sorts by ``doc_id`` with nulls first."""
    text_hash = F.xxhash64("text").alias("version")
    return F.struct(F.col("doc_id").alias("id"), text_hash).alias("doc")


def sanitize_text(column: str = "text") -> Column:
    """Repair invalid UTF-8 and replace nulls with empty strings, for safe use in Python code."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias(column)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with an input column."""
    return f"_{uuid.uuid4().hex}"


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join ``results``, which must have one row per ``doc``, to the documents.

    Returns the joined DataFrame and the name of the struct column that holds the results. Semi and
    anti joins do not add this column.
    """
    key_col = temp_column_name()
    result_col = temp_column_name()
    keyed_df = results.select(
        F.col("doc").alias(key_col), F.struct("*").alias(result_col)
    )
    return (
        docs.join(keyed_df, document_key() == F.col(key_col), how).drop(key_col),
        result_col,
    )
