"""Incrementally update stored counts by merging deltas."""

from __future__ import annotations

from pyspark.sql import DataFrame

from caseload.plans.grouping import sum_by
from caseload.sources.store import TableStore


def merge_counts(
    store: TableStore, table: str, deltas: DataFrame, keys: list[str]
) -> DataFrame:
    """Add ``deltas`` to the stored counts by ``keys``, dropping rows whose counts are all zero."""
    count_columns = [column for column in deltas.columns if column not in keys]
    if table in store:
        deltas = store.read(table).unionByName(deltas)
    any_nonzero = " OR ".join(f"{column} != 0" for column in count_columns)
    return store.replace(
        table, sum_by(deltas, keys, *count_columns).filter(any_nonzero)
    )
