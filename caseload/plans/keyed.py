"""Keyed state tables that support small-batch lookups without a full scan.

Keys are hashed into buckets, and rows are stored sorted by bucket. Parquet keeps min/max statistics
for each page and row group, so filtering on a batch's buckets skips unrelated data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.sources.store import TableStore

NUM_BUCKETS = 4096
_BUCKET_COLUMN = "key_slot"


def append_keyed(
    store: TableStore,
    table: str,
    df: DataFrame,
    key: str,
    compact: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Append via :meth:`TableStore.append`, bucketing rows by ``key`` for :func:`lookup_by_key`."""

    def cluster_by_bucket(df: DataFrame) -> DataFrame:
        bucketed = df.withColumn(_BUCKET_COLUMN, _hash_bucket(key))
        return bucketed.hint("rebalance", _BUCKET_COLUMN).sortWithinPartitions(
            _BUCKET_COLUMN, key
        )

    return store.append(
        table, cluster_by_bucket(df), lambda df: cluster_by_bucket(compact(df))
    ).drop(_BUCKET_COLUMN)


def lookup_by_key(
    store: TableStore, table: str, lookup_keys: DataFrame, key: str
) -> DataFrame:
    """Return the stored rows whose ``key`` appears in ``lookup_keys``.

    At most ``NUM_BUCKETS`` bucket IDs are collected to the driver.
    """
    bucket_ids = ",".join(
        map(str, lookup_keys.agg(F.collect_set(_hash_bucket(key))).first()[0])
    )
    candidates = store.read(table).filter(
        f"{_BUCKET_COLUMN} IN ({bucket_ids or 'NULL'})"
    )
    return candidates.join(lookup_keys.select(key).distinct(), key, "semi").drop(
        _BUCKET_COLUMN
    )


def _hash_bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), NUM_BUCKETS).cast("int")
