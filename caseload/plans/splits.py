"""Small input splits for tasks that hold their entire input in memory.

Spark sizes splits by bytes on disk. Rows of short strings take about 30 times as much space in a
sort or hash table as in a Parquet file, so a default-sized split would spill.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from caseload.sources.filesystem import get_conf_bytes

_SPLIT_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_settings_lock = threading.RLock()


@contextmanager
def small_splits(spark: SparkSession, split_bytes: int) -> Iterator[None]:
    """Temporarily cap the input split size at ``split_bytes``, keeping a lower session limit.

    Spark never splits a Parquet row group or a gzip file, regardless of size.
    """
    if split_bytes < 1:
        raise ValueError(f"split_bytes must be at least 1, got {split_bytes}")
    with _settings_lock:
        current_bytes = get_conf_bytes(spark, _SPLIT_BYTES_KEY)
        target_bytes = min(split_bytes, current_bytes)
        # Scale the file open cost proportionally so small files are still packed into one task.
        open_cost = (
            get_conf_bytes(spark, _OPEN_COST_KEY) * target_bytes // current_bytes
        )
        with temporary_settings(
            spark, {_SPLIT_BYTES_KEY: target_bytes, _OPEN_COST_KEY: open_cost}
        ):
            yield


@contextmanager
def partition_per_split(rows: DataFrame) -> Iterator[None]:
    """Temporarily use at least one shuffle partition per input split of ``rows``.

    A higher session setting is kept. Adaptive query execution coalesces small partitions.
    """
    spark = rows.sparkSession
    with _settings_lock:
        num_partitions = spark.conf.get(
            _SHUFFLE_PARTITIONS_KEY, spark.conf.get("spark.sql.shuffle.partitions")
        )
        # Use a new DataFrame, since ``rows`` would retain a plan built under different settings.
        num_splits = rows.select("*").rdd.getNumPartitions()
        with temporary_settings(
            spark, {_SHUFFLE_PARTITIONS_KEY: max(num_splits, int(num_partitions))}
        ):
            yield


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings and restore them on exit. A lock serializes concurrent callers."""
    with _settings_lock:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
