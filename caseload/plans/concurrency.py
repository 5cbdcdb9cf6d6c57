"""Improve cluster utilization by repartitioning CPU-heavy work and running actions concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

T = TypeVar("T")


def parallelism(spark: SparkSession) -> int:
    """Return a task count that uses every core, allowing for scale-up under dynamic allocation."""
    num_cores = spark.sparkContext.defaultParallelism
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return max(num_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return num_cores


def repartition_across_cores(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` across all cores, for data that is small but expensive to process.

    An explicit partition count prevents AQE from coalescing the small partitions.
    """
    return df.repartition(parallelism(df.sparkSession), *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run the actions concurrently so that small stages do not leave the cluster idle.

    Each action inherits the caller's job group and scheduler pool. Waits for all actions to finish,
    then returns their results in order or raises the first error.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
