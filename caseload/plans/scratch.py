"""Scratch storage for intermediate results in the cluster's shared checkpoint folder.

Unlike cached blocks and local folders, these files survive executor loss.
"""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from caseload.sources.filesystem import Folder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SCOPE_KEY = "caseload.scratch.scope"
_settings_lock = threading.Lock()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir``, until the application or the scope ends."""
    root = _get_scratch_root(spark)
    name = f"caseload-{uuid.uuid4().hex}"
    scope = spark.sparkContext.getLocalProperty(_SCOPE_KEY)
    return f"{scope}/{name}" if scope else Folder(spark, root).make_temporary(name)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context on exit. Required for long-running jobs."""
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_KEY)
    with Folder(spark, _get_scratch_root(spark)).temporary(
        f"caseload-{uuid.uuid4().hex}"
    ) as folder:
        sc.setLocalProperty(_SCOPE_KEY, folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_KEY, outer_scope)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back.

    This truncates the lineage and gives the planner accurate size statistics, so it can choose a
    broadcast join before the other side has been shuffled. Upstream shuffle files are cleaned up
    immediately instead of waiting for garbage collection.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    with _enable_shuffle_cleanup(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup, unless the session configures it explicitly."""
    with _settings_lock:
        was_unset = spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
        if was_unset:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_KEY)
