"""SparkSession factories. Operators use the caller's session rather than creating their own."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression costs more than most small stages.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Optimize skewed joins even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(settings: Mapping[str, object] | None = None) -> SparkSession:
    """Get or create a session on the ``spark-submit`` master, applying any extra ``settings``."""
    merged_settings = {**_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("caseload")
        .config(map=merged_settings)
        .getOrCreate()
    )


def build_local_session(
    cores: int, settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a local session with one shuffle partition per core."""
    local_settings = {
        "spark.master": f"local[{cores:d}]",
        "spark.sql.shuffle.partitions": cores,
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session({**local_settings, **(settings or {})})


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Copy the config of ``spark`` to a new session and apply ``settings`` to that session only."""
    new_session = spark.newSession()
    runtime_settings = spark.conf.getAll.items() - new_session.conf.getAll.items()
    for key, value in [*runtime_settings, *settings.items()]:
        new_session.conf.set(key, value)
    return new_session
