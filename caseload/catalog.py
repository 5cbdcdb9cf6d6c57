"""Catalog of the named queries that run on a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from caseload.jobs import queries as jobs
from caseload.models import queries as models
from caseload.operators import queries as operators
from caseload.sources import queries as sources
from caseload.streaming import queries as streaming


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public ``queries`` functions by name. Each takes ``(spark, data_dir)``."""
    return {
        name: function
        for module in (operators, models, sources, jobs, streaming)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
