"""Derive ages, age groups and birth years from birth date strings."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseload.functions.parsing import quoted

# The reporting year, and the ages at which a new age group starts.
AS_OF_YEAR = 2025
AGE_BIN_EDGES = (20, 40, 60, 80)

MAX_PLAUSIBLE_AGE = 120


def age(birth_date: str = "birth_date", as_of_year: int = AS_OF_YEAR) -> Column:
    """Return ``as_of_year`` minus the integer before the date's first ``-``, or null if absent.

    Month and day are ignored and nothing is validated, so a future year gives a negative age.
    """
    year_sql = f"try_cast(substring_index({quoted(birth_date)}, '-', 1) AS INT)"
    return F.expr(f"{as_of_year:d} - {year_sql}")


def parse_year_prefix(birth_date: str = "birth_date") -> Column:
    """Parse the date's first four characters as a number, used as the forecast time axis.

    Unlike :func:`age`, this parses ``1980/05/17`` and ``19800517`` as 1980.
    """
    return F.expr(f"try_cast(substring({quoted(birth_date)}, 1, 4) AS DOUBLE)")


def age_group_labels(edges: Sequence[int] = AGE_BIN_EDGES) -> list[str]:
    """Return the labels of the age groups defined by ``edges``, youngest first."""
    bins = list(pairwise([0, *edges]))
    if not bins or any(low >= high for low, high in bins):
        raise ValueError(f"age edges must be positive and rising, got {list(edges)}")
    return [f"{low:d}-{high - 1:d}" for low, high in bins] + [f"{edges[-1]:d}+"]


def age_group(age_column: str = "age", edges: Sequence[int] = AGE_BIN_EDGES) -> Column:
    """Bin ages into age groups. Negative ages fall in the first group; nulls stay null."""
    age_sql = quoted(age_column)
    *bounded_labels, last_label = age_group_labels(edges)
    when_clauses = " ".join(
        f"WHEN {age_sql} < {edge} THEN '{label}'"
        for edge, label in zip(edges, bounded_labels)
    )
    return F.expr(
        f"CASE {when_clauses} WHEN {age_sql} IS NOT NULL THEN '{last_label}' END"
    )
