"""Per-group counts, totals and top-k selection.

These helpers rely on Spark's partial aggregation before the shuffle, so a skewed group shuffles one
row per task rather than one per patient.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions.parsing import quoted

# Marks a pre-aggregated table. The value is the number of identical rows that each row represents.
ROW_WEIGHT_COLUMN = "_tally"


def row_weight_sql(rows: DataFrame) -> str:
    """Return the SQL expression for a row's weight: ``ROW_WEIGHT_COLUMN`` if present, else 1."""
    return ROW_WEIGHT_COLUMN if ROW_WEIGHT_COLUMN in rows.columns else "1L"


def count_by(
    rows: DataFrame, *keys: str, name: str = "patient_count", having: str | None = None
) -> DataFrame:
    """Count rows by ``keys``, including null keys, weighted by ``ROW_WEIGHT_COLUMN`` if present.

    ``having`` filters groups by a predicate on their keys. Use it for keys parsed from text: Spark
    would push a plain filter down below the parsing and re-parse each row for every comparison.
    """
    count_sql = (
        f"coalesce(sum({ROW_WEIGHT_COLUMN}), 0)"
        if ROW_WEIGHT_COLUMN in rows.columns
        else "count(*)"
    )
    if having is None:
        return rows.groupBy(*keys).agg(F.expr(f"{count_sql} AS {quoted(name)}"))
    conditional_count = F.expr(f"if({having}, {count_sql}, NULL) AS {quoted(name)}")
    return rows.groupBy(*keys).agg(conditional_count).dropna(subset=[name])


def sum_by(
    rows: DataFrame, keys: Sequence[str], *columns: str, **aliases: str
) -> DataFrame:
    """Sum by ``keys``. ``columns`` keep their names; ``aliases`` maps output to source columns."""
    sources = {column: column for column in columns} | aliases
    sums = (
        F.expr(f"sum({quoted(source)}) AS {quoted(name)}")
        for name, source in sources.items()
    )
    return rows.groupBy(*keys).agg(*sums)


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: str = "true",
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns of ``left``.

    ``where`` is an additional join condition.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    keys_equal = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_aliases.items()
    )
    join_condition = F.expr(f"{keys_equal} AND ({where})")
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def with_total(
    counts: DataFrame,
    keys: Sequence[str] = (),
    value: str = "patient_count",
    name: str = "total_patients",
) -> DataFrame:
    """Add a column with the sum of ``value`` per ``keys``, or the grand total if there are no keys.

    A window would shuffle each entire group to a single task. Re-aggregating shuffles one value per
    group, and Spark reuses the same exchange for both reads of ``counts``.
    """
    totals = sum_by(counts, keys, **{name: value})
    return (
        null_safe_join(counts, totals, keys)
        if keys
        else counts.withColumn(name, totals.scalar())
    )


def aggregate_by_key(rows: DataFrame, key: str, **values: Column) -> DataFrame:
    """Compute the aggregates in ``values`` per ``key``, for joining back to rows with hot keys.

    Spark splits a skewed join only if both sides come directly from a shuffle. Returning the key
    as an aggregate of itself hides the output partitioning, forcing a shuffle of this small result.
    """
    agg_exprs = (
        value.alias(name) for name, value in {key: F.first(key), **values}.items()
    )
    return rows.groupBy(F.col(key).alias("_group")).agg(*agg_exprs).drop("_group")


def with_group_aggregates(rows: DataFrame, key: str, **values: Column) -> DataFrame:
    """Add per-``key`` aggregate columns without shuffling an entire group to a single task.

    Rows with a null key are dropped.
    """
    return rows.join(aggregate_by_key(rows, key, **values), key)


def most_frequent_first(
    label_col: str, count_col: str = "patient_count"
) -> list[Column]:
    """Return the standard ranking order: count descending, then label ascending with nulls last."""
    return [F.desc(count_col), F.asc_nulls_last(label_col)]


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based row number in ``rank_col``.

    Spark also applies the row number limit before the shuffle, so each task shuffles at most ``k``
    rows per group.
    """
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(f"{quoted(rank_col)} <= {k:d}")


def last_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row of each group when sorted by the ``order`` columns."""
    payload = ", ".join(quoted(column) for column in rows.columns if column not in keys)
    sort_key = ", ".join(map(quoted, order))
    last_row = F.expr(f"max_by(struct({payload}), struct({sort_key})) AS _last")
    return rows.groupBy(*keys).agg(last_row).select(*keys, "_last.*")
