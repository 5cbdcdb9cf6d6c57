"""Split historical data into batches to backfill an incremental job's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.parsing import quoted

NUM_BATCHES = 3


def batches_by_time(
    rows: DataFrame, column: str, count: int = NUM_BATCHES
) -> list[DataFrame]:
    """Split rows into ``count`` consecutive time ranges with roughly equal row counts.

    Rows with a null timestamp go in the first batch.
    """
    time_sql = quoted(column)
    dtype = dict(rows.dtypes)[column]
    quantiles = ", ".join(str(i / count) for i in range(1, count + 1))
    bounds_df = rows.selectExpr(
        f"CAST(percentile_approx({time_sql}, array({quantiles}), 100) AS ARRAY<STRING>)"
    )
    predicates = [
        f"{time_sql} > CAST('{bound}' AS {dtype})"
        for bound in (bounds_df.first()[0] or [])[:-1]
    ]
    return [
        rows.filter(f"{after_start} AND ({time_sql} IS NULL OR NOT {after_end})")
        for after_start, after_end in zip(["true", *predicates], [*predicates, "false"])
    ]


def batches_by_hash(
    rows: DataFrame, column: str, count: int = NUM_BATCHES
) -> list[DataFrame]:
    """Split rows into ``count`` batches by a hash of ``column``, for data without a timestamp."""
    batch_id = F.pmod(F.hash(column), F.lit(count))
    return [rows.filter(batch_id == i) for i in range(count)]
