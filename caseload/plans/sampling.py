"""Exact-size stratified sampling, independent of the input's row order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions.parsing import fingerprint, quoted
from caseload.plans.concurrency import repartition_across_cores
from caseload.plans.grouping import count_by, null_safe_join
from caseload.plans.scratch import materialize
from caseload.sources.filesystem import list_input_files

# A stratum's cutoff falls outside its expected bounds with probability at most 2 * exp(-MARGIN).
MARGIN = 20.0

# Duplicates of a row are exploded in blocks of at most this size.
BLOCK_SIZE = 100_000


def stratified_sample(
    rows: DataFrame,
    strata: Sequence[str],
    quotas_df: DataFrame,
    seed: int,
    unique: bool = False,
    margin: float = MARGIN,
    block: int = BLOCK_SIZE,
) -> DataFrame:
    """Sample ``quota`` of each stratum's ``available`` rows, uniformly and without replacement.

    ``quotas_df`` holds the strata and those two counts, which are also included in the result. Each
    row gets a pseudo-random sort key (``_ticket``) from 0 to 1, and the lowest keys are selected.
    With high probability the cutoff is near ``quota / available``, so lower keys are accepted
    without sorting, higher keys are rejected, and only a waitlist of about ``sqrt(quota)`` rows is
    ranked (Meng, "Scalable Simple Random Sampling and Stratified Sampling", 2013). If a cutoff is
    out of bounds, sampling is retried with a wider ``margin``, which does not affect the result.

    Only rows with a low key are shuffled in full. Numbering duplicates requires shuffling every
    row's fingerprint; pass ``unique`` to skip that step if the input has no duplicates.
    """
    quotas_df = materialize(
        quotas_df.filter("quota > 0").select(*strata, "available", "quota")
    )
    quotas_df = quotas_df.withColumn("_stratum", fingerprint(map(quoted, strata)))
    hashed_df = rows.withColumn("_row", fingerprint(map(quoted, rows.columns)))
    duplicates_df = None if unique else _duplicate_blocks(hashed_df, strata, block)
    while True:
        delta = f"({margin}D + sqrt({margin}D * ({margin}D + 2 * quota)))"
        bounds_df = quotas_df.selectExpr(
            "*",
            f"(quota - {delta}) / available AS _low",
            f"(quota + {delta}) / available AS _high",
        )
        candidates_df = materialize(
            _select_sample_candidates(hashed_df, strata, bounds_df, duplicates_df, seed)
        )
        counts_df = candidates_df.groupBy(*strata).agg(
            F.expr("count_if(_ticket < _low) AS _taken"), F.expr("count(*) AS _listed")
        )
        failed_df = null_safe_join(
            quotas_df, counts_df, strata, "anti", "quota BETWEEN _taken AND _listed"
        )
        max_failed_size = failed_df.selectExpr("max(available)").first()[0]
        if max_failed_size is None:
            break
        if margin > max_failed_size:
            raise ValueError("a stratum has fewer rows than its quota")
        margin = 4 * margin + 1

    rank = F.row_number().over(
        Window.partitionBy(*strata).orderBy("_ticket", *rows.columns)
    )
    waitlist_df = candidates_df.filter("_ticket >= _low").withColumn("_place", rank)
    selected_df = null_safe_join(
        waitlist_df, counts_df, strata, "semi", "_taken + _place <= quota"
    )
    columns = [*rows.columns, "available", "quota"]
    return (
        candidates_df.filter("_ticket < _low")
        .select(*columns)
        .union(selected_df.select(*columns))
    )


def row_position(rows: DataFrame) -> Column:
    """Return a row identifier that distinguishes duplicates without a shuffle.

    Rows read directly from Parquet use their file and row index, which do not depend on how files
    are split across tasks. Other inputs fall back to ``monotonically_increasing_id``.
    """
    if all(file.endswith(".parquet") for file in list_input_files(rows, 1)):
        with suppress(AnalysisException):
            file = rows.metadataColumn("_metadata")
            return F.struct(file["file_name"], file["file_size"], file["row_index"])
    return F.monotonically_increasing_id()


def _duplicate_blocks(
    hashed_df: DataFrame, strata: Sequence[str], block: int
) -> DataFrame:
    """Group each row's second and later occurrences into blocks from ``_first`` to ``_last``."""
    keys_df = hashed_df.select(
        "_row", fingerprint(map(quoted, strata)).alias("_stratum")
    )
    return materialize(
        count_by(keys_df, "_row", "_stratum", name="_copies")
        .filter("_copies > 1")
        .selectExpr("*", f"explode(sequence(2L, _copies, {block:d})) AS _first")
        .selectExpr(
            "_row",
            "_stratum",
            "_first",
            f"least(_first + {block - 1:d}, _copies) AS _last",
        )
    )


def _select_sample_candidates(
    hashed_df: DataFrame,
    strata: Sequence[str],
    bounds_df: DataFrame,
    duplicates_df: DataFrame | None,
    seed: int,
) -> DataFrame:
    """Return the row occurrences whose random sort key is at most ``_high``.

    The key is a hash of the row's content and its occurrence number; without that number,
    duplicates would be selected or rejected together. The first occurrence's key can be computed
    from the row alone, so only the few later occurrences that qualify need a join for their content.
    """

    def filter_candidates(df: DataFrame) -> DataFrame:
        sort_key = F.expr(f"xxhash64({seed:d}, _row, _copy) / pow(2, 64) + 0.5")
        return df.withColumn("_ticket", sort_key).filter("_ticket <= _high")

    first_df = filter_candidates(
        null_safe_join(hashed_df, bounds_df, strata).withColumn(
            "_copy", F.lit(1).cast("long")
        )
    )
    if duplicates_df is None:
        return first_df
    blocks_df = repartition_across_cores(
        duplicates_df.join(bounds_df.drop(*strata), "_stratum"), "_row", "_first"
    )
    later_df = materialize(
        filter_candidates(
            blocks_df.withColumn("_copy", F.expr("explode(sequence(_first, _last))"))
        )
    )
    content_df = hashed_df.join(
        materialize(later_df.select("_row").distinct()), "_row", "semi"
    ).distinct()
    return first_df.distinct().union(
        later_df.join(content_df, "_row").select(*first_df.columns)
    )
