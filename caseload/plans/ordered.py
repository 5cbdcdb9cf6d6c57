"""Skew-tolerant running aggregates over ordered groups.

A window function sorts each group in a single task, which fails when one patient or stratum holds a
third of the table. :class:`OrderedGroups` range-partitions such groups into slices, runs the window
within each slice, and merges in the partial aggregates of the other slices. Results are exact
regardless of the split points. If there are no large groups, a plain window is used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseload.plans.grouping import null_safe_join
from caseload.plans.scratch import materialize

# Average number of rows per slice. Groups with fewer than MIN_CUTS split points are not split.
SLICE_ROWS = 10_000
MIN_CUTS = 5

# Caps the split points, bounding all collects and broadcasts here. Past it, slices grow instead.
MAX_CUTS = 65_536


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of ``value``, with a function to merge two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> RunningAggregate:
    """Define a running sum of ``value``, which is null over an empty window frame."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum of ``value``.

    For a struct whose leading fields are the order columns, this selects the latest row.
    """
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column | str) -> RunningAggregate:
    """Define a running minimum of ``value``.

    For a struct whose leading fields are the order columns, this selects the earliest row.
    """
    return RunningAggregate(value, F.min, F.least)


class OrderedGroups:
    """A skew-tolerant window over ``rows``, partitioned by ``keys`` in ascending ``order``.

    The constructor scans the key and order columns once to detect large groups. The methods accept
    ``rows`` or any DataFrame derived from it in which ``order`` is unique within a group.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        slice_rows: int = SLICE_ROWS,
    ) -> None:
        self._keys, self._order = list(keys), list(order)
        split_points = self._sample_cuts(rows, slice_rows).toArrow()
        self._most_cuts = max(split_points["_cut_count"].to_pylist(), default=0)
        if self._most_cuts:
            self._cuts = rows.sparkSession.createDataFrame(split_points).drop(
                "_cut_count"
            )

    def preceding(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add a column for each aggregate over the strictly preceding rows in the group."""
        return self._scan(rows, aggregates, F.asc)

    def following(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add a column for each aggregate over the strictly following rows in the group."""
        return self._scan(rows, aggregates, F.desc)

    def numbered(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        preceding_counts = self.preceding(rows, **{name: total(F.lit(1))})
        return preceding_counts.withColumn(name, F.coalesce(name, F.lit(0)) + 1)

    def _sample_cuts(self, rows: DataFrame, slice_rows: int) -> DataFrame:
        """Hash-sample about one in ``slice_rows`` sort keys as split points for large groups."""
        sort_columns = [*self._keys, *self._order]
        return (
            rows.select(
                *sort_columns, F.xxhash64(*sort_columns).alias("_position_hash")
            )
            .filter(f"_position_hash % {slice_rows:d} = 0")
            .distinct()
            .orderBy("_position_hash")
            .limit(MAX_CUTS)
            .groupBy(*self._keys)
            .agg(F.sort_array(F.collect_list(F.struct(*self._order))).alias("_cuts"))
            .selectExpr("*", "size(_cuts) AS _cut_count")
            .filter(f"_cut_count >= {MIN_CUTS}")
        )

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of split points at or before the row, using binary search.

        The value is null for groups that are not split.
        """
        sort_key = F.struct(*self._order)
        rows = null_safe_join(rows, F.broadcast(self._cuts), self._keys, "left")
        rows = rows.selectExpr("*", "if(_cuts IS NULL, NULL, 0) AS _slice")
        for bit in reversed(range(self._most_cuts.bit_length())):
            candidate_slice = F.col("_slice") + 2**bit
            should_advance = F.get("_cuts", candidate_slice - 1) <= sort_key
            rows = rows.withColumn(
                "_slice",
                F.when(should_advance, candidate_slice).otherwise(F.col("_slice")),
            )
        return rows.drop("_cuts")

    def _scan(
        self,
        rows: DataFrame,
        aggregates: dict[str, RunningAggregate],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        def apply_window(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
            window = (
                Window.partitionBy(*keys)
                .orderBy(*map(direction, order))
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            return df.withColumns(
                {
                    name: spec.aggregate(name).over(window)
                    for name, spec in aggregates.items()
                }
            )

        rows = rows.withColumns(
            {name: _as_column(spec.value) for name, spec in aggregates.items()}
        )
        if not self._most_cuts:
            return apply_window(rows, self._keys, self._order)

        slice_keys = [*self._keys, "_slice"]
        sliced = materialize(self._with_slice(rows))
        slice_aggregates = (
            sliced.filter("_slice IS NOT NULL")
            .groupBy(*slice_keys)
            .agg(
                *(spec.aggregate(name).alias(name) for name, spec in aggregates.items())
            )
        )
        prefix_aggregates = apply_window(
            slice_aggregates, self._keys, ["_slice"]
        ).select(*slice_keys, F.struct(*aggregates).alias("_carried"))
        within_slice = apply_window(sliced, slice_keys, self._order)
        merged_columns = {
            name: spec.combine(F.col("_carried")[name], F.col(name))
            for name, spec in aggregates.items()
        }
        return (
            null_safe_join(
                within_slice, F.broadcast(prefix_aggregates), slice_keys, "left"
            )
            .withColumns(merged_columns)
            .drop("_slice", "_carried")
        )


def _as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
