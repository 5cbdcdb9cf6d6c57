"""Small-cell suppression: select the demographic cube rows that disclose no small counts.

Selection is based on a *perturbation*: a delta for every base (finest-grained) cell, chosen so that
every row with a small count changes. A row is published if and only if its net delta is zero.
Adding a small multiple of the perturbation then yields a second table with the same published rows,
the same non-empty cells and no cell below one patient. As a result, neither linear combinations of
published rows nor bounds derived from them can determine a small count.

Most cells get a random delta. A row that should stay unchanged is assigned a *pivot*: a cell with
more than one patient, whose delta cancels those of the row's other cells. Cells are ordered from
most typical to rarest, a row's pivot is its first eligible cell, and a cell is the pivot only for
the largest row in which it ranks first. A pivot therefore depends only on later cells, so the
system of equations is always solvable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.functions.parsing import fingerprint
from caseload.operators.demographics import (
    CUBE_COLUMNS,
    CUBE_TRAITS,
    GRAND_TOTAL,
    cube_groupings,
)
from caseload.plans.grouping import with_group_aggregates
from caseload.plans.scratch import materialize

# Deltas are computed modulo this prime, so zeros are exact and very unlikely to occur by chance.
_PRIME = 2**61 - 1
_STEPS_PER_PASS = 4
# Grouping sets whose marginal counts determine a cell's rarity score.
_MARGINS = ("country,region", *CUBE_TRAITS)


def suppress_unsafe_rows(cells: DataFrame, min_group_size: int) -> DataFrame:
    """Return the publishable cube rows over the base ``cells``, with ``grouped_by`` and counts."""
    memberships = materialize(_map_cells_to_rows(cells))
    pivots = materialize(
        _select_pivots(memberships.filter(F.col("row_count") >= min_group_size))
    )
    while True:
        perturbed = memberships.join(_compute_perturbation(memberships, pivots), "cell")
        row_deltas = perturbed.groupBy("row", "row_count").agg(
            _sum_mod_prime("change").alias("change")
        )
        unchanged_rows = materialize(row_deltas.filter("change = 0"))
        unsafe_rows = unchanged_rows.filter(F.col("row_count") < min_group_size)
        if unsafe_rows.isEmpty():
            return unchanged_rows.selectExpr("row.*", "row_count AS patient_count")
        # Only a pivot can cancel a small row's delta, so drop the pivots in those rows and retry.
        pivots = materialize(
            pivots.join(memberships.join(unsafe_rows, "row"), "cell", "left_anti")
        )


def _map_cells_to_rows(cells: DataFrame) -> DataFrame:
    """Pair each ``cell`` with every cube ``row`` it contributes to, including both counts."""

    def row_struct_sql(grouping: tuple[str, ...]) -> str:
        fields = (
            f"{name if name in grouping else 'NULL'} AS {name}" for name in CUBE_COLUMNS
        )
        return f"('{','.join(grouping) or GRAND_TOTAL}' AS grouped_by, {', '.join(fields)})"

    memberships = cells.select(
        fingerprint(CUBE_COLUMNS).alias("cell"),
        F.col("patient_count").alias("cell_count"),
        F.expr(
            f"explode(array({', '.join(map(row_struct_sql, cube_groupings()))})) AS row"
        ),
    )
    return with_group_aggregates(memberships, "row", row_count=F.sum("cell_count"))


def _select_pivots(memberships: DataFrame) -> DataFrame:
    """Select at most one pivot ``cell`` for each cube ``row``."""
    eligible = memberships.filter("cell_count > 1")
    is_marginal = F.col("row.grouped_by").isin(*_MARGINS)
    rarity = F.sum(
        F.when(is_marginal, F.expr("bigint(-1e9 * ln(row_count))")).otherwise(0)
    )
    return (
        eligible.join(eligible.groupBy("cell").agg(rarity.alias("rarity")), "cell")
        .groupBy("row", "row_count")
        .agg(F.expr("min_by(cell, (rarity, cell)) AS cell"))
        .groupBy("cell")
        .agg(F.expr("max_by(row, (row_count, row)) AS row"))
    )


def _compute_perturbation(memberships: DataFrame, pivots: DataFrame) -> DataFrame:
    """Compute each cell's ``change``, updating pivots to cancel their rows until convergence."""
    cells = memberships.filter(f"row.grouped_by = '{GRAND_TOTAL}'").select("cell")
    free_terms = cells.join(pivots, "cell", "left_anti").selectExpr(
        "cell", "cell AS target", "1 AS sign"
    )
    pivot_row_cells = memberships.join(
        pivots.withColumnRenamed("cell", "target"), "row"
    )
    terms = materialize(
        free_terms.union(
            pivot_row_cells.selectExpr("cell", "target", "if(cell = target, 0, -1)")
        )
    )
    deltas = cells.selectExpr(
        "cell", f"pmod(xxhash64(cell), {_PRIME - 1}) + 1 AS change"
    )
    while True:
        previous_deltas = deltas
        for _ in range(_STEPS_PER_PASS):
            sums = (
                terms.join(deltas, "cell")
                .groupBy("target")
                .agg(_sum_mod_prime("sign * change"))
            )
            deltas = sums.toDF("cell", "change")
        deltas = materialize(deltas)
        if deltas.join(previous_deltas, ["cell", "change"], "left_anti").isEmpty():
            return deltas


def _sum_mod_prime(delta_sql: str) -> Column:
    return F.expr(f"bigint(pmod(sum(CAST({delta_sql} AS DECIMAL(28, 0))), {_PRIME}))")
