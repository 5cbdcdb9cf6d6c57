"""Tests for cube cell suppression against linear reconstruction and bound propagation attacks."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from caseload.operators import disclosure, queries
from caseload.operators.demographics import (
    CUBE_COLUMNS,
    cube_groupings,
    demographics_cube,
)
from caseload.specs import spec_sql
from tests.support import (
    assert_same_rows,
    make_input_df,
    patient,
    collect_rows,
    run_sql,
)


def cell_membership_masks(cube: dict[tuple, int]) -> dict[tuple, np.ndarray]:
    """Map each cube cell to a 0/1 mask of the leaf (finest-grain) cells it aggregates."""
    leaf_cells = [cell[1:] for cell in cube if cell[0] == ",".join(CUBE_COLUMNS)]
    masks = {cell: np.zeros(len(leaf_cells)) for cell in cube}
    for i, values in enumerate(leaf_cells):
        for grouping in cube_groupings():
            group_key = (
                value if name in grouping else None
                for name, value in zip(CUBE_COLUMNS, values)
            )
            masks[(",".join(grouping) or "total", *group_key)][i] = 1
    return masks


def derivable(cube: dict[tuple, int], published: set[tuple]) -> set[tuple]:
    """Return the cells that are linear combinations of published cells.

    Assumes the attacker knows which cells are empty.
    """
    masks = cell_membership_masks(cube)
    _, singular_values, vh = np.linalg.svd([masks[cell] for cell in published])
    null_space = vh[np.count_nonzero(singular_values > 1e-9) :]
    return {cell for cell in cube if np.linalg.norm(null_space @ masks[cell]) < 1e-6}


def pinned(cube: dict[tuple, int], published: set[tuple]) -> set[tuple]:
    """Return the cells whose exact count is revealed by propagating bounds through subtotals.

    Assumes the attacker knows that each non-empty cell has at least one patient.
    """
    masks = {cell: mask > 0 for cell, mask in cell_membership_masks(cube).items()}
    lower = np.ones(len(next(iter(masks.values()))), np.int64)
    upper, slack = lower * 10**9, None
    while slack != (slack := (upper - lower).sum()):
        for cell in published:
            leaf_lower = lower[masks[cell]]
            leaf_upper = upper[masks[cell]]
            upper[masks[cell]] = np.minimum(
                leaf_upper, cube[cell] - leaf_lower.sum() + leaf_lower
            )
            lower[masks[cell]] = np.maximum(
                leaf_lower, cube[cell] - leaf_upper.sum() + leaf_upper
            )
    return {cell for cell in cube if (lower == upper)[masks[cell]].all()}


@pytest.mark.parametrize("data", ["sample", "larger", "awkward"])
def test_release_protects_small_counts_without_over_suppressing(spark, folders, data):
    cube = {
        row[:6]: row[6]
        for row in run_sql(folders[data], spec_sql("demographics_cube")).fetchall()
    }
    unsafe = {cell for cell, count in cube.items() if count < 5}
    release = queries.protected_cube_release(spark, folders[data]).collect()
    published = {row[:6] for row in release}

    assert len(published) == len(release)
    for row in release:
        assert row[6:] == pytest.approx(
            (cube[row[:6]], 100 * cube[row[:6]] / max(cube.values()))
        )
    for attack in (derivable, pinned):
        assert (
            attack(cube, cube.keys() - unsafe) & unsafe
        ), "hiding only small cells is not enough"
        assert not attack(cube, published) & unsafe
    # Publishing an exact count requires a leaf cell with more than one patient, so the number
    # of those cells is the baseline for the release size.
    leaf_grain = ",".join(CUBE_COLUMNS)
    assert len(published) > 0.9 * sum(
        cube[cell] > 1 for cell in cube if cell[0] == leaf_grain
    )
    required_groupings = ("total", "age_group") if data == "larger" else ("total",)
    assert {cell for cell in cube if cell[0] in required_groupings} <= published


def test_single_small_cell_leaves_most_cells_and_all_one_way_totals_published(spark):
    combos = product(
        ("North", "South"), ("Low", "Medium", "High"), "FM", (1950, 1970, 1990)
    )
    rows = [
        patient(region=r, income_level=i, gender=g, birth_date=b)
        for r, i, g, b in combos
    ]
    patients = make_input_df(spark, "patients", rows[:1] + rows[1:] * 6)
    cube = {row[:6]: row[6] for row in demographics_cube(patients).collect()}
    published = {
        row[:6] for row in disclosure.protected_cube_release(patients).collect()
    }

    [unsafe_cell] = (cell for cell in cube if cube[cell] < 5)
    assert unsafe_cell not in derivable(cube, published) | pinned(cube, published)
    assert len(published) > len(cube) / 2
    assert {cell for cell in cube if "," not in cell[0]} <= published


def test_cohort_below_threshold_is_fully_suppressed(spark):
    assert disclosure.protected_cube_release(
        make_input_df(spark, "patients", [patient()] * 4)
    ).isEmpty()


def test_total_is_suppressed_when_all_leaf_cells_are_singletons(spark):
    patients = make_input_df(spark, "patients", [patient(gender=n) for n in range(9)])
    assert disclosure.protected_cube_release(patients).isEmpty()


def test_empty_cohort_returns_empty_release(spark, folders):
    assert queries.protected_cube_release(spark, folders["null_leads"]).isEmpty()


def test_high_cardinality_cube_without_small_cells_is_fully_published(spark):
    patients = make_input_df(
        spark, "patients", [patient(gender=n) for n in range(40)] * 50
    )
    release = disclosure.protected_cube_release(patients)
    assert_same_rows(release, collect_rows(demographics_cube(patients)))
