"""Learning interpretable screening rules that identify cohort patients.

Spark aggregates patients into a grid of counts over age, BMI, comorbidity and smoking, whose size
is fixed by the candidate thresholds. Every rule is an axis-aligned box in that grid, so all rules
can be scored exactly without another pass over the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.criteria import (
    BMI_THRESHOLD,
    MIN_COMORBIDITY,
    PLAUSIBLE_RANGES,
    SMOKER_STATUS,
    is_high_risk,
)
from caseload.operators.cohorts import with_cohort_flag
from caseload.operators.demographics import with_age
from caseload.plans.grouping import count_by
from caseload.plans.local import local_table

THRESHOLDS = {
    "age": range(10, 95, 5),
    "bmi": range(18, 44, 2),
    "comorbidity": range(1, 6),
}
BASELINE_RULE = f"bmi > {BMI_THRESHOLD} AND comorbidity >= {MIN_COMORBIDITY} AND smoking_status = '{SMOKER_STATUS}'"

# Penalise each rule by this many standard errors to offset the selection bias from picking the
# best of a million candidates.
_SIGNIFICANCE_Z_SCORE = 2

_SCHEMA = """rule_no INT, kind STRING, rule STRING, patient_count BIGINT, cohort_count BIGINT,
    test_precision DOUBLE, test_recall DOUBLE, test_f1 DOUBLE, test_lift DOUBLE"""


@dataclass(frozen=True)
class _GridAxis:
    """A grid axis: SQL for a patient's bin (``step``) and a bin mask per condition (``admits``)."""

    step: str
    conditions: list[str]
    admits: np.ndarray


def discover_risk_segments(
    patients: DataFrame,
    max_rules: int = 3,
    min_patients: int = 20,
    thresholds: Mapping[str, Sequence[int]] = THRESHOLDS,
    seed: int = 42,
    disease: str | None = None,
) -> DataFrame:
    """Learn up to ``max_rules`` rules that flag cohort patients and compare them with a baseline.

    ``kind`` is ``fixed`` (the baseline high-risk criteria), ``learned`` or ``combined`` (any learned
    rule). Each row gives the ``rule`` as a SQL predicate over patients with an ``age`` column, the
    number of patients it flags and how many of them are in the cohort. The ``test_`` metrics come
    from a 25% holdout set that is not used in the search. Patients without a disease are excluded.

    The first rule is compared directly with the baseline: it maximises the smaller of the relative
    gains in precision and recall. Each further rule extends coverage to maximise the F1 score of
    the combined rules. A rule must cover at least ``min_patients`` additional training patients.
    """
    axes = [
        *(_build_measure_axis(*item) for item in thresholds.items()),
        _build_smoking_axis(),
    ]
    counts = _build_count_grid(patients, axes, seed, disease)
    grid = counts.sum(axis=0)
    baseline = counts[1].reshape(2, 2, -1).sum(axis=2)

    def count_flagged(*masks: np.ndarray) -> np.ndarray:
        return (grid * np.any(masks, axis=0)).reshape(2, 2, -1).sum(axis=2)

    learned_rules = _search_rules(grid[0], baseline[0], axes, max_rules, min_patients)
    results = [("fixed", BASELINE_RULE, baseline)]
    results += [
        ("learned", rule, count_flagged(mask)) for rule, mask in learned_rules.items()
    ]
    if learned_rules:
        combined_rule = " OR ".join(f"({rule})" for rule in learned_rules)
        results.append(
            ("combined", combined_rule, count_flagged(*learned_rules.values()))
        )
    test_totals = grid[1].reshape(2, -1).sum(axis=1)
    rows = [
        (
            rule_no,
            kind,
            rule,
            int(flagged.sum()),
            int(flagged[:, 1].sum()),
            *_compute_metrics(flagged[1], test_totals),
        )
        for rule_no, (kind, rule, flagged) in enumerate(results)
    ]
    return local_table(patients.sparkSession, rows if grid[:, 1].any() else [], _SCHEMA)


def _build_measure_axis(measure: str, thresholds: Sequence[int]) -> _GridAxis:
    """Build the grid axis for a numeric measure.

    Bin 0 holds missing and implausible values, which match no condition on the measure.
    """
    min_value, max_value = PLAUSIBLE_RANGES[measure]
    edges = [
        min_value,
        *sorted({value for value in thresholds if min_value < value <= max_value}),
    ]

    def condition_sql(start: int, stop: int) -> str:
        if stop == len(edges):
            return f"{measure} BETWEEN {edges[start]} AND {max_value}"
        if measure == "bmi":
            return f"bmi >= {edges[start]} AND bmi < {edges[stop]}"
        if edges[stop] == edges[start] + 1:
            return f"{measure} = {edges[start]}"
        return f"{measure} BETWEEN {edges[start]} AND {edges[stop] - 1:d}"

    bin_sql = " + ".join(f"int({measure} >= {edge})" for edge in edges)
    bins = np.arange(len(edges) + 1)
    spans = list(combinations(bins, 2))
    return _GridAxis(
        f"if({measure} <= {max_value}, {bin_sql}, 0)",
        ["", *(condition_sql(*span) for span in spans)],
        np.array(
            [bins >= 0, *((bins > start) & (bins <= stop) for start, stop in spans)]
        ),
    )


def _build_smoking_axis() -> _GridAxis:
    smoker_sql = f"smoking_status = '{SMOKER_STATUS}'"
    non_smoker_sql = f"smoking_status != '{SMOKER_STATUS}'"
    return _GridAxis(
        f"CASE WHEN {smoker_sql} THEN 1 WHEN {non_smoker_sql} THEN 2 ELSE 0 END",
        ["", smoker_sql, non_smoker_sql],
        np.array([[1, 1, 1], [0, 1, 0], [0, 0, 1]], dtype=bool),
    )


def _build_count_grid(
    patients: DataFrame, axes: list[_GridAxis], seed: int, disease: str | None
) -> np.ndarray:
    """Count patients by high-risk flag, holdout flag, cohort flag and bin on each axis."""
    diagnosed = with_age(with_cohort_flag(patients, disease)).filter(
        "disease IS NOT NULL"
    )
    held_out = F.xxhash64(F.lit(seed), *patients.columns) % 4 == 0
    binned = diagnosed.select(
        is_high_risk().alias("high_risk"),
        held_out.alias("held_out"),
        "in_cohort",
        *(F.expr(f"{axis.step} AS step_{i}") for i, axis in enumerate(axes)),
    )
    *index_columns, patient_count = count_by(binned, *binned.columns).toArrow().columns
    counts = np.zeros((2, 2, 2, *(axis.admits.shape[1] for axis in axes)))
    counts[tuple(column.to_numpy().astype(int) for column in index_columns)] = (
        patient_count.to_numpy()
    )
    return counts


def _search_rules(
    grid: np.ndarray,
    baseline: np.ndarray,
    axes: list[_GridAxis],
    max_rules: int,
    min_patients: int,
) -> dict[str, np.ndarray]:
    """Select rules greedily and return a mapping from each rule's SQL to its grid mask.

    ``grid`` and ``baseline`` hold (non-cohort, cohort) counts along their first axis.
    """
    num_positives = grid[1].sum()
    num_patients = grid.sum()

    def f1(true_positives: np.ndarray, flagged: np.ndarray) -> np.ndarray:
        return 2 * true_positives / np.maximum(flagged + num_positives, 1)

    def gain_over_baseline(
        true_positives: np.ndarray, flagged: np.ndarray
    ) -> np.ndarray:
        return (
            true_positives
            / baseline[1]
            * baseline.sum()
            / np.maximum(flagged, baseline.sum())
        )

    rules: dict[str, np.ndarray] = {}
    covered = np.zeros(grid.shape[1:], dtype=bool)
    for _ in range(max_rules):
        objective = gain_over_baseline if baseline[1] and not rules else f1
        added = reduce(
            lambda acc, axis: np.tensordot(acc, axis.admits, (1, 1)),
            axes,
            grid * ~covered,
        )
        num_added = added.sum(axis=0)
        covered_counts = grid[:, covered].sum(axis=1)
        tp_lower_bound = added[1] - _SIGNIFICANCE_Z_SCORE * np.sqrt(
            added.prod(axis=0) / np.maximum(num_added, 1)
        )
        eligible = (num_added >= min_patients) & (
            tp_lower_bound * num_patients > num_added * num_positives
        )
        scores = np.where(
            eligible,
            objective(
                covered_counts[1] + tp_lower_bound, covered_counts.sum() + num_added
            ),
            0,
        )
        if scores.max() <= objective(covered_counts[1], covered_counts.sum()):
            break
        selected = list(zip(axes, np.unravel_index(scores.argmax(), scores.shape)))
        mask = reduce(
            np.logical_and.outer, (axis.admits[index] for axis, index in selected)
        )
        rules[
            " AND ".join(axis.conditions[index] for axis, index in selected if index)
        ] = mask
        covered |= mask
    return rules


def _compute_metrics(flagged: np.ndarray, totals: np.ndarray) -> list[float | None]:
    """Compute precision, recall, F1 and lift from (non-cohort, cohort) counts."""
    ratios = [
        (flagged[1], flagged.sum()),
        (flagged[1], totals[1]),
        (2 * flagged[1], flagged.sum() + totals[1]),
        (flagged[1] * totals.sum(), flagged.sum() * totals[1]),
    ]
    return [float(num / denom) if denom else None for num, denom in ratios]
