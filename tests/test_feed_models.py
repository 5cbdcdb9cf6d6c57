"""Tests comparing the update feed models with simple baselines on a holdout period."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from caseload.models import queries
from caseload.models.incidence import forecast_new_cases
from caseload.models.onset import predict_high_risk_onset
from caseload.sources import tables
from tests.support import (
    assert_same_rows,
    make_input_df,
    high_risk,
    patient,
    collect_rows,
    run_sql,
    update,
)

WEEKLY_CASES_SQL = """SELECT disease, date_trunc('week', min(recorded_at))::DATE
    FROM ({{usable_updates}}) WHERE NOT removal AND disease IS NOT NULL
    GROUP BY patient_id, disease"""
CRITERIA_MET_SQL = """SELECT patient_id, ((bmi > 30) IS TRUE)::INT + ((comorbidity >= 1) IS TRUE)::INT
        + ((smoking_status = 'Yes') IS TRUE)::INT
    FROM ({{usable_updates}}) WHERE recorded_at < '2025-10-01'
    QUALIFY NOT removal AND NOT high_risk AND row_number() OVER (
        PARTITION BY patient_id ORDER BY recorded_at DESC, update_id DESC) = 1"""


def area_under_curve(scores, labels) -> float:
    scores, labels = np.array(scores), np.array(labels)
    negatives = np.sort(scores[~labels])
    doubled_ranks = sum(
        negatives.searchsorted(scores[labels], side) for side in ("left", "right")
    )
    return doubled_ranks.mean() / 2 / len(negatives)


def test_forecast_error_is_comparable_to_trailing_mean_baseline(spark, folders):
    cases = Counter(run_sql(folders["larger"], WEEKLY_CASES_SQL).fetchall())
    result = queries.forecast_new_cases(spark, folders["larger"]).collect()
    diseases = {disease for disease, week in cases if week < date(2025, 12, 29)}
    assert Counter(row.disease for row in result) == dict.fromkeys(diseases, 10)
    holdout = [row for row in result if row.role == "test"]
    assert [row.actual_cases for row in holdout] == [cases[row[:2]] for row in holdout]

    weeks = [date(2025, 11, 24) - timedelta(weeks=n) for n in range(1, 14)]
    baseline = [sum(cases[row.disease, week] for week in weeks) / 13 for row in holdout]
    actual, predicted = np.array([row[3:] for row in holdout]).T
    assert np.linalg.norm(predicted - actual) <= 1.05 * np.linalg.norm(
        baseline - actual
    )


def test_historical_spikes_do_not_inflate_forecast(spark):
    days = [
        7 * week
        for week in range(50)
        for _ in range(200 if week in (15, 28, 40) else 3)
    ]
    updates = make_input_df(
        spark,
        "patient_updates",
        [update(n, n, day, patient()) for n, day in enumerate(days)],
    )
    result = forecast_new_cases(updates, as_of="2025-12-22", horizon=2).collect()
    assert [row.predicted_cases for row in result] == pytest.approx([3] * 4, abs=0.5)


def test_onset_auc_exceeds_criteria_count_baseline(spark, folders):
    baseline = dict(run_sql(folders["larger"], CRITERIA_MET_SQL).fetchall())
    ids, _, labels, risks = zip(
        *queries.predict_high_risk_onset(spark, folders["larger"]).collect()
    )
    assert sorted(ids) == sorted(baseline) and 0 < min(risks) <= max(risks) < 1
    assert area_under_curve(risks, labels) > area_under_curve(
        [baseline[n] for n in ids], labels
    )


def test_onset_window_includes_cutoff_and_excludes_horizon_end(spark):
    rows = [update(n, n, 0, patient()) for n in range(5)]
    rows += [
        update(10 + n, n, day, high_risk()) for n, day in enumerate((9.9, 10, 14.9, 15))
    ]
    rows += [update(20, 4, 12, high_risk(), kind="remove")]
    result = predict_high_risk_onset(
        make_input_df(spark, "patient_updates", rows), "2025-01-16", 5
    )
    expected = [(1, True), (2, True), (3, False), (4, False)]
    assert_same_rows(result.select("patient_id", "turned_high_risk"), expected)


def test_holdout_data_does_not_leak_into_predictions(spark, folders):
    updates = tables.patient_updates(spark, folders["sample"])
    full_predictions, pre_cutoff_predictions = (
        predict_high_risk_onset(df).select("patient_id", "risk")
        for df in (updates, updates.filter("recorded_at < '2025-10-01'"))
    )
    assert_same_rows(full_predictions, collect_rows(pre_cutoff_predictions))
    full_predictions, pre_cutoff_predictions = (
        forecast_new_cases(df)
        .filter("role = 'test' AND predicted_cases > 0")
        .drop("actual_cases")
        for df in (updates, updates.filter("recorded_at < '2025-11-24'"))
    )
    assert_same_rows(full_predictions, collect_rows(pre_cutoff_predictions))


@pytest.mark.parametrize(
    "query", [queries.forecast_new_cases, queries.predict_high_risk_onset]
)
def test_empty_feed_returns_no_predictions(spark, folders, query):
    assert query(spark, folders["empty"]).collect() == []
