"""Tests comparing the closed-form linear trend fit with MLlib and hand-computed results."""

from __future__ import annotations

import hashlib
from random import Random

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from caseload.operators.forecast import fit_trend, forecast_counts, split_series
from caseload.plans.local import local_table
from tests.support import assert_same_rows, make_input_df, patient, collect_rows

YEARS = range(1930, 2020)


@pytest.fixture(scope="module")
def series(spark):
    rng = Random(1)
    rows = [(float(year), (year - 1900) // 3 + rng.randrange(20)) for year in YEARS]
    return local_table(spark, rows, "year DOUBLE, patient_count BIGINT")


@pytest.mark.parametrize(
    ("reg_param", "elastic_net"), [(0.01, 0.0), (3.0, 0.5), (50.0, 1.0)]
)
def test_fit_trend_matches_mllib(series, reg_param, elastic_net):
    model = LinearRegression(
        labelCol="patient_count",
        regParam=reg_param,
        elasticNetParam=elastic_net,
        tol=1e-12,
    ).fit(VectorAssembler(inputCols=["year"], outputCol="features").transform(series))
    trend = fit_trend(series, reg_param, elastic_net).first()
    assert tuple(trend) == pytest.approx(
        (model.coefficients[0], model.intercept), rel=1e-6
    )


@pytest.mark.parametrize(
    ("counts", "predicted"),
    [
        ([1, 2, 3, 4, 5], [26, 27, 28, 29, 30]),
        ([5, 4, 3, 2, 1], [-20, -21, -22, -23, -24]),
        ([3, 3, 3, 3, 3], [3] * 5),
        ([1, 2, 1, 6, 1, 2, 1], [2] * 5),
        ([7], [7] * 5),
    ],
)
def test_predictions_are_truncated_toward_zero(spark, counts, predicted):
    rows = [
        patient(birth_date=2000 + i) for i, n in enumerate(counts) for _ in range(n)
    ]
    report = forecast_counts(make_input_df(spark, "patients", rows), train=1)
    assert collect_rows(report) == [
        ("Alpha", sum(counts), 2026 + i, n) for i, n in enumerate(predicted)
    ]


def test_as_of_year_and_horizon_are_configurable(spark):
    patients = make_input_df(spark, "patients", [patient()])
    report = forecast_counts(patients, as_of_year=2040, horizon=2, train=1)
    assert [row.year for row in report.collect()] == [2041, 2042]
    with pytest.raises(ValueError, match="horizon"):
        forecast_counts(patients, horizon=0)


def test_hash_split_depends_on_seed_and_train_fraction_not_partitioning(series):
    def expected_split(year):
        return (
            "train"
            if hashlib.md5(f"7:{year}".encode()).hexdigest() < "80000000"
            else "test"
        )

    split_df = split_series(series.repartition(5), train=0.5, seed=7).select(
        "year", "split"
    )
    assert_same_rows(split_df, [(float(year), expected_split(year)) for year in YEARS])


def test_random_split_is_disjoint_and_complete(series):
    rows = split_series(series, method="random").collect()
    assert sorted(row.year for row in rows) == list(YEARS)
    assert 0.6 < sum(row.split == "train" for row in rows) / len(rows) < 0.95
