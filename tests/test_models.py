"""Test models against brute-force reference implementations and held-out patients."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random
from statistics import fmean, mode

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseload.models import queries, raking
from caseload.models.cause_prediction import predict_cause
from caseload.models.clusters import MEASURES, cluster_cohort
from caseload.models.growth import fit_growth_trend_by_disease
from caseload.models.imputation import impute_bmi
from caseload.models.logistic import fit_cohort_risk_model
from caseload.models.risk_rules import discover_risk_segments
from caseload.operators.demographics import with_age
from caseload.plans.scratch import materialize
from caseload.sources import tables
from tests.support import (
    assert_same_rows,
    cause,
    make_input_df,
    patient,
    people,
    collect_rows,
    run_sql,
)

both_folders = pytest.mark.parametrize("data", ["sample", "awkward"])


def is_in_range(value, low, high) -> bool:
    return value is not None and low <= value <= high


def plausible(person) -> bool:
    ranges = [(person.age, 0, 120), (person.bmi, 10, 80), (person.comorbidity, 0, 20)]
    return all(is_in_range(*value_and_range) for value_and_range in ranges)


def role(person, labelled: bool) -> str:
    held_out = person.age is not None and person.age % 5 == 0
    return "unlabelled" if not labelled else "test" if held_out else "train"


@pytest.mark.parametrize(
    "query",
    [
        queries.rake_cohort_weights,
        queries.cohort_risk_model,
        queries.predict_cause,
        queries.cohort_clusters,
        queries.discover_risk_segments,
    ],
)
@pytest.mark.parametrize("data", ["empty", "null_leads"])
def test_empty_cohort_returns_no_rows(spark, folders, query, data):
    assert query(spark, folders[data]).collect() == []


@pytest.mark.parametrize("query", [queries.growth_trend_by_disease, queries.impute_bmi])
def test_empty_input_returns_no_rows(spark, folders, query):
    assert query(spark, folders["empty"]).collect() == []


@both_folders
def test_growth_trends_satisfy_likelihood_equations(spark, folders, data):
    ages = defaultdict(list)
    for person in people(folders[data]):
        if person.disease is not None and is_in_range(person.age, 0, 99):
            ages[person.disease].append(person.age)
    trends = queries.growth_trend_by_disease(spark, folders[data]).collect()

    assert {row.disease for row in trends} == {d for d in ages if len(set(ages[d])) > 1}
    for disease, patient_count, yearly_factor, next_year_count in trends:
        expected = next_year_count * yearly_factor ** -np.arange(1.0, 101)
        assert (
            expected.sum()
            == pytest.approx(patient_count, rel=1e-9)
            == len(ages[disease])
        )
        assert expected @ np.arange(100) == pytest.approx(sum(ages[disease]), rel=1e-9)


def test_growth_trend_fits_flat_and_steep_series(spark):
    years = {
        "flat": [1926, 2025],
        "boom": [2024] + [2025] * 999,
        "bust": [1926] * 99 + [1927],
    }
    rows = [
        patient(disease, birth_date=year)
        for disease in years
        for year in years[disease]
    ]
    trends = fit_growth_trend_by_disease(make_input_df(spark, "patients", rows))
    expected = [("flat", 1.0), ("boom", 1001.0), ("bust", 1 / 101)]
    assert_same_rows(
        trends.filter("expected_2026 > 0").select("disease", "yearly_factor"), expected
    )


def reference_raking(population, sweeps: int) -> list[tuple]:
    def get_cell_key(person):
        return tuple(getattr(person, dimension) for dimension in raking.DIMENSIONS)

    counts = Counter(get_cell_key(person) for person in population if person.in_cohort)
    weights = dict.fromkeys(counts, 1.0)
    for dim in list(range(4)) * sweeps:
        targets, marginals = (
            Counter(get_cell_key(person)[dim] for person in population),
            Counter(),
        )
        for key, count in counts.items():
            marginals[key[dim]] += weights[key] * count
        scale = counts.total() / sum(targets[category] for category in marginals)
        for key in weights:
            weights[key] *= targets[key[dim]] * scale / marginals[key[dim]]
    return [(*key, counts[key], weights[key]) for key in counts]


@both_folders
def test_raking_matches_reference(spark, folders, data):
    weights = queries.rake_cohort_weights(spark, folders[data])
    assert_same_rows(weights, reference_raking(people(folders[data]), sweeps=20))


def test_raking_materializes_cells_once(spark, folders, monkeypatch):
    written_columns = []

    def spy_materialize(df):
        written_columns.append(df.columns)
        return materialize(df)

    monkeypatch.setattr(raking, "materialize", spy_materialize)
    weights = queries.rake_cohort_weights(spark, folders["sample"], sweeps=2)
    assert_same_rows(weights, reference_raking(people(folders["sample"]), sweeps=2))
    assert (
        sum(
            len(set(columns) & set(raking.DIMENSIONS)) > 1
            for columns in written_columns
        )
        == 1
    )


def reference_odds_ratios(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    design = np.column_stack([np.ones(len(features)), features])
    penalty = np.diag([0, 1, 1, 1, 1]) * 0.0001 * len(features)
    coefficients = np.zeros(5)
    for _ in range(100):
        probabilities = (1 + np.tanh(design @ coefficients / 2)) / 2
        hessian = design.T * probabilities * (1 - probabilities) @ design + penalty
        coefficients -= np.linalg.solve(
            hessian, design.T @ (probabilities - labels) + penalty @ coefficients
        )
    return np.exp(coefficients)


@both_folders
def test_risk_model_matches_regularized_optimum(spark, folders, data):
    non_null = [
        p for p in people(folders[data]) if None not in (p.disease, p.smoking_status)
    ]
    train = list(filter(plausible, non_null))
    features = np.array(
        [(p.age, p.bmi, p.comorbidity, p.smoking_status == "Yes") for p in train]
    )
    model = queries.cohort_risk_model(spark, folders[data]).collect()

    assert [row.term for row in model] == [
        "intercept",
        "age",
        "bmi",
        "comorbidity",
        "smoker",
    ]
    assert {row.training_rows for row in model} == {len(train)}
    expected = reference_odds_ratios(features, np.array([p.in_cohort for p in train]))
    assert [row.odds_ratio for row in model] == pytest.approx(expected, rel=1e-8, abs=0)


def test_risk_model_handles_separable_labels_and_constant_features(spark):
    ages = np.arange(20, 70)
    rows = [
        patient("Alpha" if age >= 40 else "Beta", birth_date=2025 - age) for age in ages
    ]
    model = fit_cohort_risk_model(make_input_df(spark, "patients", rows)).collect()
    expected = reference_odds_ratios(
        np.array([(age, 22, 0, 0) for age in ages]), ages >= 40
    )
    assert [row.odds_ratio for row in model] == pytest.approx(expected, rel=1e-6, abs=0)
    assert fit_cohort_risk_model(make_input_df(spark, "patients", rows[-5:])).isEmpty()


def test_predict_cause_outperforms_segment_mode_baseline(spark, folders):
    data = folders["larger"]
    causes = set(
        run_sql(data, "SELECT disease_name, subgroup_id FROM disease_groups").fetchall()
    )
    cohort = [
        (p, role(p, p.subgroup_id is not None and (p.disease, p.subgroup_id) in causes))
        for p in people(data)
        if p.in_cohort
    ]
    result = queries.predict_cause(spark, data).collect()
    assert_same_rows(
        [row[:11] for row in result], [(*p[:10], r) for p, r in cohort if r != "train"]
    )

    def get_segment(person):
        return person.age_group, person.smoking_status == "Yes", (person.bmi or 0) > 30

    labels = defaultdict(list)
    for person in (p for p, r in cohort if r == "train"):
        labels[get_segment(person)].append(person.subgroup_id)
    baseline_accuracy = fmean(
        p.subgroup_id == mode(labels[get_segment(p)] or [""])
        for p, r in cohort
        if r == "test"
    )
    test_rows = [row for row in result if row.role == "test"]
    assert (
        fmean(row.predicted_subgroup == row.subgroup_id for row in test_rows)
        > baseline_accuracy
    )
    assert {row.predicted_subgroup for row in result} <= set().union(*labels.values())


def test_predict_cause_ignores_held_out_labels_and_row_order(spark, folders):
    patients = with_age(tables.patients(spark, folders["awkward"]))
    groups = tables.disease_groups(spark, folders["awkward"])
    altered = patients.withColumn(
        "subgroup_id", F.expr("if(age % 5 = 0, 'S2', subgroup_id)")
    )
    expected, actual = (
        collect_rows(predict_cause(df, groups).drop("subgroup_id", "role"))
        for df in (patients, altered.repartition(7))
    )
    assert_same_rows(expected, actual)
    assert None not in {row[-1] for row in expected}


def test_duplicate_rows_do_not_bias_predictions_for_dissimilar_patients(spark):
    rows = [patient(birth_date=1961, bmi=35, comorbidity=2)] * 3_000
    rows += [
        patient(birth_date=year, subgroup_id=code)
        for year in range(1986, 2006)
        for code in ("S1", "S1", "S2")
    ]
    groups = make_input_df(
        spark, "disease_groups", [cause("Alpha", "S1"), cause("Alpha", "S2")]
    )
    result = predict_cause(make_input_df(spark, "patients", rows), groups).collect()
    assert {row.predicted_subgroup for row in result} == {"S1"}


@pytest.mark.parametrize("crowded_ages", [(41, 45), (41, 40), (41, 42, 43, 44, 50)])
def test_predict_cause_handles_majority_class_concentrated_in_few_profiles(
    spark, crowded_ages
):
    rows = [patient(birth_date=2025 - age, bmi=25) for age in crowded_ages] * 2_000
    rows += [
        patient(
            birth_date=2025 - age, bmi=bmi, comorbidity=comorbidity, subgroup_id="S2"
        )
        for age in range(40, 60)
        for bmi in range(19, 30, 2)
        for comorbidity in range(4)
    ]
    groups = make_input_df(
        spark, "disease_groups", [cause("Alpha", "S1"), cause("Alpha", "S2")]
    )
    result = predict_cause(make_input_df(spark, "patients", rows), groups).collect()
    baseline = fmean(row.subgroup_id == "S1" for row in result)
    assert (
        fmean(row.predicted_subgroup == row.subgroup_id for row in result)
        >= baseline - 0.03
    )


def test_predict_cause_is_robust_to_label_noise(spark):
    rng, rows = Random(6), []
    codes = ["S1", "S2", "S3", "S4", "S5"]
    dominant = {"Yes": "S1", "No": "S2"}
    for status in rng.choices(list(dominant), k=3_000):
        rows.append(
            patient(
                birth_date=rng.randrange(1930, 2025),
                subgroup_id=(
                    dominant[status] if rng.random() < 0.3 else rng.choice(codes)
                ),
                smoking_status=status,
                bmi=rng.gauss(28, 5),
                comorbidity=rng.randrange(5),
            )
        )
    groups = make_input_df(
        spark, "disease_groups", [cause("Alpha", code) for code in codes]
    )
    result = predict_cause(make_input_df(spark, "patients", rows), groups).collect()
    assert (
        fmean(row.predicted_subgroup == dominant[row.smoking_status] for row in result)
        > 0.95
    )


def test_predictions_are_null_without_training_data(spark):
    patients = make_input_df(
        spark, "patients", [patient(), patient(subgroup_id=None, bmi=None)]
    )
    groups = make_input_df(spark, "disease_groups", [cause("Alpha", "S1")])
    for result in (predict_cause(patients, groups), impute_bmi(patients)):
        assert_same_rows(
            [row[-2:] for row in result.collect()],
            [("test", None), ("unlabelled", None)],
        )


def test_impute_bmi_outperforms_age_group_mean_baseline(spark, folders):
    patients = [
        (p, role(p, is_in_range(p.bmi, 10, 80))) for p in people(folders["larger"])
    ]
    result = queries.impute_bmi(spark, folders["larger"]).collect()
    assert_same_rows(
        [row[:11] for row in result],
        [(*p[:10], r) for p, r in patients if r != "train"],
    )

    bands = {p.age_group for p, _ in patients}
    mean_bmi = {
        b: fmean(p.bmi for p, r in patients if r == "train" and p.age_group == b)
        for b in bands
    }
    baseline_mse = fmean(
        (p.bmi - mean_bmi[p.age_group]) ** 2 for p, r in patients if r == "test"
    )
    assert (
        fmean((r.bmi - r.predicted_bmi) ** 2 for r in result if r.role == "test")
        < 0.8 * baseline_mse
    )


def test_impute_bmi_does_not_overfit_noise(spark):
    rng = Random(4)
    rows = [
        patient(
            f"D{rng.randrange(30)}",
            subgroup_id=rng.randrange(3),
            income_level=rng.randrange(3),
            birth_date=rng.randrange(1950, 2005),
            bmi=rng.gauss(30, 4),
        )
        for _ in range(8_000)
    ]
    test_rows = (
        impute_bmi(make_input_df(spark, "patients", rows))
        .filter("role = 'test'")
        .collect()
    )
    rmse = math.sqrt(fmean((row.bmi - row.predicted_bmi) ** 2 for row in test_rows))
    assert rmse < 1.005 * math.sqrt(fmean((row.bmi - 30) ** 2 for row in test_rows))


def test_impute_bmi_ignores_held_out_values_and_row_order(spark, folders):
    patients = with_age(tables.patients(spark, folders["awkward"]))
    altered = patients.withColumn(
        "bmi", F.expr("if(age % 5 = 0, 79, bmi)")
    ).repartition(7)
    expected, actual = (
        collect_rows(impute_bmi(df).drop("bmi", "role")) for df in (patients, altered)
    )
    assert Counter(expected) == Counter(actual)
    assert all(10 <= row[-1] <= 80 for row in expected)


def best_clustering_cost(points: np.ndarray, k: int) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(30):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(30):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == n].mean(axis=0) for n in np.unique(labels)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


@both_folders
def test_clustering_is_near_optimal_and_deterministic(spark, folders, data):
    cohort = [p for p in people(folders[data]) if p.in_cohort and plausible(p)]
    points = np.array([[getattr(p, measure) for measure in MEASURES] for p in cohort])
    patients = tables.patients(spark, folders[data])
    clusters = collect_rows(cluster_cohort(patients))
    assert_same_rows(cluster_cohort(patients.repartition(7)), clusters)

    cluster_ids, sizes, *means, within_ss = np.array(clusters).T
    scaled = points / points.std(axis=0)
    centroids = np.transpose(means) / points.std(axis=0)
    assert list(cluster_ids) == [1, 2, 3, 4, 5] and list(means[0]) == sorted(means[0])
    between_ss = sizes @ ((centroids - scaled.mean(axis=0)) ** 2).sum(axis=1)
    assert (sizes.sum(), within_ss.sum() + between_ss) == pytest.approx(
        (len(points), 3 * len(points))
    )
    expected_sizes = np.bincount(
        ((scaled[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert abs(expected_sizes - sizes).sum() <= 0.04 * len(points)
    assert within_ss.sum() <= 1.03 * best_clustering_cost(scaled, 5)


@pytest.mark.parametrize(
    ("values", "clusters"),
    [
        ([20.1] * 7, 1),
        ([20.1, 20.1, 20.1, 33.3], 2),
        ([20, 20.001, 20.002, 20.003, 20.004, 80], 5),
    ],
)
def test_cluster_count_is_min_of_k_and_distinct_points(spark, values, clusters):
    patients = make_input_df(spark, "patients", [patient(bmi=bmi) for bmi in values])
    result = cluster_cohort(patients).collect()
    assert (len(result), sum(row.patient_count for row in result)) == (
        clusters,
        len(values),
    )


def test_extreme_outliers_form_separate_clusters(spark):
    rows = [patient(bmi=25 + i / 1e7) for i in range(20_000)]
    rows += [patient(bmi=bmi) for bmi in (40, 41, 55, 67, 79, 80)]
    clusters = cluster_cohort(make_input_df(spark, "patients", rows)).collect()
    assert [row.avg_bmi for row in clusters] == pytest.approx(
        [25.001, 40.5, 55, 67, 79.5]
    )


def test_rule_discovery_recovers_known_rule_from_synthetic_data(spark):
    rng, rows = Random(9), []
    for i in range(4_000):
        age, bmi = rng.randrange(100), rng.uniform(15, 45)
        is_high_risk = 60 <= age < 80 and bmi < 24
        disease = (
            "Alpha" if rng.random() < (0.9 if is_high_risk else 0.01) else f"D{i % 50}"
        )
        rows.append(patient(disease, birth_date=2025 - age, bmi=bmi))
    patients = make_input_df(spark, "patients", rows)
    baseline, learned, _ = discover_risk_segments(patients, max_rules=1).collect()
    assert learned.rule == "age BETWEEN 60 AND 79 AND bmi >= 10 AND bmi < 24"
    assert learned.test_f1 > 0.8 and baseline.test_f1 == 0


def test_discovered_rules_match_sql_counts_and_outperform_baseline(spark, folders):
    rules = queries.discover_risk_segments(spark, folders["larger"]).collect()
    for row in rules:
        count_sql = f"""SELECT count(*), count(*) FILTER (in_cohort) FROM ({{{{enriched_patients}}}})
            WHERE disease IS NOT NULL AND ({row.rule})"""
        [counts] = run_sql(folders["larger"], count_sql).fetchall()
        assert counts == (row.patient_count, row.cohort_count)
    assert rules[-1].kind == "combined" and rules[-1].test_f1 > 1.2 * rules[0].test_f1
