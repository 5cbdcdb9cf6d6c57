"""Small test cases with expected results calculated by hand, independently of the SQL statements."""

from __future__ import annotations

from datetime import date

from caseload.jobs import queries as jobs
from caseload.operators import queries
from caseload.sources.store import TableStore
from tests.support import (
    assert_same_rows,
    cause,
    day,
    high_risk,
    patient,
    update,
    write_data_folder,
)

YOUNG = {"birth_date": 2000}
OLD = {"birth_date": 1950}


def test_age_specific_rates(spark, tmp_path):
    rows = (
        [patient(**YOUNG)] * 5 + [patient("Beta", **YOUNG)] * 5 + [patient(**OLD)] * 4
    )
    result_df = queries.age_specific_rates(
        spark, write_data_folder(tmp_path, patients=rows), z=2
    )
    # Wilson score intervals: 1/2 +/- sqrt(3.5)/7 for 5 of 10, and [4/8, 1] for 4 of 4.
    half_width = 100 * 3.5**0.5 / 7
    expected = [
        ("20-39", "Female", 10, 5, 50.0, 50 - half_width, 50 + half_width),
        ("60-79", "Female", 4, 4, 100.0, 50.0, 100.0),
    ]
    assert_same_rows(result_df, expected)


def test_age_standardized_rates(spark, tmp_path):
    # Both countries have case rates of 50% (young) and 100% (old); 10 of the 16 patients are young.
    def make_country_rows(country: str, young_pairs: int, old_count: int) -> list[dict]:
        young_rows = [
            patient(disease, country=country, **YOUNG) for disease in ("Alpha", "Beta")
        ]
        return young_rows * young_pairs + [patient(country=country, **OLD)] * old_count

    data_dir = write_data_folder(
        tmp_path, patients=make_country_rows("A", 4, 2) + make_country_rows("B", 1, 4)
    )
    expected = [("A", 10, 6, 60.0, 68.75), ("B", 6, 5, 500 / 6, 68.75)]
    assert_same_rows(queries.age_standardized_rates(spark, data_dir), expected)


def test_regional_excess(spark, tmp_path):
    # Alpha rates are 1/4 (young) and 3/4 (old). The young-to-old ratio is 3:1 in North, 1:3 in South.
    rows = [
        patient(**YOUNG),
        patient("Beta", **YOUNG),
        patient("Beta", **YOUNG),
        patient(**OLD),
    ]
    rows += [patient("Beta", region="South", **age_group) for age_group in (YOUNG, OLD)]
    rows += [patient(region="South", **OLD)] * 2
    expected = [
        ("Alpha", "A", "North", 2, 1.5, 4 / 3),
        ("Beta", "A", "North", 2, 2.5, 0.8),
        ("Alpha", "A", "South", 2, 2.5, 0.8),
        ("Beta", "A", "South", 2, 1.5, 4 / 3),
    ]
    assert_same_rows(
        queries.regional_excess(spark, write_data_folder(tmp_path, patients=rows)),
        expected,
    )


def test_risk_odds_ratios(spark, tmp_path):
    # The odds ratio is 1 in each age stratum; smoking only looks harmful due to confounding by age.
    def make_stratum_rows(age_group: dict, counts: tuple[int, ...]) -> list[dict]:
        templates = [
            patient(d, smoking_status=s, **age_group)
            for d in ("Alpha", "Beta")
            for s in ("Yes", "No")
        ]
        return [row for row, count in zip(templates, counts) for _ in range(count)]

    data_dir = write_data_folder(
        tmp_path,
        patients=make_stratum_rows(YOUNG, (1, 2, 2, 4))
        + make_stratum_rows(OLD, (4, 2, 2, 1)),
    )
    result_df = queries.risk_odds_ratios(spark, data_dir).filter("exposure = 'smoking'")
    expected = [
        ("Alpha", "smoking", 5, 4, 4, 5, 25 / 16, 1.0),
        ("Beta", "smoking", 4, 5, 5, 4, 16 / 25, 1.0),
    ]
    assert_same_rows(result_df, expected)


def test_masked_segment_release(spark, tmp_path):
    rows = (
        [high_risk()] * 5
        + [high_risk(gender="Male")] * 3
        + [high_risk(gender="Other")] * 2
    )
    rows += [high_risk(income_level="High")] * 4 + [
        high_risk(income_level="Medium")
    ] * 2
    rows += [high_risk(region="South")] * 4
    expected = [
        (0, "North", "Low", "Female", 5),
        (1, "North", "Low", None, 5),
        (2, "North", None, None, 6),
    ]
    data_dir = write_data_folder(tmp_path, patients=rows)
    assert_same_rows(queries.masked_segment_release(spark, data_dir), expected)


UPDATES = [
    update(1, 1, 0, patient()),
    update(2, 1, 4, patient(bmi=24)),
    update(3, 1, 10, high_risk()),
    update(4, 2, 0, patient()),
    update(5, 2, 10, high_risk("Beta")),
    update(6, 3, 0, patient()),
    update(7, 3, 30, kind="remove"),
    update(8, 4, 0, patient()),
    update(9, 4, 20, high_risk()),
]


def test_patient_history(spark, tmp_path):
    result_df = queries.patient_history(
        spark, write_data_folder(tmp_path, patient_updates=UPDATES)
    )
    expected = [
        (1, day(0), day(10), "Alpha", False, 2),
        (1, day(10), None, "Alpha", True, 1),
        (3, day(0), day(30), "Alpha", False, 1),
    ]
    assert_same_rows(result_df.filter("patient_id IN (1, 3)"), expected)


def test_time_to_high_risk_censors_a_patient_whose_diagnosis_changes(spark, tmp_path):
    result_df = queries.time_to_high_risk(
        spark, write_data_folder(tmp_path, patient_updates=UPDATES)
    )
    expected = [
        ("Alpha", 10, 4, 1, 1, 75.0),
        ("Alpha", 20, 2, 1, 0, 37.5),
        ("Alpha", 30, 1, 0, 1, 37.5),
    ]
    assert_same_rows(result_df, expected)


def test_month_end_top_diseases(spark, tmp_path):
    result_df = queries.month_end_top_diseases(
        spark, write_data_folder(tmp_path, patient_updates=UPDATES)
    )
    expected = [
        (date(2025, 1, 1), 1, "Alpha", 3),
        (date(2025, 1, 1), 2, "Beta", 1),
        (date(2025, 2, 1), 1, "Alpha", 2),
        (date(2025, 2, 1), 2, "Beta", 1),
    ]
    assert_same_rows(result_df, expected)


def test_cause_weight_fit(spark, tmp_path):
    # For 8 matched patients, weights 0.6 and 0.2 give expected counts 6 and 2: chi-square = 4/6 + 4/2.
    causes = [
        cause("Alpha", "S1", "0.6"),
        cause("Alpha", "S1", "0.1"),
        cause("Alpha", "S2", "0.2"),
    ]
    rows = [patient(subgroup_id=code) for code in ("S1", "S2", "unlisted")] * 4
    data_dir = write_data_folder(tmp_path, patients=rows, disease_groups=causes)
    assert_same_rows(
        queries.cause_weight_fit(spark, data_dir), [("Alpha", 2, 8, 8 / 3, 2.0)]
    )


def test_cost_group_totals(spark, tmp_path):
    # Each priced subgroup is allocated 2 of the 4 patients; X splits its share between two groups.
    data_dir = write_data_folder(
        tmp_path,
        patients=[patient()] * 4 + [patient("Unpriced")],
        disease_catalog=[
            {"disease_id": i, "subgrp_id": code, "disease_name": "Alpha"}
            for i, code in enumerate(["X", "X", "Y"])
        ],
        subgroup_costs=[
            {"subgrp_id": "X", "cost": 100, "group_ids": "G1, G2,G1,"},
            {"subgrp_id": "Y", "cost": 10, "group_ids": "G2"},
        ],
    )
    assert_same_rows(
        queries.cost_group_totals(spark, data_dir),
        [("G1", 1.0, 100.0), ("G2", 3.0, 120.0)],
    )


def test_backtest_forecasts(spark, tmp_path):
    # Fitting counts 1 and 3 gives 2 + (year - 2019.5) * 2 / 1.01. Only holdout year 2021 has patients.
    rows = [patient(birth_date=year) for year in (2019, 2020, 2020, 2020, 2021, 2021)]
    expected = [("Alpha", 2020, 2, 2 + 3.5 * 2 / 1.01 - 2 / 5, (1 + 4 * 3) / 5)]
    assert_same_rows(
        queries.backtest_forecasts(spark, write_data_folder(tmp_path, patients=rows)),
        expected,
    )


def test_caseload_flows(spark, tmp_path):
    updates = [
        *UPDATES,
        update(10, 1, 90, patient("Beta")),
        update(11, 5, 90, patient(None)),
    ]
    january, february, april = (date(2025, month, 1) for month in (1, 2, 4))
    expected = [
        (january, "Alpha", 0, 3, 0, 0, 0, 3),
        (january, "Beta", 0, 1, 0, 0, 0, 1),
        (february, "Alpha", 3, 0, 0, 0, 1, 2),
        (february, "Beta", 1, 0, 0, 0, 0, 1),
        (april, "Alpha", 2, 0, 0, 1, 0, 1),
        (april, "Beta", 1, 0, 1, 0, 0, 2),
        (april, None, 0, 1, 0, 0, 0, 1),
    ]
    data_dir = write_data_folder(tmp_path, patient_updates=updates)
    assert_same_rows(queries.caseload_flows(spark, data_dir), expected)


def test_anonymize_patients(spark, tmp_path):
    def make_patients(
        ages: list[int], disease: str = "Alpha", **overrides
    ) -> list[dict]:
        return [patient(disease, birth_date=2025 - age, **overrides) for age in ages]

    # The first age range extends to 30 to include a second disease; age 90 merges into the second range.
    rows = make_patients([10] * 6 + [40, 41, 42, 43, 90, 200]) + make_patients(
        [30, 44], "Beta"
    )
    rows += make_patients([20] * 5, region="South") + make_patients(
        [70], "Beta", region="East"
    )
    data_dir = write_data_folder(tmp_path, patients=rows)
    output_dir = str(tmp_path / "out")
    release_df = jobs.anonymize_patients(spark, data_dir, output_dir)
    expected = [
        (False, "North", 10, 30, 7),
        (False, "North", 40, 90, 6),
        (True, None, 20, 70, 6),
    ]
    assert_same_rows(
        release_df.groupBy("pooled", "region", "age_from", "age_to").count(), expected
    )
    assert_same_rows(TableStore(spark, output_dir).read("summary"), [(19, 1)])


def test_link_orphan_updates(spark, tmp_path):
    known_records = [(1, patient()), (1, patient(bmi=23)), (2, patient(region="South"))]
    orphan_records = [patient(bmi=24), patient(region=None), patient(birth_date=1981)]
    orphan_records += [
        patient("Beta", bmi=None),
        patient("Beta", bmi=None, gender="Male"),
    ]
    records = known_records + [(None, record) for record in orphan_records]
    updates = [
        update(i, patient_id, 0, record)
        for i, (patient_id, record) in enumerate(records)
    ]
    data_dir = write_data_folder(tmp_path, patient_updates=updates * 2)
    output_dir = str(tmp_path / "out")
    expected = [
        (3, 1, 8, 1),
        (4, None, 8, 2),
        (5, None, None, 0),
        (6, 1, 7, 1),
        (7, None, None, 0),
    ]
    assert_same_rows(jobs.link_orphan_updates(spark, data_dir, output_dir), expected)
    store = TableStore(spark, output_dir)
    assert_same_rows(store.read("review").select("update_id"), [(4,), (5,), (7,)])
    assert_same_rows(
        store.read("feed").groupBy("recovered").count(), [(True, 4), (False, 12)]
    )
