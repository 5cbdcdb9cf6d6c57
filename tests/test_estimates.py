"""Tests comparing sketches and samples with exact results, and name matching with brute force."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random

import pytest

from caseload.jobs import queries as jobs
from caseload.operators import queries, samples, sketches, spelling
from caseload.plans.local import local_table
from caseload.sources import tables
from caseload.sources.store import TableStore
from caseload.specs import spec_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    cause,
    make_input_df,
    measured,
    patient,
    people,
    collect_rows,
    run_sql,
    write_data_folder,
)

all_folders = pytest.mark.parametrize("data", ["larger", "awkward", "empty"])


@all_folders
def test_approx_distinct_patients_is_within_tolerance(spark, folders, data):
    exact_sql = """SELECT disease_name, coalesce(month, 'all'), count(*), count(DISTINCT patient_id)
        FROM (SELECT *, strftime(recorded_at, '%Y-%m') AS month FROM patient_updates)
        WHERE patient_id IS NOT NULL AND month IS NOT NULL AND disease_name IS NOT NULL
        GROUP BY disease_name, ROLLUP (month)"""
    expected = sorted(run_sql(folders[data], exact_sql).fetchall())
    estimates = sorted(
        collect_rows(jobs.approx_distinct_patients(spark, folders[data]))
    )
    assert estimates == [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2)) for row in expected
    ]


def test_sketches_stay_small_and_merge_across_loads(spark):
    updates = spark.range(300_000).selectExpr(
        "id AS patient_id",
        "TIMESTAMP_NTZ '2025-03-01' AS recorded_at",
        "'Alpha' AS disease",
    )
    monthly_df = sketches.monthly_patient_sketches(updates)
    assert len(monthly_df.first().sketch) < 20_000
    for row in sketches.estimate_distinct_patients(
        monthly_df.union(monthly_df)
    ).collect():
        assert (row.row_count, row.approx_patients) == (
            600_000,
            pytest.approx(300_000, rel=0.03),
        )


@all_folders
def test_approx_bmi_quantiles_are_within_rank_tolerance(spark, folders, data):
    groups = defaultdict(list)
    for person in people(folders[data]):
        if person.bmi is not None and math.isfinite(person.bmi):
            groups[person.disease, person.age_group].append(person.bmi)
    result = queries.approx_bmi_quantiles(spark, folders[data]).collect()

    assert_same_rows(
        [row[:3] for row in result], [(*key, len(groups[key])) for key in groups]
    )
    for row in result:
        values = groups[row[:2]]
        assert list(row[3:]) == sorted(row[3:])
        for name, quantile in sketches.QUANTILES.items():
            assert row[name] in values
            assert sum(value < row[name] for value in values) <= (
                quantile + 0.01
            ) * len(values)
            assert sum(value <= row[name] for value in values) >= (
                quantile - 0.01
            ) * len(values)


@all_folders
def test_frequent_segments_match_exact_counts(spark, folders, data):
    counts = Counter(
        tuple(getattr(p, key) for key in sketches.SEGMENT_KEYS)
        for p in people(folders[data])
    )
    total_patients = counts.total()
    expected = [
        (*segment, n) for segment, n in counts.items() if n * 2_000 >= total_patients
    ]
    assert_same_rows(queries.approx_frequent_segments(spark, folders[data]), expected)


def identity(row) -> str:
    """Return a NaN-safe comparison key built from the ten patient columns."""
    return repr(
        [value + 0.0 if isinstance(value, float) else value for value in row[:10]]
    )


@pytest.mark.parametrize("data", ["sample", "awkward", "null_leads", "empty"])
def test_controls_match_cohort_in_every_stratum(spark, folders, data):
    def sizes(rows):
        return Counter((row.country, row.gender, row.age_group) for row in rows)

    diagnosed = [
        person for person in people(folders[data]) if person.disease is not None
    ]
    candidates = [person for person in diagnosed if not person.in_cohort]
    controls = queries.matched_controls(spark, folders[data]).collect()
    assert sizes(controls) == sizes(p for p in diagnosed if p.in_cohort) & sizes(
        candidates
    )
    assert Counter(map(identity, controls)) <= Counter(map(identity, candidates))


def test_controls_are_independent_of_row_order(spark, folders):
    patients = tables.patients(spark, folders["sample"])
    repartitioned_controls = samples.matched_controls(patients.repartition(5))
    assert_same_rows(
        samples.matched_controls(patients), collect_rows(repartitioned_controls)
    )


@all_folders
def test_stored_sample_estimates_age_distribution(spark, folders, tmp_path, data):
    diagnosed = [
        person for person in people(folders[data]) if person.disease is not None
    ]
    totals = Counter(person.disease for person in diagnosed)
    counts = Counter((person.disease, person.age_group) for person in diagnosed)
    estimates = jobs.sampled_age_group_prevalence(
        spark, folders[data], str(tmp_path)
    ).collect()

    assert len(estimates) == len({row[:2] for row in estimates}) == 6 * len(totals)
    for disease, age_group, patient_count, sample_size, estimate in estimates:
        assert (patient_count, sample_size) == (
            totals[disease],
            min(totals[disease], 1_000),
        )
        atol = 1e-9 if sample_size == patient_count else 6
        assert estimate == pytest.approx(
            100 * counts[disease, age_group] / patient_count, abs=atol
        )

    sample = TableStore(spark, tmp_path).read("sample").collect()
    assert Counter(map(identity, sample)) <= Counter(map(identity, diagnosed))
    assert sum(row.weight for row in sample) == pytest.approx(len(diagnosed))


def test_duplicate_rows_do_not_bias_sample(spark):
    rows = [patient(birth_date=2020)] * 2_000 + [patient(bmi=n) for n in range(4_000)]
    sample = samples.sample_each_disease(make_input_df(spark, "patients", rows))
    under_20 = (
        samples.estimate_age_group_prevalence(sample)
        .filter("age_group = '0-19'")
        .first()
    )
    assert under_20.estimated_pct == pytest.approx(100 / 3, abs=5)


def test_sampling_avoids_full_table_shuffle(spark, tmp_path):
    rng = Random(2)
    diseases = ["Alpha"] * 500 + ["Beta"] * 19_500
    rows = [patient(disease, region=rng.randbytes(200).hex()) for disease in diseases]
    patients = tables.patients(spark, write_data_folder(tmp_path, patients=rows))
    with measured(spark) as metrics:
        assert len(samples.sample_each_disease(patients, size=100).collect()) == 200
    assert metrics["shuffled"] < 2_000
    with measured(spark) as metrics:
        assert len(samples.matched_controls(patients, disease="Alpha").collect()) == 500
    assert metrics["shuffle_bytes"] < 400 * len(rows) / 4


def test_standardizes_case_whitespace_accents_and_initials(spark, tmp_path):
    decomposed = "E\N{COMBINING ACUTE ACCENT}st"
    rows = [
        patient("Unlisted pox", region="\N{LATIN CAPITAL LETTER E WITH ACUTE}st")
    ] * 30
    rows += [
        patient(name, region=decomposed) for name in ("UNLISTED POX", " unlisted pox")
    ]
    rows += [
        patient("Unlisted poks", region=decomposed, gender="F", smoking_status="n")
    ]
    rows += [patient("Listed ague", gender=g) for g in ["Male"] * 20 + ["Mixed", "M"]]
    rows += [patient(name, gender="Male") for name in ("LISTED AGUE", "Listed agve")]
    causes = [cause("Listed ague", "S1"), cause("LISTED AGUE", "S1")]
    data = write_data_folder(tmp_path, patients=rows, disease_groups=causes)
    result = queries.standardize_patients(spark, data).collect()
    assert Counter(row.disease for row in result) == {
        "Unlisted pox": 33,
        "Listed ague": 24,
    }
    assert Counter(row.gender for row in result) == {
        "Female": 33,
        "Male": 22,
        "Mixed": 1,
        "M": 1,
    }
    assert len({(row.region, row.smoking_status) for row in result}) == 2


def test_custom_corrections_preserve_row_count_and_reject_conflicts(spark):
    patients = make_input_df(spark, "patients", [patient(gender="W")] * 3)
    schema = "column_name STRING, written STRING, corrected STRING"
    corrections = [("gender", "W", "Female")] * 2 + [("gender", "W", None)]
    result = spelling.standardize_patients(
        patients, local_table(spark, corrections, schema)
    )
    assert [row.gender for row in result.collect()] == ["Female"] * 3
    conflicting_df = local_table(
        spark, [*corrections, ("gender", "W", "Woman")], schema
    )
    with pytest.raises(ValueError, match="gender 'W' has several corrections"):
        spelling.standardize_patients(patients, conflicting_df)


def test_corrects_rare_typos_but_keeps_frequent_similar_names(spark, tmp_path):
    canonical = patient("Anaemia 1")
    similar = patient("Anaemia 2")
    rows = [canonical] * 10 + [similar] * 2 + [patient("anemia 1", gender="female ")]
    data = write_data_folder(
        tmp_path, patients=rows, disease_groups=[cause("Anaemia 1", "S1")]
    )
    standardized = collect_rows(
        queries.standardize_patients(spark, data).select("disease", "gender")
    )
    assert Counter(standardized) == {
        ("Anaemia 1", "Female"): 11,
        ("Anaemia 2", "Female"): 2,
    }


def test_name_matching_agrees_with_brute_force(spark, tmp_path):
    # Generate synthetic names and misspell each with up to three random edits.
    rng = Random(11)
    alphabet = "abBé\N{COMBINING ACUTE ACCENT}ư\U0001d538 "

    def misspell(name):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(name))
            inserted = rng.choice(["", *alphabet[::2], ""])
            name = name[:pos] + inserted + name[pos + rng.randrange(2) :]
        return name

    lengths = [*range(14)] * 6 + [*range(74, 82), 900]
    reference_names = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    data = write_data_folder(
        tmp_path,
        patients=[patient(misspell(name)) for name in reference_names * 25],
        disease_groups=[cause(name, "S1") for name in reference_names],
    )
    assert_matches_sql(
        queries.match_disease_names(spark, data), data, spec_sql("match_disease_names")
    )
