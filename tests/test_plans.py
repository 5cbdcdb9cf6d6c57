"""Test skew-safe plans against plain Python references, forcing the large-group code paths."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from caseload.operators import history, profiles, quality, risk
from caseload.plans.components import connected_groups
from caseload.plans.concurrency import run_concurrently
from caseload.plans.local import local_table
from caseload.plans.ordered import OrderedGroups, running_max, running_min, total
from caseload.plans.sampling import stratified_sample
from caseload.plans.scratch import materialize, create_scratch_folder, scratch_scope
from caseload.plans.splits import small_splits
from caseload.sources import tables
from caseload.specs import spec_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_input_df,
    measured,
    patient,
    collect_rows,
    write_row_groups,
)

GROUP_SIZES = {"hot": 300, None: 60, "pair": 2, "single": 1}


@pytest.mark.parametrize("slice_rows", [1, 9, 10**9])
def test_running_aggregates_are_independent_of_slice_size(spark, slice_rows):
    rng = Random(5)
    groups = {
        key: [rng.randrange(-9, 9) for _ in range(size)]
        for key, size in GROUP_SIZES.items()
    }
    rows = [
        (key, i, value)
        for key, values in groups.items()
        for i, value in enumerate(values)
    ]
    df = local_table(
        spark, rng.sample(rows, len(rows)), "key STRING, at INT, value INT"
    )

    ordered = OrderedGroups(df, ["key"], ["at"], slice_rows)
    preceding_df = ordered.preceding(df, sum=total("value"), max=running_max("value"))
    result = ordered.numbered(
        ordered.following(preceding_df, min=running_min("value")), "position"
    )

    def build_expected_row(key, i, value):
        prefix = groups[key][:i]
        suffix = groups[key][i + 1 :]
        prefix_sum = [None, *accumulate(prefix)][-1]
        return (
            key,
            i,
            value,
            prefix_sum,
            max(prefix, default=None),
            min(suffix, default=None),
            i + 1,
        )

    assert_same_rows(result, [build_expected_row(*row) for row in rows])


def test_hot_key_is_split_into_small_slices(spark):
    df = spark.range(60_000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id AS at")
    sliced_df = OrderedGroups(df, ["key"], ["at"], slice_rows=500)._with_slice(df)
    assert (
        sliced_df.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        < 4_000
    )


@pytest.mark.parametrize(
    ("name", "read", "operator"),
    [
        ("patient_history", tables.patient_updates, history.patient_history),
        ("high_risk_bmi_ranks", tables.patients, risk.high_risk_bmi_ranks),
        ("disease_profiles", tables.patients, profiles.disease_profiles),
        (
            "stream_high_risk_alerts",
            lambda *args: history.risk_status(tables.patient_updates(*args)),
            history.high_risk_onsets,
        ),
    ],
)
def test_sliced_operators_match_reference_sql(spark, folders, name, read, operator):
    result = operator(read(spark, folders["awkward"]), slice_rows=3)
    assert_matches_sql(result, folders["awkward"], spec_sql(name))


@pytest.mark.parametrize("one_partition", [True, False])
def test_connected_components_of_long_chains_and_large_groups(
    spark, configure, one_partition
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", one_partition)
    nodes = Random(2).sample(range(1_000), 700)
    chain = nodes[:200]
    clique = nodes[200:690]
    pairs = [nodes[690:692], nodes[692:694]]
    groups = [chain[i : i + 2] for i in range(len(chain))] + [
        clique,
        clique,
        *pairs,
        nodes[-1:],
    ]
    rows = [
        (node, group_id) for group_id, members in enumerate(groups) for node in members
    ]
    rows += [(None, 0), (chain[0], None), (clique[0], None)]

    df = local_table(spark, rows, "item INT, club INT")
    expected = [
        (n, min(comp))
        for comp in (chain, clique, *pairs)
        for n in comp
        if n != min(comp)
    ]
    assert_same_rows(connected_groups(df, "item", "club", "label"), expected)


class TestSampling:
    ROWS = (
        [("copies", -1)] * 1_000
        + [("copies", n) for n in range(2_000)]
        + [(None, None)] * 4
    )

    def draw(self, spark, rows=ROWS, seed=1, null_quota=4, **options):
        quotas = [
            ("copies", 3_000, 900),
            (None, null_quota, null_quota),
            ("absent", 0, 0),
        ]
        sample_df = stratified_sample(
            local_table(spark, rows, "stratum STRING, value INT"),
            ["stratum"],
            local_table(
                spark, quotas, "stratum STRING, available BIGINT, quota BIGINT"
            ),
            seed,
            **options,
        )
        return Counter(collect_rows(sample_df.select("stratum", "value")))

    def test_sizes_are_exact_and_duplicates_are_sampled_individually(self, spark):
        sample = self.draw(spark)
        assert sample <= Counter(self.ROWS)
        assert (sample.total(), sample[None, None]) == (904, 4)
        assert 250 < sample["copies", -1] < 350
        assert 250 < sum(sample["copies", n] for n in range(1_000)) < 350

    def test_sample_is_determined_by_seed(self, spark):
        sample = self.draw(spark)
        assert self.draw(spark, Random(0).sample(self.ROWS, len(self.ROWS))) == sample
        assert self.draw(spark, block=64) == sample
        assert self.draw(spark, margin=0) == sample
        assert self.draw(spark, seed=2) != sample

    def test_unique_option_matches_default_for_distinct_rows(self, spark):
        rows = [("copies", n) for n in range(3_000)] + [(None, n) for n in range(4)]
        assert self.draw(spark, rows, unique=True) == self.draw(spark, rows)

    def test_quota_exceeding_stratum_size_raises(self, spark):
        with pytest.raises(ValueError, match="fewer rows"):
            self.draw(spark, null_quota=5)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def create_scratch_file() -> Path:
        return Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))

    existing_file = create_scratch_file()
    with scratch_scope(spark):
        scoped_files = [
            create_scratch_file(),
            *run_concurrently(spark, create_scratch_file),
        ]
        assert all(file.exists() for file in scoped_files)
    assert existing_file.exists() and create_scratch_file().exists()
    assert not any(file.exists() for file in scoped_files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_small_splits_restores_config_on_error(spark, configure):
    configure("spark.sql.files.maxPartitionBytes", "64m")
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError), small_splits(spark, 1 << 20):
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(1 << 20)
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("limited_by", ["session", "job"])
def test_duplicate_counting_limits_tasks_to_one_split(
    spark, tmp_path, configure, limited_by
):
    rows = [patient(bmi=n) if n % 3 else patient() for n in range(21_000)]
    row_group_bytes = write_row_groups(tmp_path, rows, 500)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", row_group_bytes)
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    options = {"split_bytes": row_group_bytes} if limited_by == "job" else {}
    if limited_by == "session":
        configure("spark.sql.files.maxPartitionBytes", row_group_bytes)
    raw_df = tables.read_table(spark, tmp_path, "patients")
    original_conf = spark.conf.getAll
    with measured(spark) as metrics:
        counts = collect_rows(quality.duplicate_patient_counts(raw_df, **options))
    assert_same_rows(counts, [("Alpha", 21_000, 14_001, 7_000, 6_999 / 210)])
    assert metrics["read"] // 21_000 == 1 and metrics["task_rows"] <= 1_000
    assert spark.conf.getAll == original_conf


def test_duplicates_require_exact_string_match(spark):
    null_row = dict.fromkeys(patient())
    near_duplicates = [
        patient(region=None, income_level="Low"),
        patient(region="Low", income_level=None),
        *(patient(comorbidity=text) for text in ("1", "1.0", "1 ", "", None)),
    ]
    rows = [
        *near_duplicates,
        patient(comorbidity=None),
        patient(""),
        null_row,
        null_row,
    ]
    counts = quality.duplicate_patient_counts(
        make_input_df(spark, "patients", rows, typed=False)
    )
    assert_same_rows(
        counts, [("Alpha", 8, 7, 2, 12.5), ("", 1, 1, 1, 0.0), (None, 2, 1, 2, 50.0)]
    )
    assert quality.duplicate_patient_counts(
        make_input_df(spark, "patients", [], typed=False)
    ).isEmpty()
