"""Tests for streaming jobs using synthetic micro-batches, restarting the query between batches."""

from __future__ import annotations

import math
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from caseload.sources.layouts import PATIENTS
from caseload.sources.store import TableStore
from caseload.sources.tables import SCHEMAS
from caseload.streaming import cases, files, queries, rankings, risk
from tests.support import (
    HEADER,
    arrow_table,
    assert_same_rows,
    cause,
    csv_text,
    day,
    delivery,
    make_input_df,
    high_risk,
    patient,
    collect_rows,
    update,
)


class StreamHarness:
    """Writes input rows to Parquet and runs a streaming job until they are processed."""

    def __init__(self, spark, folder, table, start_query):
        self.spark = spark
        self.table = table
        self.start = start_query
        self.inbox = folder / "inbox"
        self.output = folder / "output"
        self.inbox.mkdir()

    def send(self, *rows: dict) -> TableStore:
        file_index = len(list(self.inbox.iterdir()))
        pq.write_table(
            arrow_table(self.table, rows), self.inbox / f"{file_index}.parquet"
        )
        raw_df = self.spark.readStream.schema(SCHEMAS[self.table]).parquet(
            str(self.inbox)
        )
        stream_df = raw_df if self.table == "patient_files" else PATIENTS.typed(raw_df)
        self.start(stream_df, str(self.output)).awaitTermination()
        return TableStore(self.spark, self.output)

    def send_and_crash(self, *rows: dict, committed: bool) -> None:
        """Process rows, then simulate a crash just before or after the table commit."""
        self.send(*rows)
        for log_dir in (
            ["_checkpoint/commits"]
            if committed
            else ["_checkpoint/commits", "_commits"]
        ):
            latest_commit = max((self.output / log_dir).glob("[0-9]*"))
            for path in [
                latest_commit,
                *latest_commit.parent.glob(f".{latest_commit.name}.crc"),
            ]:
                path.unlink()


crash_points = pytest.mark.parametrize(
    "committed", [False, True], ids=["before_commit", "after_commit"]
)


@crash_points
def test_each_delivery_is_stored_exactly_once(spark, tmp_path, committed):
    harness = StreamHarness(spark, tmp_path, "patient_files", files.start_patient_files)
    harness.send_and_crash(
        delivery(1, csv_text(patient(), high_risk())), committed=committed
    )
    store = harness.send(delivery(2, None), delivery(3, HEADER))
    expected = [(1, True, 2, 1), (2, False, 0, 0), (3, True, 0, 0)]
    assert_same_rows(files.delivery_summary(store), expected)


@crash_points
def test_top_diseases_accumulates_counts_for_unranked_diseases(
    spark, tmp_path, committed
):
    harness = StreamHarness(
        spark, tmp_path, "patients", partial(rankings.start_top_diseases, k=1)
    )
    store = harness.send(patient(), patient(), patient("Beta"))
    assert collect_rows(store.read("top_diseases")) == [(1, "Alpha", 2)]
    harness.send_and_crash(patient("Beta"), committed=committed)
    assert collect_rows(harness.send(patient("Beta")).read("top_diseases")) == [
        (1, "Beta", 3)
    ]


def test_cause_contributions_update_when_top_disease_changes(spark, tmp_path):
    groups_df = make_input_df(
        spark, "disease_groups", [cause("Alpha", "S1"), cause("Beta", "S2", "0.25")]
    )
    start_query = partial(rankings.start_cause_contributions, disease_groups=groups_df)
    harness = StreamHarness(spark, tmp_path, "patients", start_query)
    store = harness.send(patient(), patient("Beta", subgroup_id="S2"))
    assert collect_rows(store.read("cause_contributions")) == [
        ("Alpha", 1, "S1", 50.0, 100.0)
    ]
    store = harness.send(patient("Beta"))
    assert collect_rows(store.read("cause_contributions")) == [
        ("Beta", 2, "S2", 25.0, 50.0)
    ]


@crash_points
def test_emits_one_alert_per_transition_to_high_risk(spark, tmp_path, committed):
    harness = StreamHarness(
        spark, tmp_path, "patient_updates", risk.start_high_risk_alerts
    )
    first_update = update(1, 7, 1, high_risk())
    harness.send(first_update, first_update, update(2, 7, 2, high_risk()))
    removal = update(3, 7, 5, high_risk(), kind="remove")
    harness.send_and_crash(removal, update(4, 8, 5, high_risk()), committed=committed)
    stale_update = update(5, 7, 3, high_risk(), received=6)
    store = harness.send(
        stale_update,
        first_update,
        update(6, 7, 7, high_risk()),
        update(7, 8, 7, high_risk()),
    )
    alerts_df = store.read("alerts").select("update_id", "previous_update_id")
    assert_same_rows(alerts_df, [(1, None), (4, None), (6, 3)])


@crash_points
def test_segment_aggregates_exclude_superseded_values(spark, tmp_path, committed):
    harness = StreamHarness(
        spark, tmp_path, "patient_updates", risk.start_current_high_risk_segments
    )
    store = harness.send(
        update(1, 1, 5, high_risk(bmi="NaN")),
        update(2, 2, 5, high_risk(bmi="1e300")),
        update(3, 3, 5, high_risk(region="South")),
    )
    assert math.isnan(store.read("segments").filter("region = 'North'").first().avg_bmi)
    harness.send_and_crash(
        update(4, 1, 6, high_risk(bmi=31)),
        update(5, 3, 6, kind="remove"),
        committed=committed,
    )
    store = harness.send(
        update(6, 2, 7, high_risk(bmi=33)), update(7, 3, 1, high_risk())
    )
    assert collect_rows(store.read("segments")) == [
        ("Alpha", "North", "Low", "Female", 2, 32.0, 2.0)
    ]


@crash_points
def test_daily_cases_deduplicates_and_quarantines_late_records(
    spark, tmp_path, committed
):
    harness = StreamHarness(spark, tmp_path, "patient_updates", cases.start_daily_cases)
    on_time_case = update(1, None, 0, high_risk(), "add", received=7)
    late_case = update(2, 2, 0, patient(), "add", received=7.001)
    harness.send(on_time_case, late_case, update(3, 3, 400, patient(None), "add"))
    harness.send_and_crash(
        on_time_case, update(4, 4, 0.5, patient(), "add"), committed=committed
    )
    store = harness.send(late_case, update(5, 5, 0, patient(), "change"))
    expected = [(day(0).date(), "Alpha", 2, 1), (day(400).date(), None, 1, 0)]
    assert_same_rows(store.read("daily_cases"), expected)
    assert collect_rows(store.read("late_cases").select("update_id")) == [(2,)]


def test_late_cases_can_retract_a_surge(spark, tmp_path):
    def make_add_updates(first_id, count, recorded_day):
        return [
            update(first_id + i, i, recorded_day, patient(), "add", 50)
            for i in range(count)
        ]

    harness = StreamHarness(spark, tmp_path, "patient_updates", cases.start_case_surges)
    store = harness.send(
        *make_add_updates(0, 1, 0),
        *make_add_updates(10, 5, 27),
        *make_add_updates(20, 5, 28),
    )
    assert collect_rows(store.read("surges")) == [("Alpha", day(28).date(), 5, 1.5)]
    assert harness.send(*make_add_updates(30, 4, 8)).read("surges").isEmpty()


def test_replay_persists_tables_and_rejects_existing_output(spark, folders, tmp_path):
    ranking_df = queries.stream_top_diseases(
        spark, folders["awkward"], str(tmp_path), batches=1
    )
    assert collect_rows(
        TableStore(spark, tmp_path).read("top_diseases")
    ) == collect_rows(ranking_df)
    with pytest.raises(FileExistsError, match="count its rows again"):
        queries.stream_top_diseases(spark, folders["awkward"], str(tmp_path))


def test_rejects_tables_from_a_different_checkpoint(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "patient_files", files.start_patient_files)
    with TableStore(spark, harness.output).commit(query_id="another", batch_id=3):
        pass
    with pytest.raises(StreamingQueryException, match="checkpoint that is gone"):
        harness.send(delivery(1, HEADER))
