"""Test that TableStore commits are atomic across tables."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from caseload.plans.keyed import append_keyed, lookup_by_key
from caseload.sources.filesystem import Folder
from caseload.sources.store import COMPACT_AFTER, TableStore
from tests.support import measured, collect_rows


def ids(store: TableStore, table: str) -> list[int]:
    return sorted(row.id for row in store.read(table).collect())


def make_range_df(spark, start: int, end: int):
    return spark.range(start, end, numPartitions=1)


def test_failed_commit_rolls_back_all_tables(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with store.commit(step=1):
        store.append("log", make_range_df(spark, 0, 2))
        store.replace("report", make_range_df(spark, 0, 1))
    with pytest.raises(ZeroDivisionError), store.commit(step=2):
        store.append("log", make_range_df(spark, 2, 4))
        store.replace("report", make_range_df(spark, 5, 6))
        assert ids(store, "log") == [0, 1, 2, 3]
        assert ids(TableStore(spark, tmp_path), "log") == [0, 1]
        raise ZeroDivisionError

    for reader in (store, TableStore(spark, tmp_path)):
        assert (ids(reader, "log"), ids(reader, "report")) == ([0, 1], [0])
        assert reader.properties == {"step": 1}
    assert len(store.unused_folders()) == 2


def test_replace_does_not_affect_existing_readers_or_unmanaged_files(spark, tmp_path):
    (tmp_path / "report").mkdir()
    (tmp_path / "report" / "notes.txt").write_text("mine")
    store = TableStore(spark, tmp_path)
    with store.commit():
        previous_df = store.replace("report", make_range_df(spark, 0, 3))
    [previous_folder] = store.folders("report")
    with store.commit():
        store.replace("report", make_range_df(spark, 7, 8))
    assert (previous_df.count(), ids(store, "report")) == (3, [7])
    assert store.unused_folders() == [previous_folder]
    assert Path(tmp_path, "report", "notes.txt").exists()


def test_published_folder_contains_only_latest_run_and_unmanaged_files(spark, tmp_path):
    (tmp_path / "report").mkdir()
    (tmp_path / "report" / "_notes.txt").write_text("mine")
    store = TableStore(spark, tmp_path)
    for end in (5, 3):
        with store.commit():
            store.publish("report", make_range_df(spark, 0, end))
    assert pq.read_table(tmp_path / "report").to_pydict() == {"id": [0, 1, 2]}
    [previous_folder] = store.unused_folders()
    assert pq.read_table(previous_folder).num_rows == 5

    with store.commit():
        store.withdraw("report")
    assert [file.name for file in (tmp_path / "report").iterdir()] == ["_notes.txt"]


@pytest.mark.parametrize("moves", range(7))
def test_publish_recovers_from_failure_at_any_move(spark, tmp_path, monkeypatch, moves):
    def publish(start: int) -> None:
        store = TableStore(spark, tmp_path)
        with store.commit():
            df = make_range_df(spark, start, start + 2).selectExpr(
                "id", "int(id % 2) AS part"
            )
            store.publish("report", df, partition_by=["part"])

    remaining_moves = iter(range(moves))
    original_move = Folder.move

    def move_or_fail(*args) -> None:
        if next(remaining_moves, None) is None:
            raise InterruptedError
        original_move(*args)

    publish(0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", move_or_fail)
        publish(10)
    expected = [10, 11] if moves else [0, 1]
    assert ids(TableStore(spark, tmp_path), "report") == expected
    assert sorted(pq.read_table(tmp_path / "report")["id"].to_pylist()) == expected


def test_single_key_lookup_avoids_full_state_scan(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with store.commit():
        append_keyed(store, "state", spark.range(1_000_000), "id")
    with measured(spark) as metrics:
        assert collect_rows(
            lookup_by_key(store, "state", make_range_df(spark, 77, 78), "id")
        ) == [(77,)]
    assert 0 < metrics["read"] < 100_000
    assert lookup_by_key(store, "state", make_range_df(spark, 0, 0), "id").isEmpty()


def test_compaction_merges_small_parts_and_skips_large_part(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with store.commit():
        store.append("log", make_range_df(spark, 100, 50_100))
        [large_folder] = store.folders("log")
        for i in range(COMPACT_AFTER):
            appended_df = store.append(
                "log", make_range_df(spark, i, i + 2), lambda df: df.distinct()
            )
    assert appended_df.count() == 2
    assert len(store.folders("log")) == 2 and large_folder in store.folders("log")
    assert ids(store, "log") == [*range(COMPACT_AFTER + 1), *range(100, 50_100)]


def test_conflicting_commit_from_second_writer_raises(spark, tmp_path):
    first_writer = TableStore(spark, tmp_path)
    second_writer = TableStore(spark, tmp_path)
    with first_writer.commit(writer="one"):
        pass
    with pytest.raises(FileExistsError), second_writer.commit(writer="other"):
        pass
    assert TableStore(spark, tmp_path).properties == {"writer": "one"}


def test_write_outside_commit_and_read_of_missing_table_raise(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with pytest.raises(RuntimeError, match="only inside"):
        store.replace("report", make_range_df(spark, 0, 1))
    with pytest.raises(KeyError, match="no table"):
        store.read("report")
