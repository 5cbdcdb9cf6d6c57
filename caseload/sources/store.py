"""A job's output folder: named Parquet tables with atomic multi-table commits.

Overwriting a Parquet folder corrupts it if the job fails midway, and appending duplicates rows on
a rerun. Instead, every write goes to a new folder, and a small commit file, written last, lists
the folders that make up each table::

    <folder>/<table>/<commit number>-<random>/part-*.parquet
    <folder>/_commits/<commit number>.json

A *published* table is intended for downstream tools. After the commit, its files are moved into
``<folder>/<table>`` itself, which any Parquet reader can open, and the previous run's files are
moved back to their staging location under ``<folder>/_runs``.

Nothing is deleted; :meth:`TableStore.unused_folders` lists folders that are no longer referenced.
Only one writer per folder is supported at a time.
"""

from __future__ import annotations

import copy
import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caseload.sources.filesystem import Folder

# Compact appended parts once this many accumulate. Parts that reach the size threshold are skipped.
COMPACT_AFTER = 8
COMPACTION_THRESHOLD_BYTES = 16 << 30

_RUNS_DIR = "_runs"
_PART_NAME_PATTERN = re.compile(r"/\d{12}-[0-9a-f]{12}$")


class TableStore:
    """The tables under ``folder``, as of the latest commit when the store was opened."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, folder)
        self._in_commit = False
        latest_version = self._latest_commit()
        self._state = (
            json.loads(self._folder.read_text(_commit_file(latest_version)))
            if latest_version
            else {"number": 0, "tables": {}, "properties": {}}
        )
        self._finish_publishing()

    def __contains__(self, table: str) -> bool:
        return table in self._state["tables"]

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._state["tables"]))

    @property
    def path(self) -> str:
        """The root folder of the store."""
        return self._folder.path

    @property
    def properties(self) -> dict:
        """The properties accumulated across commits."""
        return dict(self._state["properties"])

    def folders(self, table: str) -> list[str]:
        """Return the Parquet folders that hold the table's current rows."""
        return [self._location(part) for part in self._table(table)["parts"]]

    def sizes(self, table: str) -> list[int]:
        """Return the size in bytes of each of the table's folders, oldest first."""
        return [part["bytes"] for part in self._table(table)["parts"]]

    def read(self, table: str) -> DataFrame:
        """Read the table, including any pending writes from the open commit."""
        metadata = self._table(table)
        return self._read_parts(
            StructType.fromJson(metadata["schema"]), metadata["parts"]
        )

    def unused_folders(self) -> list[str]:
        """List folders that were replaced or never committed. Call only while no job is writing."""
        tables = [
            name for name in self._folder.list("") if not name.startswith(("_", "."))
        ]
        tables += [f"{_RUNS_DIR}/{name}" for name in self._folder.list(_RUNS_DIR)]
        used = {f"{self.path}/{part['name']}" for part in _list_parts(self._state)}
        found = (
            f"{self.path}/{t}/{name}" for t in tables for name in self._folder.list(t)
        )
        return [
            folder
            for folder in found
            if _PART_NAME_PATTERN.search(folder) and folder not in used
        ]

    @contextmanager
    def commit(self, **properties: object) -> Iterator[None]:
        """Atomically commit this context's writes and ``properties``, or roll back on error."""
        if self._in_commit:
            raise RuntimeError("a commit is already open")
        old_state = copy.deepcopy(self._state)
        self._in_commit = True
        self._state["number"] += 1
        self._state["properties"].update(properties)
        try:
            yield
            removed = (
                part
                for part in _list_parts(old_state)
                if part not in _list_parts(self._state)
            )
            self._state["unpublished"] = [part for part in removed if "entries" in part]
            self._folder.create_text(
                _commit_file(self._state["number"]), json.dumps(self._state)
            )
        except BaseException:
            self._state = old_state
            raise
        finally:
            self._in_commit = False
        self._finish_publishing()

    def publish(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the table so that a direct Parquet read of its folder returns only ``df``."""
        part = self._write_part(f"{_RUNS_DIR}/{table}", df, partition_by)
        entries = self._folder.list(part["name"])
        publish_metadata = {
            "table": table,
            "entries": entries,
            "commit": self._state["number"],
        }
        self._set_parts(table, df.schema, [part | publish_metadata])

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``df`` and read it back."""
        self._set_parts(table, df.schema, [self._write_part(table, df, partition_by)])
        return self.read(table)

    def append(
        self,
        table: str,
        df: DataFrame,
        compact: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Append ``df`` to the table and read back only the appended rows.

        Small recent parts are periodically compacted into one using ``compact``, which may merge
        rows that readers would merge anyway. A large older part is skipped until the newer parts
        together reach its size, so the cost of a batch scales with the batch rather than the table.
        """
        new_part = self._write_part(table, df)
        parts = [*(self._table(table)["parts"] if table in self else []), new_part]
        num_skipped = _count_parts_to_skip([part["bytes"] for part in parts])
        if len(parts) - num_skipped >= COMPACT_AFTER:
            compacted_df = compact(self._read_parts(df.schema, parts[num_skipped:]))
            parts[num_skipped:] = [self._write_part(table, compacted_df)]
        self._set_parts(table, df.schema, parts)
        return self._read_parts(df.schema, [new_part])

    def withdraw(self, table: str) -> None:
        """Unregister the table if it exists, without deleting its files."""
        self._require_commit()
        self._state["tables"].pop(table, None)

    def _latest_commit(self) -> int:
        """Find the latest commit by exponential search, avoiding a directory listing.

        Relies on commits being numbered consecutively from 1.
        """

        def is_missing(version: int) -> bool:
            return not self._folder.has(_commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _table(self, table: str) -> dict:
        if table not in self:
            raise KeyError(f"{self.path} has no table {table!r}")
        return self._state["tables"][table]

    def _require_commit(self) -> None:
        if not self._in_commit:
            raise RuntimeError("tables change only inside `with store.commit():`")

    def _write_part(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> dict:
        self._require_commit()
        name = f"{table}/{self._state['number']:012d}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(f"{self.path}/{name}", partitionBy=list(partition_by) or None)
        return {"name": name, "bytes": self._folder.size(name)}

    def _read_parts(self, schema: StructType, parts: list[dict]) -> DataFrame:
        folders = map(self._location, parts)
        return self.spark.read.schema(schema).parquet(
            *folders, pathGlobFilter="part-*.parquet"
        )

    def _location(self, part: dict) -> str:
        is_pending = self._in_commit and part.get("commit") == self._state["number"]
        return f"{self.path}/{part['name'] if is_pending else part.get('table', part['name'])}"

    def _finish_publishing(self) -> None:
        """Apply the latest commit's file moves, including any left over from an interrupted job."""
        current = {
            part["table"]: part
            for part in _list_parts(self._state)
            if "entries" in part
        }
        staged = {
            table: self._folder.list(part["name"]) for table, part in current.items()
        }
        for old_part in self._state.get("unpublished", []):
            table = old_part["table"]
            stale_entries = set(old_part["entries"]).intersection(
                self._folder.list(table)
            )
            if table in current:
                stale_entries -= set(current[table]["entries"]).difference(
                    staged[table]
                )
            self._move(stale_entries, table, old_part["name"])
        for table, part in current.items():
            self._move(staged[table], part["name"], table)

    def _move(self, entries: Iterable[str], source: str, target: str) -> None:
        for entry in entries:
            try:
                self._folder.move(f"{source}/{entry}", f"{target}/{entry}")
            except FileExistsError:
                # A concurrent reader may have already moved this entry when opening the store.
                if not self._folder.has(f"{target}/{entry}"):
                    raise

    def _set_parts(self, table: str, schema: StructType, parts: list[dict]) -> None:
        self._state["tables"][table] = {"schema": schema.jsonValue(), "parts": parts}


def _list_parts(state: dict) -> list[dict]:
    return [part for table in state["tables"].values() for part in table["parts"]]


def _commit_file(version: int) -> str:
    return f"_commits/{version:012d}.json"


def _count_parts_to_skip(sizes: list[int]) -> int:
    """Count the oldest parts to exclude from compaction.

    Skip through the last part that reaches the size threshold, then keep skipping while a part is
    larger than all newer parts combined.
    """
    start = max(
        (i + 1 for i, size in enumerate(sizes) if size >= COMPACTION_THRESHOLD_BYTES),
        default=0,
    )
    candidates = (
        i for i in range(start, len(sizes)) if sizes[i] <= sum(sizes[i + 1 :])
    )
    return next(candidates, len(sizes))
