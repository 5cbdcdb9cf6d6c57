"""Maintain a table of current patients from the update feed.

The ``versions`` table holds each patient's latest update, including deletes. Keeping the latest
version is order-independent and idempotent, so batches may be split anywhere, arrive out of order
and be replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from caseload.operators.history import IS_PRESENT, IS_USABLE, latest_updates
from caseload.plans.concurrency import run_concurrently
from caseload.sources.layouts import PATIENTS
from caseload.sources.store import TableStore

REWRITE_RATIO = 0.1


def merge_patient_updates(
    updates: DataFrame, store: TableStore, rewrite_ratio: float = REWRITE_RATIO
) -> None:
    """Upsert a batch of typed updates; those missing a patient ID or time go to ``quarantine``.

    Uses merge-on-read to avoid rewriting a large table for a small batch. Each batch's latest
    updates are appended as a delta, and the table is compacted once the deltas exceed
    ``rewrite_ratio`` of its base size.
    """

    def upsert_versions() -> None:
        store.append("versions", latest_updates(updates), compact=latest_updates)
        base_size, *delta_sizes = store.sizes("versions")
        if sum(delta_sizes) > rewrite_ratio * base_size:
            store.replace("versions", latest_updates(store.read("versions")))

    def quarantine_invalid_updates() -> None:
        store.append("quarantine", _get_new_invalid_updates(updates, store))

    with store.commit():
        run_concurrently(store.spark, upsert_versions, quarantine_invalid_updates)


def read_current_patients(store: TableStore) -> DataFrame:
    """Return the latest typed record for each non-deleted patient, usable by any report."""
    versions_df = store.read("versions")
    latest_df = (
        latest_updates(versions_df)
        if len(store.folders("versions")) > 1
        else versions_df
    )
    return latest_df.filter(IS_PRESENT).select(
        "patient_id", "update_id", "recorded_at", *PATIENTS.names
    )


def _get_new_invalid_updates(updates: DataFrame, store: TableStore) -> DataFrame:
    invalid_df = updates.filter(f"NOT ({IS_USABLE})").distinct()
    if "quarantine" not in store:
        return invalid_df
    return invalid_df.join(store.read("quarantine"), "update_id", "left_anti")
