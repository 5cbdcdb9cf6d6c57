"""Streaming jobs that track high-risk patients from the update feed.

Patient statuses are stored in a table rather than in per-key streaming state. A stateful function
would process all of a patient's updates in one task; aggregates and sliced windows avoid that skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caseload.functions.criteria import is_high_risk
from caseload.operators.cohorts import filter_cohort, top_k_by_count
from caseload.operators.history import (
    IS_PRESENT,
    IS_USABLE,
    VERSION_COLUMNS,
    high_risk_onsets,
    latest_updates,
    risk_status,
)
from caseload.operators.risk import SEGMENT_KEYS
from caseload.plans.concurrency import run_concurrently
from caseload.plans.counters import merge_counts
from caseload.plans.grouping import sum_by
from caseload.plans.keyed import append_keyed, lookup_by_key
from caseload.sources.store import TableStore
from caseload.streaming.sink import start_store_sink

_RISK_DETAILS = [*SEGMENT_KEYS, "bmi", "comorbidity"]
_COUNT_KEYS = ["disease", "high_risk", *SEGMENT_KEYS, "outlier"]

# BMIs that fail this check, such as NaN, are counted by value instead of added to the decimal sum.
_FITS_DECIMAL = "bmi < 1e6"


def start_high_risk_alerts(
    updates: DataFrame, output: str, **trigger
) -> StreamingQuery:
    """Append a row to ``alerts`` whenever an incoming update makes a patient high-risk.

    Batches must arrive ordered by ``received_at``, then ``update_id``. Duplicate and stale updates
    are ignored, and alerts are never retracted.
    """

    def process_batch(batch: DataFrame, store: TableStore) -> None:
        existing = _lookup_stored_versions(store, batch)
        statuses = latest_updates(
            batch.select("patient_id", *VERSION_COLUMNS, "high_risk")
        )
        run_concurrently(
            store.spark,
            lambda: store.append("alerts", high_risk_onsets(batch, existing)),
            lambda: append_keyed(
                store, "versions", statuses, "patient_id", latest_updates
            ),
        )

    return start_store_sink(risk_status(updates), output, process_batch, **trigger)


def start_current_high_risk_segments(
    updates: DataFrame, output: str, **trigger
) -> StreamingQuery:
    """Publish high-risk ``segments`` for the top disease among current patients after each batch.

    Each batch subtracts its patients' previous records from the ``tally`` table and adds the new
    ones. The sums are exact, so a replaced value is fully retracted, even if it was NaN.
    Updates may arrive in any order.
    """

    def process_batch(batch: DataFrame, store: TableStore) -> None:
        existing = _lookup_stored_versions(store, batch)
        latest = latest_updates(batch)
        incoming = append_keyed(store, "versions", latest, "patient_id", latest_updates)
        if existing is None:
            deltas = _to_count_deltas(incoming, 1)
        else:
            additions = _to_count_deltas(
                latest_updates(existing.unionByName(incoming)), 1
            )
            deltas = additions.union(_to_count_deltas(latest_updates(existing), -1))
        store.replace(
            "segments",
            _build_segment_report(merge_counts(store, "tally", deltas, _COUNT_KEYS)),
        )

    records = (
        updates.filter(IS_USABLE)
        .withColumn("high_risk", is_high_risk())
        .selectExpr(
            "patient_id",
            *VERSION_COLUMNS,
            f"{IS_PRESENT} AS present",
            "disease",
            "high_risk",
            *(f"if(high_risk, {column}, NULL) AS {column}" for column in _RISK_DETAILS),
        )
    )
    return start_store_sink(records, output, process_batch, **trigger)


def _lookup_stored_versions(store: TableStore, batch: DataFrame) -> DataFrame | None:
    """Return the stored versions of the batch's patients, or None if the table does not exist."""
    if "versions" not in store:
        return None
    return lookup_by_key(store, "versions", batch, "patient_id")


def _to_count_deltas(records: DataFrame, sign: int) -> DataFrame:
    return records.filter("present").selectExpr(
        "disease",
        "high_risk",
        *SEGMENT_KEYS,
        f"if({_FITS_DECIMAL}, NULL, bmi) AS outlier",
        f"{sign:d}L AS patient_count",
        f"CAST(if({_FITS_DECIMAL}, {sign:d} * bmi, 0) AS DECIMAL(38, 15)) AS bmi_sum",
        f"CAST(coalesce({sign:d} * comorbidity, 0) AS DECIMAL(38, 0)) AS comorbidity_sum",
    )


def _build_segment_report(totals: DataFrame) -> DataFrame:
    top_disease = top_k_by_count(sum_by(totals, ["disease"], "patient_count"), 1)
    bmi_total = "double(sum(bmi_sum)) + coalesce(sum(outlier * patient_count), 0)"
    return (
        filter_cohort(totals, top=top_disease)
        .filter("high_risk")
        .groupBy("disease", *SEGMENT_KEYS)
        .agg(
            F.expr("sum(patient_count) AS high_risk_count"),
            F.expr(f"({bmi_total}) / sum(patient_count) AS avg_bmi"),
            F.expr(
                "double(sum(comorbidity_sum)) / sum(patient_count) AS avg_comorbidity"
            ),
        )
    )
