"""Streaming surveillance of newly registered cases (the ``add`` updates in the feed).

The feed can redeliver a message at any later time. A watermark would drop late data, so these jobs
deduplicate against a table of processed cases instead. A duplicate has the same ``received_at`` as
the original, which limits the lookup to the stored files for that time range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caseload.functions.criteria import is_high_risk
from caseload.plans.concurrency import run_concurrently
from caseload.plans.counters import merge_counts
from caseload.sources.store import TableStore
from caseload.streaming.sink import start_store_sink

LATE_AFTER_HOURS = 168


def start_daily_cases(
    updates: DataFrame, output: str, late_after_hours: int = LATE_AFTER_HOURS, **trigger
) -> StreamingQuery:
    """Maintain new and high-risk case counts per recorded day and disease in ``daily_cases``.

    A case received more than ``late_after_hours`` after it was recorded goes to ``late_cases``.
    """
    is_late = f"received_at > recorded_at + INTERVAL {late_after_hours:d} HOURS"

    def process_batch(batch: DataFrame, store: TableStore) -> None:
        cases = _append_new_cases(batch, store)
        on_time_deltas = cases.filter(f"NOT {is_late}").selectExpr(
            "date(recorded_at) AS recorded_day",
            "disease",
            "1L AS new_cases",
            "bigint(high_risk) AS high_risk_cases",
        )
        run_concurrently(
            store.spark,
            lambda: merge_counts(
                store, "daily_cases", on_time_deltas, ["recorded_day", "disease"]
            ),
            lambda: store.append("late_cases", cases.filter(is_late)),
        )

    flagged_cases = _extract_cases(updates, is_high_risk().alias("high_risk"))
    return start_store_sink(flagged_cases, output, process_batch, **trigger)


def start_case_surges(updates: DataFrame, output: str, **trigger) -> StreamingQuery:
    """Update ``weekly_cases`` and publish its :func:`case_surges` as ``surges`` after each batch.

    Cases count toward the week they were recorded in, however late they arrive, so late data can
    add or remove a surge flag for a past week.
    """

    def process_batch(batch: DataFrame, store: TableStore) -> None:
        cases = _append_new_cases(batch, store).selectExpr(
            "disease",
            "trunc(date(recorded_at), 'week') AS week_start",
            "1L AS new_cases",
        )
        weekly_cases = merge_counts(
            store, "weekly_cases", cases, ["disease", "week_start"]
        )
        store.replace("surges", case_surges(weekly_cases))

    return start_store_sink(
        _extract_cases(updates).filter("disease IS NOT NULL"),
        output,
        process_batch,
        **trigger,
    )


def case_surges(
    weekly_cases: DataFrame,
    baseline_weeks: int = 4,
    factor: float = 2,
    min_cases: int = 5,
) -> DataFrame:
    """Return weeks with at least ``min_cases`` cases and over ``factor`` times their ``baseline``.

    The baseline is the disease's mean over the preceding calendar weeks, counting empty weeks as 0.
    The first weeks of the feed have no full baseline and are never flagged.
    """
    baseline_days = 7 * baseline_weeks
    disease_window = Window.partitionBy("disease").orderBy(F.unix_date("week_start"))
    baseline_window = disease_window.rangeBetween(-baseline_days, -1)
    first_eligible_week = weekly_cases.selectExpr(
        f"date_add(min(week_start), {baseline_days:d})"
    ).scalar()
    return (
        weekly_cases.withColumn(
            "baseline", F.sum("new_cases").over(baseline_window) / baseline_weeks
        )
        .fillna(0.0, ["baseline"])
        .filter(
            f"new_cases >= {min_cases:d} AND new_cases > double({factor}) * baseline"
        )
        .filter(F.col("week_start") >= first_eligible_week)
    )


def _extract_cases(updates: DataFrame, *extra_columns: Column) -> DataFrame:
    return updates.filter("update_kind = 'add' AND recorded_at IS NOT NULL").select(
        "update_id",
        "patient_id",
        "recorded_at",
        "received_at",
        "disease",
        *extra_columns,
    )


def _append_new_cases(batch: DataFrame, store: TableStore) -> DataFrame:
    """Deduplicate the batch against the ``cases`` table, then append and return the new cases."""
    new_cases = batch.distinct()
    if "cases" in store:
        min_received_at = batch.selectExpr("min(received_at)").scalar()
        existing_cases = store.read("cases").filter(
            F.col("received_at") >= min_received_at
        )
        new_cases = new_cases.join(existing_cases, "update_id", "left_anti")
    return store.append("cases", new_cases)
