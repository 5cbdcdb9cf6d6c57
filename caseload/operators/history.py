"""Patient history derived from the registry's change data capture (CDC) feed.

Each update is a full patient record or a delete. Updates are applied in order of ``recorded_at``
and then ``update_id``, regardless of out-of-order or duplicate delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions.criteria import is_high_risk
from caseload.operators.cohorts import TOP_K
from caseload.plans.grouping import (
    null_safe_join,
    last_per_group,
    most_frequent_first,
    top_per_group,
)
from caseload.plans.ordered import (
    SLICE_ROWS,
    OrderedGroups,
    running_max,
    running_min,
    total,
)
from caseload.plans.scratch import materialize

VERSION_COLUMNS = ["recorded_at", "update_id"]
IS_USABLE = "patient_id IS NOT NULL AND recorded_at IS NOT NULL"
IS_PRESENT = "NOT (update_kind <=> 'remove')"


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return each patient's latest valid update, keeping tombstones to block late, stale updates."""
    return last_per_group(updates.filter(IS_USABLE), ["patient_id"], VERSION_COLUMNS)


def patient_history(updates: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Build an SCD Type 2 history of each patient's ``disease`` and ``high_risk`` status.

    ``valid_to`` is the time of the delete or change that closed the period, or null if it is open.
    Updates with the same timestamp are deduplicated to the highest ``update_id``. Patients with
    very many updates are processed in slices to limit skew.
    """
    valid_updates = updates.filter(IS_USABLE)
    status = F.when(
        F.expr(IS_PRESENT), F.struct("disease", is_high_risk().alias("high_risk"))
    )
    deduplicated = last_per_group(
        valid_updates.select("patient_id", *VERSION_COLUMNS, status.alias("status")),
        ["patient_id", "recorded_at"],
        ["update_id"],
    )
    timeline = OrderedGroups(valid_updates, ["patient_id"], ["recorded_at"], slice_rows)
    steps = timeline.preceding(
        deduplicated,
        earlier=total(F.lit(1)),
        previous=running_max(F.struct("recorded_at", "status")),
    ).selectExpr(
        "patient_id",
        "recorded_at",
        "status",
        "coalesce(earlier, 0) AS step",
        "NOT (status <=> previous.status) AS changes",
    )
    change_point = F.expr("if(changes, struct(recorded_at, step), NULL)")
    return (
        timeline.following(
            steps, later=total(F.lit(1)), ending=running_min(change_point)
        )
        .filter("changes AND status IS NOT NULL")
        .selectExpr(
            "patient_id",
            "recorded_at AS valid_from",
            "ending.recorded_at AS valid_to",
            "status.*",
            "coalesce(ending.step - step, later + 1, 1) AS update_count",
        )
    )


def time_to_high_risk(updates: DataFrame) -> DataFrame:
    """Compute each disease's Kaplan-Meier curve of time to high-risk onset.

    Each non-high-risk period of :func:`patient_history` is one observation. It ends in an onset if
    a high-risk period of the same disease follows immediately. Otherwise it is censored by a
    delete, a new diagnosis (even a high-risk one), or the end of the feed.
    Each duration in calendar ``days`` reports the periods still ``at_risk``, those that end as
    ``onsets`` or ``censored``, and ``free_pct``, the estimated percentage still onset-free.
    """
    periods = materialize(patient_history(updates))
    onsets = periods.filter("high_risk").selectExpr(
        "patient_id", "disease", "valid_from AS valid_to", "true AS onset"
    )
    feed_end = updates.filter(IS_USABLE).selectExpr("max(recorded_at)").scalar()
    outcome_counts = (
        null_safe_join(
            periods.filter("NOT high_risk"), onsets, onsets.columns[:-1], "left"
        )
        .withColumn("until", F.coalesce("valid_to", feed_end))
        .groupBy("disease", F.expr("datediff(date(until), date(valid_from)) AS days"))
        .agg(
            F.expr("count(onset) AS onsets"),
            F.expr("count_if(onset IS NULL) AS censored"),
        )
    )
    disease_window = Window.partitionBy("disease")
    at_risk = F.expr("sum(onsets + censored)").over(
        disease_window.orderBy(F.desc("days"))
    )
    survival = F.product(F.expr("1 - onsets / at_risk")).over(
        disease_window.orderBy("days")
    )
    curve = outcome_counts.select(
        "disease", "days", at_risk.alias("at_risk"), "onsets", "censored"
    )
    return curve.withColumn("free_pct", survival * 100)


def month_end_top_diseases(updates: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` diseases by registered patients at the end of each month with updates."""
    active_caseloads = caseload_flows(updates).filter("closing_count > 0")
    order = most_frequent_first("disease", "closing_count")
    return top_per_group(
        active_caseloads, ["month_start"], order, k, "disease_rank"
    ).selectExpr(
        "month_start", "disease_rank", "disease", "closing_count AS patient_count"
    )


def caseload_flows(updates: DataFrame) -> DataFrame:
    """Compute each disease's patient inflows and outflows for each month with updates.

    The change from ``opening_count`` to ``closing_count`` is split into patients who ``entered``
    the registry, ``moved_in`` from another disease, ``moved_out`` to one, or were ``removed``.
    Intermediate states within a month are ignored.

    To avoid a full snapshot per month, each patient's last update of a month is compared with their
    previous month-end state, and counts are running sums. Both windows see at most one row per
    month in each partition.
    """
    valid_updates = updates.filter(IS_USABLE).selectExpr(
        "patient_id",
        "trunc(date(recorded_at), 'month') AS month",
        *VERSION_COLUMNS,
        f"if({IS_PRESENT}, struct(disease), NULL) AS state",
    )
    flows = ("entered", "moved_in", "moved_out", "removed")
    net_change = "entered + moved_in - moved_out - removed"
    changes = (
        last_per_group(valid_updates, ["patient_id", "month"], VERSION_COLUMNS)
        .withColumn(
            "before",
            F.lag("state").over(Window.partitionBy("patient_id").orderBy("month")),
        )
        .filter("NOT state <=> before")
        .selectExpr(
            "month",
            """stack(2, state, if(before IS NULL, 'entered', 'moved_in'),
                before, if(state IS NULL, 'removed', 'moved_out')) AS (side, flow)""",
        )
        .filter("side IS NOT NULL")
        .groupBy("side.disease", "month")
        .agg(*(F.expr(f"count_if(flow = '{flow}') AS {flow}") for flow in flows))
    )
    disease_window = Window.partitionBy("disease").orderBy("month")
    months = valid_updates.select("month").distinct().agg(F.collect_list("month"))
    in_fill_range = "m = month OR (closing_count > 0 AND m > month AND (until IS NULL OR m < until))"
    return (
        changes.withColumn(
            "closing_count", F.expr(f"sum({net_change})").over(disease_window)
        )
        .withColumn("until", F.lead("month").over(disease_window))
        .withColumn("months", months.scalar())
        .selectExpr(
            "*", f"explode(filter(months, m -> {in_fill_range})) AS month_start"
        )
        .withColumns(
            {flow: F.expr(f"if(month_start = month, {flow}, 0)") for flow in flows}
        )
        .withColumn("opening_count", F.expr(f"closing_count - ({net_change})"))
        .select("month_start", "disease", "opening_count", *flows, "closing_count")
    )


def high_risk_onsets(
    arrivals: DataFrame, known: DataFrame | None = None, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return the updates that make a patient high-risk, evaluated in arrival order.

    Both inputs are :func:`risk_status` rows; ``known`` holds previously applied state. An update is
    applied only if it is newer than all its patient's earlier arrivals, so the status it replaces
    is their running maximum, and no row-by-row state is needed.
    """
    arrival_order = ["received_at", "update_id"]
    ordered_arrivals = OrderedGroups(
        arrivals, ["patient_id"], arrival_order, slice_rows
    )
    rows = arrivals.distinct()
    if known is not None:
        # These rows have a null received_at, so they sort before every arrival.
        initial_state = known.select("patient_id", *VERSION_COLUMNS, "high_risk")
        rows = rows.unionByName(initial_state, allowMissingColumns=True)
    version = "struct(recorded_at, update_id)"
    return (
        ordered_arrivals.preceding(
            rows,
            previous=running_max(F.expr(f"struct({version} AS version, high_risk)")),
        )
        .filter("received_at IS NOT NULL AND high_risk")
        .filter(
            f"previous IS NULL OR ({version} > previous.version AND NOT previous.high_risk)"
        )
        .selectExpr(
            "update_id",
            "patient_id",
            "recorded_at",
            "disease",
            "bmi",
            "comorbidity",
            "previous.version.update_id AS previous_update_id",
        )
    )


def risk_status(updates: DataFrame) -> DataFrame:
    """Select the alert columns from valid updates and add ``high_risk``, false for deletes."""
    return updates.filter(IS_USABLE).select(
        "patient_id",
        *VERSION_COLUMNS,
        "received_at",
        "disease",
        "bmi",
        "comorbidity",
        (is_high_risk() & F.expr(IS_PRESENT)).alias("high_risk"),
    )
