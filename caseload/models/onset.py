"""Prediction of high-risk onset from historical patient outcomes.

Training uses several point-in-time snapshots of the registry, each at least one horizon before the
cutoff, so every label was known by the cutoff. The model is the onset rate among patients with the
same features. It is refined one feature at a time, with each finer rate shrunk toward the coarser
one, so rare and unseen combinations fall back gracefully. Training only counts rows, so the result
is independent of partitioning.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions.criteria import (
    BMI_THRESHOLD,
    MIN_COMORBIDITY,
    SMOKER_STATUS,
    is_high_risk,
)
from caseload.operators.history import IS_PRESENT, IS_USABLE
from caseload.plans.grouping import null_safe_join
from caseload.plans.scratch import materialize

CUTOFF_DATE = "2025-10-01"
HORIZON_DAYS = 90
# Sample size at which a finer rate has the same weight as the coarser one.
SMOOTHING = 50
_LOOKS, _DAYS_BETWEEN_LOOKS = 4, 30

_CRITERIA = (
    f"bmi > {BMI_THRESHOLD}",
    f"smoking_status = '{SMOKER_STATUS}'",
    f"comorbidity >= {MIN_COMORBIDITY}",
)
_CRITERIA_MET_EXPRS = [f"int(({criterion}) IS TRUE)" for criterion in _CRITERIA]
# Ordered coarse to fine. Each has low cardinality, so the model has a few hundred rows at most.
_FEATURE_EXPRS = {
    "criteria_met": " + ".join(_CRITERIA_MET_EXPRS),
    "which_criteria": f"concat({', '.join(_CRITERIA_MET_EXPRS)})",
    "nearly_obese": f"(bmi BETWEEN {BMI_THRESHOLD - 2} AND {BMI_THRESHOLD}) IS TRUE",
}


def predict_high_risk_onset(
    updates: DataFrame, cutoff: str = CUTOFF_DATE, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Predict each patient's ``risk`` of becoming high-risk within ``horizon_days`` of ``cutoff``.

    Only patients who are present and not high-risk at the cutoff are scored. ``turned_high_risk``
    is the outcome observed in the feed over the horizon; ``risk`` uses only data before the cutoff.
    """
    if horizon_days < 1:
        raise ValueError(f"horizon_days must be at least 1, got {horizon_days}")
    horizon = timedelta(horizon_days)
    cutoff_time = datetime.fromisoformat(cutoff)
    training_times = [
        cutoff_time - horizon - timedelta(_DAYS_BETWEEN_LOOKS * n)
        for n in range(_LOOKS)
    ]
    snapshots = materialize(
        _build_labelled_snapshots(updates, [cutoff_time, *training_times], horizon)
    )
    rates = F.broadcast(_estimate_onset_rates(snapshots))
    return null_safe_join(
        snapshots.filter("look = 0"), rates, list(_FEATURE_EXPRS)
    ).select("patient_id", "disease", "turned_high_risk", "risk")


def _build_labelled_snapshots(
    updates: DataFrame, snapshot_times: list[datetime], horizon: timedelta
) -> DataFrame:
    """Return the patients eligible for onset in each snapshot (``look``), with their outcome."""

    def snapshot_sql(index: int, snapshot_time: datetime) -> str:
        start, end = (
            f"TIMESTAMP_NTZ '{bound}'"
            for bound in (snapshot_time, snapshot_time + horizon)
        )
        return f"""({index} AS look, max(state) FILTER (WHERE recorded_at < {start}) AS state,
            any(high_risk AND recorded_at >= {start} AND recorded_at < {end})
            AS turned_high_risk)"""

    features_sql = ", ".join(
        f"{expr} AS {name}" for name, expr in _FEATURE_EXPRS.items()
    )
    state_sql = f"(recorded_at, update_id, {IS_PRESENT} AND NOT high_risk AS open, disease, {features_sql})"
    return (
        updates.filter(IS_USABLE)
        .withColumn("high_risk", is_high_risk() & F.expr(IS_PRESENT))
        .withColumn("state", F.expr(state_sql))
        .groupBy("patient_id")
        .agg(
            F.expr(
                f"array({', '.join(snapshot_sql(*pair) for pair in enumerate(snapshot_times))}) AS looks"
            )
        )
        .selectExpr("patient_id", "inline(looks)")
        .filter("state.open")
        .selectExpr(
            "patient_id",
            "look",
            "turned_high_risk",
            *(f"state.{n}" for n in ["disease", *_FEATURE_EXPRS]),
        )
    )


def _estimate_onset_rates(snapshots: DataFrame) -> DataFrame:
    """Estimate the smoothed onset rate per feature combination, using only the training snapshots.

    Under the prior, each criterion met triples the risk.
    """
    counts = snapshots.groupBy(*_FEATURE_EXPRS).agg(
        F.expr("count_if(look > 0) AS seen"),
        F.expr("count_if(look > 0 AND turned_high_risk) AS onsets"),
    )
    risk = F.expr("0.01 * pow(3, criteria_met)")
    for depth in range(1, len(_FEATURE_EXPRS) + 1):
        window = Window.partitionBy(*list(_FEATURE_EXPRS)[:depth])
        onsets, observations = (
            F.sum(column).over(window) for column in ("onsets", "seen")
        )
        risk = (onsets + SMOOTHING * risk) / (observations + SMOOTHING)
    return counts.select(*_FEATURE_EXPRS, risk.alias("risk"))
