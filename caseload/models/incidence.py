"""Weekly forecasts of newly diagnosed patients per disease.

Individual diseases have low counts and occasional spikes, so the forecast is a constant level with
no trend. It is the mean of the last 13 weeks, unless another of the ``FORECAST_METHODS`` has a lower
total error across diseases in every one of several backtests on earlier weeks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.operators.history import IS_PRESENT, IS_USABLE
from caseload.plans.grouping import count_by
from caseload.plans.scratch import materialize

AS_OF_DATE = "2025-12-29"
HORIZON_WEEKS = 5
# Each method is (weeks to average, whether to cap spikes first). The first is the default.
FORECAST_METHODS = ((13, False), (13, True), (26, True), (6, True))
_NUM_BACKTESTS = 3


def forecast_new_cases(
    updates: DataFrame, as_of: str = AS_OF_DATE, horizon: int = HORIZON_WEEKS
) -> DataFrame:
    """Return ``predicted_cases`` per disease for ``horizon`` weeks either side of Monday ``as_of``.

    A case is a patient's first update with a disease. Weeks before ``as_of`` have ``role`` ``test``
    and include ``actual_cases``; the rest have ``role`` ``forecast``. Predictions and method
    selection use only cases from before the first week of their role.
    """
    if date.fromisoformat(as_of).weekday() or horizon < 1:
        raise ValueError("as_of must be a Monday and the horizon at least one week")
    series = materialize(_count_weekly_cases(updates, as_of))
    start_weeks = {"test": -horizon, "forecast": 0}
    methods = _select_best_methods(series, list(start_weeks.values()), horizon)
    role_structs = ", ".join(
        f"('{role}' AS role, {start} AS start, {_trailing_mean_sql(start, *method)} AS predicted_cases)"
        for (role, start), method in zip(start_weeks.items(), methods)
    )
    return (
        series.selectExpr("*", f"inline(array({role_structs}))")
        .selectExpr("*", f"explode(sequence(start, start + {horizon - 1:d})) AS week")
        .selectExpr(
            "disease",
            f"date_add(DATE '{as_of}', 7 * week) AS week_start",
            "role",
            "if(week < 0, nvl(cases[week], 0), NULL) AS actual_cases",
            "predicted_cases",
        )
    )


def _count_weekly_cases(updates: DataFrame, as_of: str) -> DataFrame:
    """Count each disease's ``cases`` by week, where week -1 is the last before ``as_of``."""
    diagnosis_weeks = (
        updates.filter(f"{IS_USABLE} AND {IS_PRESENT} AND disease IS NOT NULL")
        .filter(f"recorded_at < TIMESTAMP_NTZ '{as_of}'")
        .groupBy("patient_id", "disease")
        .agg(
            F.expr(
                f"int(floor(datediff(date(min(recorded_at)), DATE '{as_of}') / 7)) AS week"
            )
        )
    )
    cases_by_week = F.expr(
        "map_from_entries(collect_list((week, patient_count))) AS cases"
    )
    return (
        count_by(diagnosis_weeks, "disease", "week")
        .groupBy("disease")
        .agg(cases_by_week)
    )


def _weekly_counts_sql(start: int, num_weeks: int) -> str:
    return f"transform(sequence({start}, {start + num_weeks - 1}), week -> nvl(cases[week], 0))"


def _trailing_mean_sql(start: int, num_weeks: int, cap_spikes: bool) -> str:
    """Build SQL for the mean count over the ``num_weeks`` weeks before ``start``.

    With ``cap_spikes``, counts are capped at three Poisson standard deviations above the median.
    """
    counts = _weekly_counts_sql(start - num_weeks, num_weeks)
    median = f"sort_array({counts})[{num_weeks // 2}]"
    cap = f"{median} + 3 * sqrt({median} + 1)" if cap_spikes else "double('inf')"
    total = f"aggregate({counts}, 0D, (total, n) -> total + least(n, ceiling))"
    return f"transform(array({cap}), ceiling -> {total} / {num_weeks})[0]"


def _select_best_methods(
    series: DataFrame, start_weeks: list[int], horizon: int
) -> list[tuple[int, bool]]:
    """For each start week, select the lowest-error method that beats the default in every backtest.

    Falls back to the default if no method does.
    """

    def squared_error_sql(origin: int, method: tuple[int, bool]) -> str:
        actual = _weekly_counts_sql(origin, horizon)
        sse = f"aggregate({actual}, 0D, (total, n) -> total + pow(n - level, 2))"
        method_sse = f"transform(array({_trailing_mean_sql(origin, *method)}), level -> {sse})[0]"
        return f"nvl(sum(CAST({method_sse} AS DECIMAL(38, 6))), 0)"

    def backtest_origins(start: int) -> range:
        return range(start - _NUM_BACKTESTS * horizon, start, horizon)

    trials = sorted(
        {
            (o, method)
            for start in start_weeks
            for o in backtest_origins(start)
            for method in FORECAST_METHODS
        }
    )
    errors = dict(
        zip(
            trials,
            series.selectExpr(*(squared_error_sql(*trial) for trial in trials)).first(),
        )
    )

    def select_method(origins: range) -> tuple[int, bool]:
        candidates = [
            m
            for m in FORECAST_METHODS
            if all(errors[o, m] < errors[o, FORECAST_METHODS[0]] for o in origins)
        ]
        return min(
            candidates,
            key=lambda m: sum(errors[o, m] for o in origins),
            default=FORECAST_METHODS[0],
        )

    return [select_method(backtest_origins(start)) for start in start_weeks]
