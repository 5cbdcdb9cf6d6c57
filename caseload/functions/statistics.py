"""Statistical expressions over named columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseload.functions.parsing import quoted


def percentage(numerator: str, denominator: str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return F.expr(f"try_divide({quoted(numerator)} * 100D, {quoted(denominator)})")


def wilson_interval(successes: str, trials: str, z: float) -> tuple[Column, Column]:
    """Return the lower and upper Wilson score bounds of a proportion, as percentages."""
    x = f"double({quoted(successes)})"
    n = quoted(trials)
    z2 = f"double({z * z})"
    centre = f"({x} + {z2} / 2)"
    margin = f"sqrt({z2} * ({x} * ({n} - {x}) / {n} + {z2} / 4))"
    return (
        F.expr(f"if({x} = 0, 0D, 100 * ({centre} - {margin}) / ({n} + {z2}))"),
        F.expr(f"if({x} = {n}, 100D, 100 * ({centre} + {margin}) / ({n} + {z2}))"),
    )


def fit_elastic_net(
    x: str, y: str, reg_param: float, elastic_net: float = 0.0
) -> list[Column]:
    """Return ``slope`` and ``intercept`` aggregates for an elastic net fit of ``y`` on ``x``.

    With one feature, MLlib's ``LinearRegression`` objective (standardised values, unpenalised
    intercept) has a closed-form solution in terms of the moments. Using aggregates fits any number
    of models in one pass. Rows with a null in either column are skipped; if no rows remain, both
    results are null. A constant ``y`` gives slope 0.
    """
    if reg_param < 0 or not 0 <= elastic_net <= 1:
        raise ValueError("reg_param must be at least 0 and elastic_net from 0 to 1")
    regr_args = f"{quoted(y)}, {quoted(x)}"
    n, sxx, sxy, syy = (
        f"regr_{moment}({regr_args})" for moment in ("count", "sxx", "sxy", "syy")
    )
    lasso = reg_param * elastic_net
    ridge = reg_param * (1 - elastic_net)
    thresholded = (
        f"sign({sxy}) * greatest(abs({sxy}) - double({lasso}) * sqrt({sxx} * {n}), 0D)"
    )
    penalised_slope = (
        f"{thresholded} / {sxx} / (1 + double({ridge}) / sqrt({syy} / {n}))"
    )
    slope = f"CASE WHEN {sxx} > 0 AND {syy} > 0 THEN {penalised_slope} WHEN {n} > 0 THEN 0D END"
    return [
        F.expr(f"{slope} AS slope"),
        F.expr(
            f"regr_avgy({regr_args}) - ({slope}) * regr_avgx({regr_args}) AS intercept"
        ),
    ]
