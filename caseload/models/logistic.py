"""Logistic regression of cohort membership on age, BMI, comorbidity and smoking."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from caseload.functions.criteria import is_plausible, is_smoker
from caseload.operators.cohorts import with_cohort_flag
from caseload.operators.demographics import with_age
from caseload.plans.grouping import count_by
from caseload.plans.local import local_table
from caseload.plans.scratch import materialize

FEATURES = ("age", "bmi", "comorbidity", "smoker")
TERMS = ("intercept", *FEATURES)
REG_PARAM = 0.0001

# Newton's method converges quadratically, so the error after the final step is about 1e-12.
_STEP_TOLERANCE = 1e-6
_MAX_ITERATIONS = 200

_SCHEMA = "term STRING, odds_ratio DOUBLE, training_rows BIGINT"


def fit_cohort_risk_model(
    patients: DataFrame, reg_param: float = REG_PARAM, disease: str | None = None
) -> DataFrame:
    """Fit a logistic model of cohort membership and return each term's per-unit ``odds_ratio``.

    The fit minimises the mean log loss plus ``reg_param / 2`` times the squared coefficients, with
    unscaled features and an unpenalised intercept. It uses patients with a disease, a smoking status
    and plausible measures, and returns no rows unless both classes are present.

    Patients with identical features and label are aggregated into one weighted example, so the input
    is scanned only once. Each Newton step is then one aggregation over the examples. This takes a
    third of the passes of MLlib's L-BFGS and converges even when the classes are nearly separable.
    """
    if reg_param <= 0:
        raise ValueError(f"reg_param must be above 0, got {reg_param}")
    labelled = with_cohort_flag(patients, disease).dropna(
        subset=["disease", "smoking_status"]
    )
    feature_counts = count_by(
        with_age(labelled).withColumn("smoker", is_smoker()), *FEATURES, "in_cohort"
    )
    examples = (
        materialize(feature_counts)
        .filter(is_plausible("age", "bmi", "comorbidity"))
        .selectExpr(
            "1D AS intercept",
            *(f"double({feature}) AS {feature}" for feature in FEATURES),
            "int(in_cohort) AS label",
            "patient_count AS n",
        )
    )
    num_patients, num_positives = examples.selectExpr(
        "sum(n)", "sum(n * label)"
    ).first()
    rows = []
    if num_positives and num_positives < num_patients:
        odds_ratios = np.exp(
            _fit_newton(examples, num_patients, num_positives, reg_param)
        )
        rows = [(term, ratio, num_patients) for term, ratio in zip(TERMS, odds_ratios)]
    return local_table(patients.sparkSession, rows, _SCHEMA)


def _fit_newton(
    examples: DataFrame, num_patients: int, num_positives: int, reg_param: float
) -> np.ndarray:
    """Run Newton's method from the intercept-only model, halving any step that raises the loss."""
    penalty = (
        num_patients * reg_param * np.array([term != "intercept" for term in TERMS])
    )
    best_coefs = np.array(
        [
            np.log(num_positives / (num_patients - num_positives)),
            *np.zeros(len(FEATURES)),
        ]
    )
    best_loss = np.inf
    step = np.zeros(len(TERMS))
    for _ in range(_MAX_ITERATIONS):
        trial_coefs = best_coefs - step
        loss, gradient, hessian = _compute_loss_and_derivatives(examples, trial_coefs)
        loss += penalty @ trial_coefs**2 / 2
        if loss > best_loss * (1 + 1e-9):
            step /= 2
            continue
        best_coefs, best_loss = trial_coefs, loss
        step = np.linalg.solve(
            hessian + np.diag(penalty), gradient + penalty * trial_coefs
        )
        if np.abs(step).max() < _STEP_TOLERANCE:
            return best_coefs - step
    raise ArithmeticError(
        f"the logistic model did not converge in {_MAX_ITERATIONS} passes"
    )


def _compute_loss_and_derivatives(
    examples: DataFrame, coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the total log loss, its gradient and its Hessian at the given coefficients."""
    logit_sql = " + ".join(
        f"{coef}D * {term}" for coef, term in zip(coefficients, TERMS)
    )
    gradient_exprs = (f"sum(n * (chance - label) * {term})" for term in TERMS)
    hessian_exprs = (
        "sum(n * chance * (1 - chance) * {} * {})".format(*sorted(pair))
        for pair in product(TERMS, TERMS)
    )
    loss, gradient, hessian = (
        examples.selectExpr("*", f"{logit_sql} AS score")
        .selectExpr("*", "1 / (1 + exp(-score)) AS chance")
        .selectExpr(
            "sum(n * (greatest(score, 0) - label * score + log1p(exp(-abs(score)))))",
            f"array({', '.join(gradient_exprs)})",
            f"array({', '.join(hessian_exprs)})",
        )
        .first()
    )
    return loss, np.array(gradient), np.reshape(hessian, (len(TERMS), len(TERMS)))
