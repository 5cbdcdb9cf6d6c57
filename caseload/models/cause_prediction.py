"""Predict a cause for cohort patients whose cause is missing or unlisted.

Patients are segmented by age band, smoking and obesity, and the baseline prediction is the
segment's most frequent cause. A naive Bayes model on finer age, BMI and comorbidity bins can
override it, but only where cross-validation shows a gain. Training only aggregates counts, so it
takes one pass and produces the same model regardless of partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions.criteria import BMI_THRESHOLD, is_plausible, is_smoker
from caseload.models.holdout import with_split_role
from caseload.operators.causes import CAUSE_KEYS
from caseload.operators.cohorts import filter_cohort, resolve_disease
from caseload.operators.demographics import with_age_group
from caseload.plans.grouping import count_by, null_safe_join, sum_by, with_total
from caseload.plans.scratch import materialize

# Pseudo-counts: the patients a feature value needs to carry as much weight as its context. The
# fine-grained features need more smoothing than the segment, since noise from all three adds up.
SMOOTHING = 30.0
_SEGMENT_SMOOTHING = 10.0

# Folds are assigned by age, like the test split. Fold 0 contains no training patients.
_NUM_FOLDS = 5
# A profile covering more than this fraction of all patients needs its own training examples.
_CROWD_SHARE = 0.002

_PROFILE_COLUMNS = ["segment", "age_step", "bmi_step", "illnesses"]
_FEATURE_KEYS = ["fold", "trait", "context", "value"]
_FEATURE_STACK_SQL = """stack(5,
    'prior', '', '',
    'segment', '', segment,
    'age', segment, string(age_step),
    'bmi', segment, string(bmi_step),
    'comorbidity', segment, string(illnesses)
) AS (trait, context, value)"""


def predict_cause(
    patients: DataFrame,
    disease_groups: DataFrame,
    smoothing: float = SMOOTHING,
    disease: str | None = None,
) -> DataFrame:
    """Return the cohort's test and unlabelled patients with ``role`` and ``predicted_subgroup``.

    A patient is labelled if their cause is in ``disease_groups``. Test patients are excluded from
    training, so their rows measure accuracy. The prediction is null only without training data.
    """
    disease = resolve_disease(patients, disease)
    causes = disease_groups.selectExpr(*CAUSE_KEYS, "true AS listed").distinct()
    cohort = with_age_group(filter_cohort(patients, disease)).join(
        causes, CAUSE_KEYS, "left"
    )
    profiled = _with_profile(with_split_role(cohort, F.col("listed")))
    label = F.expr("if(role = 'train', subgroup_id, NULL)")
    examples = profiled.withColumns(
        {"label": label, "own_fold": F.pmod("age", _NUM_FOLDS)}
    )
    counts = materialize(count_by(examples, *_PROFILE_COLUMNS, "own_fold", "label"))
    # Safe to broadcast: one row per profile, and _with_profile's bins allow fewer than 20,000.
    predictions = F.broadcast(
        _select_reliable_labels(
            counts, materialize(_predict_out_of_fold(counts, smoothing))
        )
    )
    return null_safe_join(
        profiled.filter("role != 'train'"), predictions, _PROFILE_COLUMNS, "left"
    ).select(*patients.columns, "role", "predicted_subgroup")


def _with_profile(patients: DataFrame) -> DataFrame:
    is_obese = F.expr(f"coalesce(bmi > {BMI_THRESHOLD}, false)")
    return patients.withColumns(
        {
            "segment": F.concat_ws("/", "age_group", is_smoker(), is_obese),
            "age_step": F.when(is_plausible("age"), F.expr("age DIV 5")),
            "bmi_step": F.when(is_plausible("bmi"), F.expr("ceil(bmi / 2)")),
            "illnesses": F.when(
                is_plausible("comorbidity"), F.expr("least(comorbidity, 5)")
            ),
        }
    )


def _predict_out_of_fold(counts: DataFrame, smoothing: float) -> DataFrame:
    """Return out-of-fold baseline (``usual``) and model (``likeliest``) labels for each profile."""
    fold_counts = counts.withColumn(
        "fold", F.expr(f"explode(sequence(0, {_NUM_FOLDS - 1}))")
    )
    train_counts = sum_by(
        fold_counts.filter("label IS NOT NULL AND NOT own_fold <=> fold"),
        ["fold", *_PROFILE_COLUMNS, "label"],
        "patient_count",
    )
    baseline = (
        sum_by(train_counts, ["fold", "segment", "label"], "patient_count")
        .groupBy("fold", "segment")
        .agg(F.expr("min_by(label, struct(-patient_count, label)) AS usual"))
    )
    profiles = (
        fold_counts.filter("fold IN (0, own_fold)")
        .select("fold", *_PROFILE_COLUMNS)
        .distinct()
    )
    return _predict_labels(train_counts, profiles, smoothing).join(
        baseline, ["fold", "segment"], "left"
    )


def _select_reliable_labels(counts: DataFrame, predictions: DataFrame) -> DataFrame:
    """Select each profile's model prediction where reliable, falling back to the segment baseline.

    The model must beat the baseline on the segment's held-out patients and must not be clearly
    worse on the profile's own patients. The profile also must not be a large one with little
    training data, such as a heavily duplicated row: its predictions are all right or all wrong
    together, so average gains say nothing about it.
    """
    gain_expr = "int(label <=> likeliest) - int(label <=> coalesce(usual, likeliest))"
    held_out = counts.filter("label IS NOT NULL").withColumnRenamed("own_fold", "fold")
    gains = (
        null_safe_join(held_out, predictions, ["fold", *_PROFILE_COLUMNS])
        .groupBy("segment")
        .agg(F.expr(f"sum(patient_count * ({gain_expr})) AS gain"))
    )
    profiles = (
        null_safe_join(counts, predictions.filter("fold = 0"), _PROFILE_COLUMNS)
        .groupBy(*_PROFILE_COLUMNS, "usual", "likeliest")
        .agg(
            F.expr("sum(patient_count) AS patient_count"),
            F.expr("sum(if(label IS NULL, 0, patient_count)) AS trained"),
            F.expr(f"sum(patient_count * ({gain_expr})) AS lead"),
        )
    )
    lacks_support = f"patient_count > {_CROWD_SHARE} * total_patients + 3 * trained"
    use_model = f"usual IS NULL OR (gain > 0 AND lead > -2 * sqrt(trained + 1) AND NOT {lacks_support})"
    return (
        with_total(profiles)
        .join(gains, "segment", "left")
        .selectExpr(
            *_PROFILE_COLUMNS,
            f"if({use_model}, likeliest, usual) AS predicted_subgroup",
        )
    )


def _dampen_counts(counts: DataFrame) -> DataFrame:
    """Add ``n``, the training counts scaled so a profile's weight is the square root of its size.

    This preserves its label distribution, but stops a heavily duplicated row from dominating the
    evidence for every patient who shares a single feature with it.
    """
    profile_size = F.sum("patient_count").over(
        Window.partitionBy("fold", *_PROFILE_COLUMNS)
    )
    weight = (F.col("patient_count") / F.sqrt(profile_size)).cast("DECIMAL(18, 9)")
    return counts.withColumn("n", weight)


def _predict_labels(
    counts: DataFrame, profiles: DataFrame, smoothing: float
) -> DataFrame:
    """Return the label with the highest posterior for each fold and profile in ``profiles``.

    Each feature multiplies a label's odds by the label's smoothed share among patients with that
    feature value, divided by its share in the feature's context. After dropping the factor common
    to all labels, this ratio is 1 for a label never seen with the value, so only observed pairs
    need a row. Log odds are stored as integers so that sums do not depend on aggregation order.
    """
    feature_counts = sum_by(
        _dampen_counts(counts).selectExpr("*", _FEATURE_STACK_SQL),
        [*_FEATURE_KEYS, "label"],
        "n",
    )
    context_total = F.sum("n").over(Window.partitionBy("fold", "trait", "context"))
    label_total = F.sum("n").over(
        Window.partitionBy("fold", "trait", "context", "label")
    )
    pseudo_count = f"double(if(trait = 'segment', {_SEGMENT_SMOOTHING}, {smoothing}))"
    log_odds = (
        f"if(trait = 'prior', ln(n), log1p(n / ({pseudo_count} * context_share)))"
    )
    feature_scores = feature_counts.withColumn(
        "context_share", label_total.cast("double") / context_total
    ).selectExpr(*_FEATURE_KEYS, "label", f"bigint(1e9 * {log_odds}) AS score")
    profile_scores = null_safe_join(
        profiles.selectExpr("*", _FEATURE_STACK_SQL), feature_scores, _FEATURE_KEYS
    )
    return (
        sum_by(profile_scores, ["fold", *_PROFILE_COLUMNS, "label"], "score")
        .groupBy("fold", *_PROFILE_COLUMNS)
        .agg(F.expr("min_by(label, struct(-score, label)) AS likeliest"))
    )
