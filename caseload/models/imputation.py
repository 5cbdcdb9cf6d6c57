"""BMI imputation from the other patient columns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.criteria import is_plausible
from caseload.models.holdout import with_split_role
from caseload.operators.demographics import with_age_group
from caseload.plans.grouping import null_safe_join
from caseload.plans.scratch import materialize

# Grouping columns from coarse to fine: each subdivides the groups formed by those before it.
HIERARCHY = ("age_group", "disease", "subgroup_id", "income_level")


def impute_bmi(patients: DataFrame, hierarchy: Sequence[str] = HIERARCHY) -> DataFrame:
    """Return the test and unlabelled patients with their ``role`` and ``predicted_bmi``.

    A patient is labelled if their BMI is plausible. Test patients are held out from training, so
    their rows can be used to measure error. The prediction is null only if the training set is empty.

    The model uses hierarchical means with shrinkage. Starting from the global training mean, each
    finer group moves the estimate toward its own mean, weighted by group size, so rare and unseen
    values fall back to their parent group. All levels are trained in one pass over the patients.
    """
    hierarchy = list(hierarchy)
    if "bmi" in hierarchy:
        raise ValueError("a patient's own bmi must not be used to predict it")
    dataset = with_split_role(with_age_group(patients), is_plausible("bmi"))
    stats = materialize(_aggregate_training_stats(dataset, hierarchy))

    global_mean = stats.filter("depth = 0").selectExpr("try_divide(total, n)").scalar()
    model = stats.filter(f"depth = {len(hierarchy)}").select(
        *hierarchy, global_mean.alias("estimate")
    )
    for depth, shrinkage in _estimate_shrinkage_by_depth(stats).items():
        level_stats = stats.filter(f"depth = {depth}").select(
            *hierarchy[:depth], "n", "total"
        )
        estimate_sql = (
            f"estimate + (total - n * estimate) / (n + {shrinkage}) AS estimate"
        )
        model = null_safe_join(model, level_stats, hierarchy[:depth]).selectExpr(
            *hierarchy, estimate_sql
        )

    predictions = null_safe_join(
        dataset.filter("role != 'train'"), materialize(model), hierarchy
    )
    return predictions.select(
        *patients.columns, "role", F.col("estimate").alias("predicted_bmi")
    )


def _aggregate_training_stats(dataset: DataFrame, hierarchy: list[str]) -> DataFrame:
    """Compute the count, sum and sum of squares of training BMIs for each group at each depth."""
    # Decimal sums are exact, so the model does not depend on row order.
    leaf_stats = (
        dataset.selectExpr(*hierarchy, "if(role = 'train', bmi, NULL) AS known")
        .groupBy(*hierarchy)
        .agg(
            F.expr("count(known) AS n"),
            F.expr("sum(CAST(known AS DECIMAL(8, 4))) AS total"),
            F.expr("sum(known * known) AS squares"),
        )
    )
    return leaf_stats.rollup(*hierarchy).agg(
        F.expr(f"{len(hierarchy)} - bit_count(grouping_id()) AS depth"),
        F.expr("sum(n) AS n"),
        F.expr("coalesce(double(sum(total)), 0) AS total"),
        F.expr("sum(squares) AS squares"),
    )


def _estimate_shrinkage_by_depth(stats: DataFrame) -> dict[int, int]:
    """Estimate, per depth, the group size that weights its mean and its parent's estimate equally.

    This is the ratio of within-group to between-group variance, both estimated by ANOVA. A depth is
    omitted if its groups differ no more than expected by chance.
    """
    levels = (
        stats.filter("n > 0")
        .groupBy("depth")
        .agg(
            F.expr("count(*) AS groups"),
            F.expr("sum(n) AS n"),
            F.expr("sum(squares - total * total / n) AS unexplained"),
        )
    )
    shrinkage = {}
    for parent, level in pairwise(sorted(levels.collect())):
        if parent.groups < level.groups < level.n:
            within_var = level.unexplained / (level.n - level.groups)
            noise_ss = (level.groups - parent.groups) * within_var
            between_var = (parent.unexplained - level.unexplained - noise_ss) / level.n
            if between_var > 1e-9:
                shrinkage[level.depth] = 1 + int(within_var / between_var)
    return shrinkage
