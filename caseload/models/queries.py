"""Query entry points that run the models against a data directory.

Each function reads its tables from ``data_dir`` (see :mod:`caseload.sources.tables`) and forwards
``options`` to the corresponding model function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseload.models import (
    cause_prediction,
    clusters,
    growth,
    imputation,
    incidence,
    logistic,
    onset,
    raking,
    risk_rules,
    trait_rules,
)
from caseload.sources import tables


def growth_trend_by_disease(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Fit each disease's exponential growth trend over birth years."""
    return growth.fit_growth_trend_by_disease(
        tables.patients(spark, data_dir), **options
    )


def rake_cohort_weights(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute weights that match the cohort's marginal distributions to those of all patients."""
    return raking.rake_cohort_weights(tables.patients(spark, data_dir), **options)


def cohort_risk_model(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Fit a logistic model of cohort membership and return its odds ratios."""
    return logistic.fit_cohort_risk_model(tables.patients(spark, data_dir), **options)


def predict_cause(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Predict a cause for the cohort's unlabelled and test patients."""
    patients = tables.patients(spark, data_dir)
    causes = tables.disease_groups(spark, data_dir)
    return cause_prediction.predict_cause(patients, causes, **options)


def impute_bmi(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Impute BMI for patients without a plausible value, and for test patients."""
    return imputation.impute_bmi(tables.patients(spark, data_dir), **options)


def cohort_clusters(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Cluster the cohort into typical patient profiles (five by default)."""
    return clusters.cluster_cohort(tables.patients(spark, data_dir), **options)


def disease_trait_rules(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find trait combinations for which a disease is more common than it is overall."""
    return trait_rules.mine_disease_trait_rules(
        tables.patients(spark, data_dir), **options
    )


def discover_risk_segments(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Learn screening rules and compare them with the fixed high-risk criteria."""
    return risk_rules.discover_risk_segments(
        tables.patients(spark, data_dir), **options
    )


def forecast_new_cases(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Forecast new cases per disease for the coming weeks and an equally long holdout period."""
    return incidence.forecast_new_cases(
        tables.patient_updates(spark, data_dir), **options
    )


def predict_high_risk_onset(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Predict each patient's probability of becoming high-risk, by default within 90 days."""
    return onset.predict_high_risk_onset(
        tables.patient_updates(spark, data_dir), **options
    )
