"""Query entry points that run the operators against a data directory.

Each function reads its tables from ``data_dir`` (see :mod:`caseload.sources.tables`) and forwards
``options`` to the corresponding operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseload.operators import (
    causes,
    cohorts,
    costs,
    demographics,
    disclosure,
    forecast,
    history,
    profiles,
    quality,
    rates,
    risk,
    samples,
    sketches,
    spelling,
)
from caseload.sources import tables
from caseload.sources.csv_files import load_disease_groups


def top_diseases(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the ten diseases with the most patients."""
    return cohorts.top_diseases(tables.patients(spark, data_dir), **options)


def top_disease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common disease and the size of its cohort."""
    return cohorts.top_disease(tables.patients(spark, data_dir))


def cohort(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the patients with the given disease, defaulting to the most common one."""
    return cohorts.filter_cohort(tables.patients(spark, data_dir), **options)


def cohort_causes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Filter the cause list to the cohort's disease."""
    patients, disease_groups = _load_cause_inputs(spark, data_dir)
    return cohorts.filter_cohort(
        disease_groups, top=cohorts.top_disease(patients), **options
    )


def cohort_size(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count the patients in the cohort."""
    return cohorts.cohort_size(tables.patients(spark, data_dir), **options)


def top_diseases_by_region(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the ten most common diseases in each region."""
    return cohorts.top_diseases_by_region(tables.patients(spark, data_dir), **options)


def with_age(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return all patients with their age."""
    return demographics.with_age(tables.patients(spark, data_dir), **options)


def with_age_group(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return all patients with their age and age band."""
    return demographics.with_age_group(tables.patients(spark, data_dir), **options)


def age_gender_distribution(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Aggregate the cohort by gender and year of age."""
    return demographics.age_gender_distribution(
        tables.patients(spark, data_dir), **options
    )


def age_group_prevalence(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Aggregate the cohort by age band."""
    return demographics.age_group_prevalence(
        tables.patients(spark, data_dir), **options
    )


def patient_demographics(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Aggregate the cohort separately by country, region, income level and gender."""
    return demographics.patient_demographics(
        tables.patients(spark, data_dir), **options
    )


def demographics_by_country(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Aggregate the cohort by country."""
    return demographics.demographics_by_country(
        tables.patients(spark, data_dir), **options
    )


def demographics_by_region(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Aggregate the cohort by region."""
    return demographics.demographics_by_region(
        tables.patients(spark, data_dir), **options
    )


def demographics_by_income(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Aggregate the cohort by income level."""
    return demographics.demographics_by_income(
        tables.patients(spark, data_dir), **options
    )


def demographics_by_gender(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Aggregate the cohort by gender."""
    return demographics.demographics_by_gender(
        tables.patients(spark, data_dir), **options
    )


def demographics_cube(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Aggregate the cohort by geography, income, gender and age band, with all subtotals."""
    return demographics.demographics_cube(tables.patients(spark, data_dir), **options)


def demographics_by_disease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each disease's demographic distribution with that of all patients."""
    return demographics.demographics_by_disease(tables.patients(spark, data_dir))


def disease_profiles(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return one summary row per disease."""
    return profiles.disease_profiles(tables.patients(spark, data_dir), **options)


def cause_contributions(
    spark: SparkSession, data_dir: str, causes_csv: str | None = None, **options
) -> DataFrame:
    """Return each listed cause's share in the literature and in the cohort."""
    return causes.cause_contributions(
        *_load_cause_inputs(spark, data_dir, causes_csv), **options
    )


def risk_factor_contributions(
    spark: SparkSession, data_dir: str, causes_csv: str | None = None, **options
) -> DataFrame:
    """Return the cause shares with their risk factors, split by smoking status."""
    return causes.risk_factor_contributions(
        *_load_cause_inputs(spark, data_dir, causes_csv), **options
    )


def cause_contributions_by_disease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cause shares for every disease."""
    return causes.cause_contributions_by_disease(*_load_cause_inputs(spark, data_dir))


def leading_causes_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cause shares for each country's most common disease."""
    return causes.leading_causes_by_country(*_load_cause_inputs(spark, data_dir))


def cause_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each disease's observed causes deviate from their listed weights."""
    return causes.cause_weight_fit(*_load_cause_inputs(spark, data_dir))


def risk_factor_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients associated with each individual risk factor."""
    return causes.risk_factor_burden(*_load_cause_inputs(spark, data_dir))


def disease_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group diseases by shared risk factors."""
    return causes.disease_families(*_load_cause_inputs(spark, data_dir))


def high_risk_segments(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Aggregate the cohort's high-risk patients by region, income level and gender."""
    return risk.high_risk_segments(tables.patients(spark, data_dir), **options)


def high_risk_segments_by_disease(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return the high-risk segments for every disease."""
    return risk.high_risk_segments_by_disease(
        tables.patients(spark, data_dir), **options
    )


def high_risk_threshold_sweep(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Count the cohort's high-risk patients under looser and stricter thresholds."""
    return risk.high_risk_threshold_sweep(tables.patients(spark, data_dir), **options)


def high_risk_bmi_ranks(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return high-risk patients with their BMI percentile within their peer group."""
    return risk.high_risk_bmi_ranks(tables.patients(spark, data_dir), **options)


def birth_year_counts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count the cohort's patients by birth year."""
    return forecast.birth_year_counts(tables.patients(spark, data_dir), **options)


def current_count(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count the cohort's patients with a parseable birth year."""
    return forecast.current_count(tables.patients(spark, data_dir), **options)


def split_series(
    spark: SparkSession, data_dir: str, disease: str | None = None, **options
) -> DataFrame:
    """Split the cohort's birth-year series into training and test years."""
    return forecast.split_series(
        birth_year_counts(spark, data_dir, disease=disease), **options
    )


def fit_trend(
    spark: SparkSession, data_dir: str, disease: str | None = None, **options
) -> DataFrame:
    """Fit a linear trend to the cohort's training years."""
    series = split_series(spark, data_dir, disease)
    return forecast.fit_trend(forecast.training_years(series), **options)


def forecast_counts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Extrapolate the cohort's birth-year trend five years ahead."""
    return forecast.forecast_counts(tables.patients(spark, data_dir), **options)


def evaluate_forecast(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the trend line's errors on the training and test years."""
    return forecast.evaluate_forecast(tables.patients(spark, data_dir), **options)


def forecast_by_disease_country(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Forecast patient counts for each disease and country."""
    return forecast.forecast_by_disease_country(
        tables.patients(spark, data_dir), **options
    )


def birth_year_series_by_disease(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return each disease's gap-filled series of patient counts by birth year."""
    return forecast.birth_year_series_by_disease(
        tables.patients(spark, data_dir), **options
    )


def backtest_forecasts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Backtest each disease's linear trend against a naive last-value baseline."""
    return forecast.backtest_forecasts(tables.patients(spark, data_dir), **options)


def age_specific_rates(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the cohort's rate by age band and gender, with confidence intervals."""
    return rates.age_specific_rates(tables.patients(spark, data_dir), **options)


def age_standardized_rates(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the cohort's crude and age-standardised rates by country."""
    return rates.age_standardized_rates(tables.patients(spark, data_dir), **options)


def regional_excess(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare observed and expected patient counts for each disease and region."""
    return rates.regional_excess(tables.patients(spark, data_dir), **options)


def risk_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each disease's odds ratios for smoking, obesity and comorbidity."""
    return rates.risk_odds_ratios(tables.patients(spark, data_dir))


def matched_controls(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Select a matched control group for the cohort."""
    return samples.matched_controls(tables.patients(spark, data_dir), **options)


def approx_bmi_quantiles(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate BMI quantiles for each disease and age band."""
    return sketches.approx_bmi_quantiles(tables.patients(spark, data_dir), **options)


def approx_frequent_segments(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Estimate the most frequent combinations of disease, location, gender and age band."""
    return sketches.approx_frequent_segments(
        tables.patients(spark, data_dir), **options
    )


def masked_segment_release(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the high-risk segments, with small segments pooled."""
    return disclosure.masked_segment_release(
        tables.patients(spark, data_dir), **options
    )


def protected_cube_release(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the demographic cube, with small counts suppressed so they cannot be inferred."""
    return disclosure.protected_cube_release(
        tables.patients(spark, data_dir), **options
    )


def patient_history(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build an SCD Type 2 history of each patient's disease and risk status."""
    return history.patient_history(tables.patient_updates(spark, data_dir), **options)


def time_to_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each disease's Kaplan-Meier curve of time to high-risk onset."""
    return history.time_to_high_risk(tables.patient_updates(spark, data_dir))


def caseload_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly registrations, diagnosis changes and removals for each disease."""
    return history.caseload_flows(tables.patient_updates(spark, data_dir))


def month_end_top_diseases(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the ten most common diseases at the end of each month."""
    return history.month_end_top_diseases(
        tables.patient_updates(spark, data_dir), **options
    )


def profile_patient_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the raw patients table."""
    return quality.profile_columns(tables.read_table(spark, data_dir, "patients"))


def repeated_patient_rows(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Measure how much duplicate rows inflate each disease's patient count."""
    return quality.duplicate_patient_counts(
        tables.read_table(spark, data_dir, "patients"), **options
    )


def check_disease_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the cause list against the patients table."""
    return quality.check_disease_groups(*_load_cause_inputs(spark, data_dir))


def unmatched_patient_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients whose disease or cause is missing from the cause list."""
    return quality.unmatched_patient_causes(*_load_cause_inputs(spark, data_dir))


def match_disease_names(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Fuzzy-match misspelled disease names to diseases in the cause list."""
    return spelling.match_disease_names(*_load_cause_inputs(spark, data_dir), **options)


def spelling_corrections(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Map variant values in the categorical patient columns to their canonical spelling."""
    return spelling.spelling_corrections(
        *_load_cause_inputs(spark, data_dir), **options
    )


def standardize_patients(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return all patients with spelling corrections applied."""
    corrections = spelling_corrections(spark, data_dir, **options)
    return spelling.standardize_patients(tables.patients(spark, data_dir), corrections)


def disease_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each disease's treatment cost."""
    return costs.disease_costs(*_load_cost_inputs(spark, data_dir))


def cost_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate patient counts and costs by payer group."""
    return costs.cost_group_totals(*_load_cost_inputs(spark, data_dir))


def _load_cause_inputs(
    spark: SparkSession, data_dir: str, causes_csv: str | None = None
) -> list[DataFrame]:
    """Load the patients and the cause list, reading the latter from ``causes_csv`` if given."""
    if causes_csv:
        return [
            tables.patients(spark, data_dir),
            load_disease_groups(spark, causes_csv),
        ]
    return [tables.patients(spark, data_dir), tables.disease_groups(spark, data_dir)]


def _load_cost_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        tables.patients(spark, data_dir),
        tables.read_table(spark, data_dir, "disease_catalog"),
        tables.read_table(spark, data_dir, "subgroup_costs"),
    ]
