"""Epidemiological rates and ratios, using all patients as the reference population."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.criteria import BMI_THRESHOLD, MIN_COMORBIDITY, SMOKER_STATUS
from caseload.functions.statistics import percentage, wilson_interval
from caseload.operators.cohorts import with_cohort_flag
from caseload.operators.demographics import with_age_group
from caseload.plans.concurrency import repartition_across_cores
from caseload.plans.grouping import count_by, null_safe_join, sum_by, with_total
from caseload.plans.scratch import materialize

# Exposure predicates for the odds ratios. Each is null when the patient's value is missing.
EXPOSURES = {
    "smoking": f"smoking_status = '{SMOKER_STATUS}'",
    "obesity": f"bmi > {BMI_THRESHOLD}",
    "comorbidity": f"comorbidity >= {MIN_COMORBIDITY}",
}


def population_counts(
    patients: DataFrame, keys: list[str], disease: str | None = None
) -> DataFrame:
    """Count all patients (``patient_count``) and cohort patients (``cohort_count``) by ``keys``."""
    return (
        with_age_group(with_cohort_flag(patients, disease))
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS patient_count"),
            F.expr("count_if(in_cohort) AS cohort_count"),
        )
    )


def age_specific_rates(
    patients: DataFrame, z: float = 1.96, disease: str | None = None
) -> DataFrame:
    """Compute the cohort's rate by age band and gender, with a Wilson interval at z-score ``z``."""
    low, high = wilson_interval("cohort_count", "patient_count", z)
    return population_counts(patients, ["age_group", "gender"], disease).withColumns(
        {
            "rate_pct": percentage("cohort_count", "patient_count"),
            "low_pct": low,
            "high_pct": high,
        }
    )


def age_standardized_rates(
    patients: DataFrame, disease: str | None = None
) -> DataFrame:
    """Compute the cohort's rate by country, crude and standardised to the overall age distribution.

    Patients without an age are excluded, as are the weights of age bands absent from a country.
    """
    counts = materialize(population_counts(patients, ["country", "age_group"], disease))
    weighted = with_total(
        counts.filter("age_group IS NOT NULL"), ["age_group"], name="weight"
    )
    band_pct = "cohort_count * 100D / patient_count"
    return weighted.groupBy("country").agg(
        F.expr("sum(patient_count) AS patient_count"),
        F.expr("sum(cohort_count) AS cohort_count"),
        F.expr("sum(cohort_count) * 100D / sum(patient_count) AS crude_pct"),
        F.expr(f"sum(weight * ({band_pct})) / sum(weight) AS standardized_pct"),
    )


def regional_excess(patients: DataFrame, task_rows: int = 100_000) -> DataFrame:
    """Compare ``observed`` and ``expected`` patient counts for each disease and region.

    Uses indirect standardisation by age band and gender. Expected counts are computed only for
    observed disease-region pairs, avoiding a full cross join. To limit skew, the join between a
    region's diseases and its strata is salted so that each salt produces about ``task_rows``
    rows.
    """
    region_keys = ["country", "region"]
    stratum_keys = ["age_group", "gender"]
    diagnosed = with_age_group(patients.filter("disease IS NOT NULL"))
    counts = materialize(count_by(diagnosed, "disease", *region_keys, *stratum_keys))
    observed = sum_by(counts, ["disease", *region_keys], observed="patient_count")
    population = sum_by(
        counts, [*region_keys, *stratum_keys], residents="patient_count"
    )
    rates = with_total(
        sum_by(counts, ["disease", *stratum_keys], "patient_count"), stratum_keys
    )
    sizes = null_safe_join(
        count_by(observed, *region_keys, name="diseases"),
        count_by(population, *region_keys, name="strata"),
        region_keys,
    )
    salt_count_expr = (
        f"least(ceil(diseases * strata / {task_rows:d}), diseases) AS salts"
    )
    salt_counts = materialize(sizes.selectExpr(*region_keys, salt_count_expr))

    def salt_and_repartition(df: DataFrame, salt_expr: str) -> DataFrame:
        salted = null_safe_join(df, salt_counts, region_keys).withColumn(
            "salt", F.expr(salt_expr)
        )
        return repartition_across_cores(salted.drop("salts"), *region_keys, "salt")

    disease_strata = null_safe_join(
        salt_and_repartition(observed, "pmod(xxhash64(disease), salts)"),
        salt_and_repartition(population, "explode(sequence(0, salts - 1))"),
        [*region_keys, "salt"],
    )
    return (
        null_safe_join(disease_strata, materialize(rates), ["disease", *stratum_keys])
        .groupBy("disease", *region_keys, "observed")
        .agg(F.expr("sum(residents * (patient_count / total_patients)) AS expected"))
        .selectExpr("*", "observed / expected AS excess_ratio")
    )


def risk_odds_ratios(patients: DataFrame) -> DataFrame:
    """Compute each disease's crude and age-adjusted odds ratios for each of the ``EXPOSURES``.

    Controls are the patients with any other disease, counted by subtracting the cases from their
    age band's totals. Adjustment uses the Mantel-Haenszel estimator, to which bands without cases
    contribute nothing.
    """
    flags = [f"{condition} AS exposed_{name}" for name, condition in EXPOSURES.items()]
    case_count_exprs = ", ".join(
        f"struct('{name}' AS exposure, count_if(exposed_{name}) AS a,"
        f" count_if(NOT exposed_{name}) AS b)"
        for name in EXPOSURES
    )
    strata = materialize(
        with_age_group(patients.filter("disease IS NOT NULL"))
        .selectExpr("disease", "age_group", *flags)
        .groupBy("disease", "age_group")
        .agg(F.expr(f"array({case_count_exprs}) AS cases"))
        .selectExpr("disease", "age_group", "inline(cases)")
    )
    band_keys = ["exposure", "age_group"]
    band_totals = sum_by(strata, band_keys, exposed="a", unexposed="b")
    totals = sum_by(strata, ["exposure"], exposed="a", unexposed="b")
    return (
        null_safe_join(strata, band_totals, band_keys)
        .groupBy("disease", "exposure")
        .agg(
            F.expr("sum(a) AS a"),
            F.expr("sum(b) AS b"),
            F.expr(
                "sum(double(a) * (unexposed - b) / nullif(exposed + unexposed, 0)) AS ad"
            ),
            F.expr(
                "sum(double(b) * (exposed - a) / nullif(exposed + unexposed, 0)) AS bc"
            ),
        )
        .join(totals, "exposure")
        .selectExpr(
            "disease",
            "exposure",
            "a AS exposed_cases",
            "b AS unexposed_cases",
            "exposed - a AS exposed_controls",
            "unexposed - b AS unexposed_controls",
            "try_divide(double(a) * (unexposed - b), double(b) * (exposed - a)) AS odds_ratio",
            "try_divide(ad, bc) AS adjusted_odds_ratio",
        )
    )
