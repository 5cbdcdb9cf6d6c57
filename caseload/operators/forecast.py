"""Linear trend forecasts of patient counts by birth year.

The time axis is *birth year*, the only date available in a patient record. Forecasts therefore
extrapolate the number of patients per birth year; they do not predict new diagnoses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions.ages import (
    AS_OF_YEAR,
    MAX_PLAUSIBLE_AGE,
    age,
    parse_year_prefix,
)
from caseload.functions.parsing import is_finite
from caseload.functions.statistics import fit_elastic_net
from caseload.operators.cohorts import filter_cohort
from caseload.plans.grouping import count_by

# Forecast defaults: horizon in years, train/test split and ridge penalty.
HORIZON = 5
TRAIN_FRACTION = 0.8
SEED = 42
REG_PARAM = 0.01


def birth_year_counts(patients: DataFrame, disease: str | None = None) -> DataFrame:
    """Return the cohort's ``patient_count`` per birth ``year``, sorted by year.

    Unparseable years are dropped, implausible ones are kept, and years without patients have no row.
    """
    return _yearly_counts(filter_cohort(patients, disease)).orderBy("year")


def current_count(patients: DataFrame, disease: str | None = None) -> DataFrame:
    """Return one row with the number of cohort patients that have a parseable birth year.

    This equals the total of :func:`birth_year_counts`.
    """
    return filter_cohort(patients, disease).agg(
        F.count(parse_year_prefix()).alias("current_count")
    )


def split_series(
    series: DataFrame,
    train: float = TRAIN_FRACTION,
    seed: int = SEED,
    method: str = "hash",
) -> DataFrame:
    """Add a train/test ``split`` column, with ``train`` as the approximate training fraction.

    With ``hash``, the assignment depends only on the year and the seed. ``random`` uses Spark's
    ``randomSplit``, which also depends on how the rows are partitioned. Non-finite years are always
    assigned to ``test``.
    """
    if not 0 <= train <= 1:
        raise ValueError(f"train must be from 0 to 1, got {train}")
    if method == "hash":
        flagged = series.withColumn("split", _year_hash(seed) < int(train * 2**32))
    elif method == "random":
        train_set, test_set = series.drop("split").randomSplit(
            [float(train), 1.0 - train], seed
        )
        flagged = train_set.selectExpr("*", "true AS split").union(
            test_set.selectExpr("*", "false")
        )
    else:
        raise ValueError(f"method must be 'hash' or 'random', got {method!r}")
    split_label = F.when(F.col("split") & is_finite("year"), "train").otherwise("test")
    return flagged.withColumn("split", split_label)


def training_years(series: DataFrame) -> DataFrame:
    """Return the rows that :func:`split_series` marked ``train``."""
    # The generator blocks predicate pushdown; a pushed-down filter would hash every patient's year.
    return series.withColumn("split", F.expr("stack(1, split)")).filter(
        "split = 'train'"
    )


def fit_trend(
    train: DataFrame, reg_param: float = REG_PARAM, elastic_net: float = 0.0
) -> DataFrame:
    """Fit a regularized linear trend and return ``slope`` and ``intercept``; no row for empty input.

    All years are weighted equally. The solution is closed-form, so no iteration count is needed.
    """
    coefficients = train.agg(
        *fit_elastic_net("year", "patient_count", reg_param, elastic_net)
    )
    return coefficients.filter("slope IS NOT NULL")


def forecast_counts(
    patients: DataFrame,
    as_of_year: int = AS_OF_YEAR,
    horizon: int = HORIZON,
    disease: str | None = None,
    **split_options,
) -> DataFrame:
    """Extrapolate the cohort's trend for ``horizon`` years after ``as_of_year``, sorted by year.

    ``predicted_count`` is truncated toward zero and can be negative. ``current_count`` totals the
    whole series. The result is empty if there are no training years. ``split_options`` are passed
    to :func:`split_series`.
    """
    series = split_series(
        _yearly_counts(filter_cohort(patients, disease), "disease"), **split_options
    )
    return (
        _extrapolate_trends(
            _fit_trends_by_group(series, ["disease"]), as_of_year, horizon
        )
        .selectExpr(
            "disease",
            "current_count",
            "double(year) AS year",
            # The epsilon absorbs floating-point error, so 1.9999999999999998 becomes 2, not 1.
            "bigint(prediction + sign(prediction) * 1e-9) AS predicted_count",
        )
        .orderBy("year")
    )


def forecast_by_disease_country(
    patients: DataFrame, as_of_year: int = AS_OF_YEAR, horizon: int = HORIZON
) -> DataFrame:
    """Return an untruncated forecast for each disease and country pair that has training data."""
    group_keys = ["disease", "country"]
    series = split_series(
        _yearly_counts(patients.filter("disease IS NOT NULL"), *group_keys)
    )
    return _extrapolate_trends(
        _fit_trends_by_group(series, group_keys), as_of_year, horizon
    ).select(*group_keys, "year", "training_years", "prediction")


def evaluate_forecast(
    patients: DataFrame, disease: str | None = None, **split_options
) -> DataFrame:
    """Compute ``rmse``, ``mae`` and ``r2`` for the cohort's trend on the train and test splits.

    ``r2`` is null for a split with constant counts. The result is empty without training years.
    """
    series = split_series(
        _yearly_counts(filter_cohort(patients, disease)), **split_options
    )
    coefficients = (
        _fit_trends_by_group(series, []).selectExpr("struct(slope, intercept)").scalar()
    )
    residual = F.expr("patient_count - (line.intercept + line.slope * year)")
    return (
        series.withColumn("line", coefficients)
        .withColumn("error", F.when(is_finite("year"), residual))
        .filter("error IS NOT NULL")
        .groupBy("split")
        .agg(
            F.expr("count(*) AS year_count"),
            F.expr("sqrt(avg(error * error)) AS rmse"),
            F.expr("avg(abs(error)) AS mae"),
            F.expr("1 - try_divide(avg(error * error), var_pop(patient_count)) AS r2"),
        )
    )


def plausible_year_counts(
    patients: DataFrame, as_of_year: int = AS_OF_YEAR, max_age: int = MAX_PLAUSIBLE_AGE
) -> DataFrame:
    """Return ``patient_count`` per non-null disease and birth ``year``, for ages 0 to ``max_age``.

    Each disease has at most ``max_age + 1`` rows, so windows can safely partition by disease.
    """
    patients_with_age = patients.filter("disease IS NOT NULL").withColumn(
        "age", age(as_of_year=as_of_year)
    )
    counts = count_by(
        patients_with_age, "disease", "age", having=f"age BETWEEN 0 AND {max_age:d}"
    )
    return counts.selectExpr(
        "disease", f"{as_of_year:d} - age AS year", "patient_count"
    )


def birth_year_series_by_disease(
    patients: DataFrame, as_of_year: int = AS_OF_YEAR, smoothing_years: int = 5
) -> DataFrame:
    """Return a gap-filled yearly series per disease, with a running total and trailing average."""
    disease_window = Window.partitionBy("disease").orderBy("year")
    gap_filled = (
        plausible_year_counts(patients, as_of_year)
        .withColumn("next_year", F.lead("year").over(disease_window))
        .selectExpr(
            "*", "explode(sequence(year, coalesce(next_year - 1, year))) AS filled"
        )
        .selectExpr(
            "disease",
            "filled AS year",
            "if(filled = year, patient_count, 0) AS patient_count",
        )
    )
    return gap_filled.withColumns(
        {
            "running_count": F.sum("patient_count").over(disease_window),
            "moving_avg": F.avg("patient_count").over(
                disease_window.rowsBetween(1 - smoothing_years, 0)
            ),
        }
    )


def backtest_forecasts(
    patients: DataFrame,
    cutoff_years: Sequence[int] = (1980, 1990, 2000, 2010, 2020),
    horizon: int = HORIZON,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Backtest each disease's trend against a naive last-value baseline at each cutoff year.

    Both use the years up to and including the cutoff; at least two are required. ``trend_mae`` and
    ``naive_mae`` are their mean absolute errors over the next ``horizon`` years, with missing years
    counted as 0.
    """
    folds = (
        plausible_year_counts(patients, as_of_year)
        .withColumn("cut_year", F.explode(F.lit(sorted(set(cutoff_years)))))
        .filter(f"year <= cut_year + {horizon:d}")
        .selectExpr("*", "if(year <= cut_year, year, NULL) AS training_year")
        .groupBy("disease", "cut_year")
        .agg(
            F.expr("count(training_year) AS training_years"),
            F.expr("max_by(patient_count, training_year) AS last_count"),
            F.expr(
                "map_from_entries(collect_list(struct(year, patient_count))) AS counts"
            ),
            *fit_elastic_net("training_year", "patient_count", REG_PARAM),
        )
        .filter("training_years >= 2")
    )
    return (
        folds.withColumn("year", _explode_forecast_years("cut_year", horizon))
        .selectExpr("*", "coalesce(try_element_at(counts, year), 0) AS actual")
        .groupBy("disease", "cut_year", "training_years")
        .agg(
            F.expr("avg(abs(actual - (intercept + slope * year))) AS trend_mae"),
            F.expr("avg(abs(actual - last_count)) AS naive_mae"),
        )
    )


def _yearly_counts(patients: DataFrame, *keys: str) -> DataFrame:
    patients_with_year = patients.withColumn("year", parse_year_prefix())
    return count_by(patients_with_year, *keys, "year", having="year IS NOT NULL")


def _year_hash(seed: int) -> Column:
    """Return the first 32 bits of the MD5 hash of ``<seed>:<integer part of the year>``."""
    integer_year_expr = "coalesce(string(try_cast(year AS BIGINT)), format_string('%.0f', double(year)))"
    return F.expr(
        f"bigint(conv(left(md5(concat('{seed:d}:', {integer_year_expr})), 8), 16, 10))"
    )


def _fit_trends_by_group(series: DataFrame, keys: list[str]) -> DataFrame:
    """Fit a linear trend to each group's training split, dropping groups with no training years."""
    return (
        series.selectExpr("*", "if(split = 'train', year, NULL) AS training_year")
        .groupBy(*keys)
        .agg(
            F.expr("sum(patient_count) AS current_count"),
            F.expr("count(training_year) AS training_years"),
            *fit_elastic_net("training_year", "patient_count", REG_PARAM),
        )
        .filter("training_years > 0")
    )


def _explode_forecast_years(base_year: int | str, horizon: int) -> Column:
    if horizon < 1:
        raise ValueError(f"horizon must be at least 1, got {horizon}")
    return F.expr(f"explode(sequence({base_year} + 1, {base_year} + {horizon:d}))")


def _extrapolate_trends(trends: DataFrame, as_of_year: int, horizon: int) -> DataFrame:
    forecast_years = trends.withColumn(
        "year", _explode_forecast_years(as_of_year, horizon)
    )
    return forecast_years.selectExpr("*", "intercept + slope * year AS prediction")
