"""The eight standard reports, by number, and the job that saves them."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caseload.functions.ages import AS_OF_YEAR, parse_year_prefix
from caseload.functions.criteria import (
    BMI_THRESHOLD,
    MIN_COMORBIDITY,
    SMOKER_STATUS,
    is_high_risk,
)
from caseload.operators import causes, cohorts, demographics, forecast, risk
from caseload.plans.concurrency import run_concurrently
from caseload.plans.grouping import ROW_WEIGHT_COLUMN, count_by
from caseload.plans.local import local_table
from caseload.plans.scratch import materialize
from caseload.sources.csv_files import load_disease_groups, load_patients
from caseload.sources.store import TableStore

log = logging.getLogger(__name__)

COVERAGE_SCHEMA = (
    "choice INT, report STRING, disease STRING, total_patients BIGINT, covered_patients BIGINT,"
    " bmi_above DOUBLE, smoker STRING, min_comorbidity INT"
)
_STATUS_SCHEMA = (
    "choice INT, report STRING, status STRING, row_count BIGINT, error STRING"
)


class Study:
    """One cohort, prepared for the reports in ``choices``, which all describe the same disease.

    The patients are read once to count the diseases. If any report on the cohort is chosen, they
    are read once more to tally the cohort by the columns that those reports need. No patient row is
    copied, and no report reads the patients again.
    """

    def __init__(
        self,
        patients: DataFrame,
        disease_groups: DataFrame,
        choices: Iterable[int] | None = None,
        disease: str | None = None,
        as_of_year: int = AS_OF_YEAR,
        bmi_above: float = BMI_THRESHOLD,
        smoker: str = SMOKER_STATUS,
        min_comorbidity: int = MIN_COMORBIDITY,
    ) -> None:
        self.choices = validate_choices(REPORTS if choices is None else choices)
        self.disease_groups = disease_groups
        self.as_of_year = as_of_year
        self.bmi_above = float(bmi_above)
        self.smoker = smoker
        self.min_comorbidity = min_comorbidity
        self.disease_counts = materialize(count_by(patients, "disease"))
        counted = cohorts.filter_cohort(
            self.disease_counts,
            disease,
            top=cohorts.top_k_by_count(self.disease_counts, 1),
        ).first()
        self.disease, self.total_patients = counted or (disease, 0)
        members = (
            cohorts.filter_cohort(patients, self.disease)
            if counted
            else patients.limit(0)
        )
        self._groupings = sorted(
            {REPORTS[choice].columns for choice in self.choices} - {()}
        )
        self._tallies = materialize(self._tally(members)) if self._groupings else None

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        patients_path: str,
        disease_groups_path: str,
        **options,
    ) -> Study:
        """A study of two header CSV inputs. A missing input or column raises before any work."""
        tables = run_concurrently(
            spark,
            partial(load_patients, spark, patients_path),
            partial(load_disease_groups, spark, disease_groups_path),
        )
        return cls(*tables, **options)

    @property
    def criteria(self) -> tuple[float, str, int]:
        """What makes a patient high-risk: a BMI above, a smoking status and a least comorbidity."""
        return self.bmi_above, self.smoker, self.min_comorbidity

    def report(self, choice: int) -> DataFrame:
        """The rows of the report with this number in ``REPORTS``."""
        if choice not in self.choices:
            raise ValueError(
                f"the study was prepared for the reports {self.choices}, not {choice}"
            )
        return REPORTS[choice].build(self)

    def members(self, columns: tuple[str, ...]) -> DataFrame:
        """The cohort, tallied by the ``columns`` of one of the chosen reports."""
        own = self._tallies.filter(F.col("grouping") == self._groupings.index(columns))
        return own.select(
            F.lit(self.disease).cast("string").alias("disease"),
            *columns,
            ROW_WEIGHT_COLUMN,
        )

    def coverage(self) -> DataFrame:
        """What each report rests on: its disease, patients and criteria, and those it covers."""

        def row(choice: int) -> DataFrame:
            report = REPORTS[choice]
            everyone = self.disease_counts.selectExpr(
                "coalesce(sum(patient_count), 0)"
            ).scalar()
            base = (
                (self.disease, self.total_patients)
                if report.columns
                else (None, everyone)
            )
            criteria = (
                self.criteria if report.columns == _RISK_COLUMNS else (None, None, None)
            )
            values = (choice, report.name, *base, F.col("patient_count"), *criteria)
            covered = count_by(report.covered(self)) if report.covered else whole_cohort
            return covered.select(
                *(
                    F.lit(value).cast(f.dataType).alias(f.name)
                    for value, f in zip(values, fields)
                )
            )

        spark = self.disease_counts.sparkSession
        fields = StructType.fromDDL(COVERAGE_SCHEMA)
        size = local_table(spark, [(self.total_patients,)], "patient_count BIGINT")
        # A single partition like the counted rows, so that their union keeps its order.
        whole_cohort = size.coalesce(1)
        no_rows = local_table(spark, [], COVERAGE_SCHEMA)
        return reduce(DataFrame.union, map(row, self.choices), no_rows)

    def _tally(self, members: DataFrame) -> DataFrame:
        """All groupings from one pass, without the detail that no report reads.

        ``bmi`` is the mean of a row's patients. As a key it would give most of them a row each.
        """
        high_risk = is_high_risk(*self.criteria)
        coarse = members.withColumns(
            {
                "birth_date": F.regexp_replace("birth_date", r"(?s)^(\d{4})-.*", "$1"),
                **{
                    name: F.when(high_risk, F.col(name))
                    for name in ("bmi", "comorbidity")
                },
            }
        )
        keys = [
            [name for name in grouping if name != "bmi"] for grouping in self._groupings
        ]
        columns = sorted(set().union(*keys))
        ids = [
            sum(
                1 << bit
                for bit, name in enumerate(reversed(columns))
                if name not in grouping
            )
            for grouping in keys
        ]
        tallies = coarse.groupingSets(keys, *columns).agg(
            (F.array_position(F.lit(ids), F.grouping_id()) - 1).alias("grouping"),
            F.count("*").alias(ROW_WEIGHT_COLUMN),
            # The mean of values just above the BMI limit must not be rounded down to it.
            F.greatest(F.avg("bmi"), F.min("bmi")).alias("bmi"),
        )
        if _RISK_COLUMNS not in self._groupings:
            return tallies.drop("bmi")
        # The risk report reads only the high-risk rows, which alone kept their comorbidity.
        for_others = F.col("grouping") != self._groupings.index(_RISK_COLUMNS)
        return tallies.filter(for_others | F.col("comorbidity").isNotNull())


@dataclass(frozen=True)
class Report:
    """A standard report: how it is made, the patients in it, and the cohort's columns it reads.

    ``covered`` is None for a report on the whole cohort, whose size is known.
    """

    name: str
    build: Callable[[Study], DataFrame]
    covered: Callable[[Study], DataFrame] | None
    columns: tuple[str, ...] = ()


def _build_cohort_report(
    operator: Callable[..., DataFrame],
    columns: tuple[str, ...],
    *inputs: str,
    covers: Callable[[DataFrame, Study], DataFrame] | None = None,
) -> Report:
    """The report that runs ``operator`` on the cohort and on the named attributes of a study."""

    def build(study: Study) -> DataFrame:
        arguments = {name: getattr(study, name) for name in inputs}
        return operator(study.members(columns), disease=study.disease, **arguments)

    def covered(study: Study) -> DataFrame:
        return covers(study.members(columns), study)

    return Report(operator.__name__, build, covered if covers else None, columns)


def _leaders(study: Study) -> DataFrame:
    return cohorts.top_k_by_count(study.disease_counts)


def _of_leaders(study: Study) -> DataFrame:
    return _leaders(study).withColumnRenamed("patient_count", ROW_WEIGHT_COLUMN)


def _with_a_year(members: DataFrame, study: Study) -> DataFrame:
    return members.filter(parse_year_prefix().isNotNull())


def _with_a_cause(members: DataFrame, study: Study) -> DataFrame:
    return members.join(study.disease_groups, causes.CAUSE_KEYS, "left_semi")


def _at_risk(members: DataFrame, study: Study) -> DataFrame:
    return members.filter(is_high_risk(*study.criteria))


_BIRTH_COLUMNS = ("birth_date", "gender")
_CAUSE_COLUMNS = ("subgroup_id", "smoking_status")
_RISK_COLUMNS = (*risk.SEGMENT_KEYS, "smoking_status", "bmi", "comorbidity")
_CRITERIA_PARAMS = ("bmi_above", "smoker", "min_comorbidity")

REPORTS = {
    1: Report("top_diseases", _leaders, _of_leaders),
    2: _build_cohort_report(
        forecast.forecast_counts, _BIRTH_COLUMNS, "as_of_year", covers=_with_a_year
    ),
    3: _build_cohort_report(
        causes.cause_contributions,
        _CAUSE_COLUMNS,
        "disease_groups",
        covers=_with_a_cause,
    ),
    4: _build_cohort_report(
        demographics.age_gender_distribution, _BIRTH_COLUMNS, "as_of_year"
    ),
    5: _build_cohort_report(
        demographics.age_group_prevalence, _BIRTH_COLUMNS, "as_of_year"
    ),
    6: _build_cohort_report(demographics.patient_demographics, demographics.DIMENSIONS),
    7: _build_cohort_report(
        causes.risk_factor_contributions,
        _CAUSE_COLUMNS,
        "disease_groups",
        covers=_with_a_cause,
    ),
    8: _build_cohort_report(
        risk.high_risk_segments, _RISK_COLUMNS, *_CRITERIA_PARAMS, covers=_at_risk
    ),
}


def validate_choices(choices: Iterable[int]) -> list[int]:
    """The different report numbers in rising order; raises ``ValueError`` for an unknown one."""
    choices = list(choices)
    unknown = [choice for choice in choices if choice not in REPORTS]
    if unknown:
        raise ValueError(f"report numbers run from 1 to {len(REPORTS)}, got {unknown}")
    return sorted(set(choices))


def run_reports(
    spark: SparkSession,
    patients_path: str,
    disease_groups_path: str,
    output: str,
    choices: Iterable[int] = tuple(REPORTS),
    **study_options,
) -> DataFrame:
    """Run the chosen reports on two CSV inputs, and :func:`save_reports` under ``output``."""
    paths = (patients_path, disease_groups_path)
    study = Study.from_csv(
        spark, *paths, choices=validate_choices(choices), **study_options
    )
    store = TableStore(spark, output)
    with store.commit():
        save_reports(study, store)
    return store.read("status")


def save_reports(study: Study, store: TableStore) -> None:
    """Publish the study's reports in the store's open commit, each in a folder of its name.

    Beside them, ``coverage`` is :meth:`Study.coverage`, and ``status`` has one row per report with
    its ``status`` (``done`` or ``failed``), its ``row_count`` and any ``error``. A failed report
    does not stop the others. A run takes the place of the one before as a whole, so the folder
    never mixes reports on different inputs.
    """

    def save(choice: int) -> tuple:
        name = REPORTS[choice].name
        written = Observation()
        try:
            store.publish(
                name, study.report(choice).observe(written, F.expr("count(*) AS rows"))
            )
            return choice, name, "done", written.get["rows"], None
        except Exception as error:
            log.exception("report %s failed", name)
            store.withdraw(name)
            return choice, name, "failed", None, str(error)

    for report in REPORTS.values():
        store.withdraw(report.name)
    _, *outcomes = run_concurrently(
        store.spark,
        lambda: store.publish("coverage", study.coverage().coalesce(1)),
        *(partial(save, choice) for choice in study.choices),
    )
    store.publish(
        "status", local_table(store.spark, outcomes, _STATUS_SCHEMA).coalesce(1)
    )
