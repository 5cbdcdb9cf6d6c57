"""Command-line interface to run reports, queries and incremental jobs, and inspect their output."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from caseload.catalog import all_queries
from caseload.functions.ages import AS_OF_YEAR
from caseload.functions.criteria import BMI_THRESHOLD, MIN_COMORBIDITY, SMOKER_STATUS
from caseload.jobs import intake, registry, report_counts
from caseload.jobs.reports import REPORTS, Study, run_reports
from caseload.session import build_session
from caseload.sources.csv_files import load_disease_groups
from caseload.sources.layouts import PATIENTS, ColumnError
from caseload.sources.store import TableStore
from caseload.sources.tables import SCHEMAS, read_parquet
from caseload.streaming import cases, files, rankings, risk

# Maps each streaming job to its input table and start function.
STREAMING_JOBS = {
    "patient_files": ("patient_files", files.start_patient_files),
    "top_diseases": ("patients", rankings.start_top_diseases),
    "cause_contributions": ("patients", rankings.start_cause_contributions),
    "high_risk_alerts": ("patient_updates", risk.start_high_risk_alerts),
    "current_high_risk_segments": (
        "patient_updates",
        risk.start_current_high_risk_segments,
    ),
    "daily_cases": ("patient_updates", cases.start_daily_cases),
    "case_surges": ("patient_updates", cases.start_case_surges),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. The exit status is 1 if a report failed, and 2 for invalid arguments."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name:36}{inspect.getdoc(query)}")
        return 0
    if (
        args.command == "stream"
        and args.job == "cause_contributions"
        and not args.disease_groups
    ):
        parser.error("the job cause_contributions needs --disease-groups")
    try:
        return args.run(spark or build_session(dict(args.conf)), args) or 0
    except ColumnError as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _run_reports_command(spark: SparkSession, args: argparse.Namespace) -> int:
    inputs = (spark, args.patients, args.disease_groups)
    options = _get_study_options(args)
    if args.output:
        status_df = run_reports(*inputs, args.output, args.choices, **options)
        status_df.orderBy("choice").show(truncate=100)
        return int(not status_df.filter("status = 'failed'").isEmpty())
    study = Study.from_csv(*inputs, choices=args.choices, **options)
    print(f"Cohort: {study.disease} ({study.total_patients} patients)")
    for choice in args.choices:
        print(f"{choice}. {REPORTS[choice].name}")
        if REPORTS[choice].name == "high_risk_segments":
            print(
                "bmi > {:g}, smoking_status = {}, comorbidity >= {}".format(
                    *study.criteria
                )
            )
        _print_rows(study.report(choice), args)
    return 0


def _run_intake_command(spark: SparkSession, args: argparse.Namespace) -> int:
    files_df = read_parquet(spark, args.input, SCHEMAS["patient_files"])
    disease_groups = load_disease_groups(spark, args.disease_groups)
    store = TableStore(spark, args.output)
    summary_df = intake.run_intake_pipeline(
        files_df, disease_groups, store, **_get_study_options(args)
    )
    summary_df.show(truncate=100)
    return int(not store.read("status").filter("status = 'failed'").isEmpty())


def _get_study_options(args: argparse.Namespace) -> dict:
    names = ("disease", "as_of_year", "bmi_above", "smoker", "min_comorbidity")
    return {name: getattr(args, name) for name in names}


def _run_query_command(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = all_queries()[args.name](spark, args.data, **dict(args.set))
    if args.save:
        result_df.write.parquet(args.save)
    else:
        _print_rows(result_df, args)


def _run_merge_updates_command(spark: SparkSession, args: argparse.Namespace) -> None:
    updates = PATIENTS.typed(
        read_parquet(spark, args.input, SCHEMAS["patient_updates"])
    )
    registry.merge_patient_updates(updates, TableStore(spark, args.output))


def _run_refresh_counts_command(spark: SparkSession, args: argparse.Namespace) -> None:
    files_df = read_parquet(spark, args.input, SCHEMAS["patient_files"])
    report_counts.refresh_report_counts(files_df, TableStore(spark, args.output))


def _run_stream_command(spark: SparkSession, args: argparse.Namespace) -> None:
    table, start_query = STREAMING_JOBS[args.job]
    spark = rankings.with_state_partitions(spark, args.state_partitions)
    stream_df = spark.readStream.schema(SCHEMAS[table]).parquet(args.input)
    options = {"processingTime": args.every} if args.every else {}
    if args.job == "cause_contributions":
        options["disease_groups"] = load_disease_groups(spark, args.disease_groups)
    typed_df = stream_df if table == "patient_files" else PATIENTS.typed(stream_df)
    start_query(typed_df, args.output, **options).awaitTermination()


def _run_show_command(spark: SparkSession, args: argparse.Namespace) -> None:
    store = TableStore(spark, args.folder)
    if args.table:
        _print_rows(store.read(args.table), args)
        return
    table_folders = [
        (table, folder) for table in store for folder in store.folders(table)
    ]
    for table, folder in [
        *table_folders,
        *(("(unused)", folder) for folder in store.unused_folders()),
    ]:
        print(f"{table}\t{folder}")


def _print_rows(df: DataFrame, args: argparse.Namespace) -> None:
    df.show(args.rows, truncate=False)


def _parse_option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="caseload", description=__doc__)
    option_kwargs = {
        "type": _parse_option,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    parser.add_argument("--conf", help="a Spark setting", **option_kwargs)
    subparsers = parser.add_subparsers(dest="command", required=True)
    display = argparse.ArgumentParser(add_help=False)
    display.add_argument(
        "--rows", type=int, default=50, help="rows to print of a table"
    )
    incremental = argparse.ArgumentParser(add_help=False)
    incremental.add_argument("--input", required=True, help="Parquet input")
    incremental.add_argument(
        "--output", required=True, help="folder of the job's tables"
    )
    study = argparse.ArgumentParser(add_help=False)
    study.add_argument(
        "--disease-groups", required=True, help="header CSV of the cause list"
    )
    study.add_argument(
        "--disease", help="the cohort's disease, if not the most common one"
    )
    study.add_argument("--as-of-year", type=int, default=AS_OF_YEAR)
    study.add_argument(
        "--bmi-above", type=float, default=BMI_THRESHOLD, help="for high risk"
    )
    study.add_argument(
        "--smoker", default=SMOKER_STATUS, help="the smoking status for high risk"
    )
    study.add_argument(
        "--min-comorbidity", type=int, default=MIN_COMORBIDITY, help="for high risk"
    )

    def add_command(
        name: str, handler, summary: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    choices_help = ", ".join(
        f"{choice} {report.name}" for choice, report in REPORTS.items()
    )
    reports = add_command(
        "reports",
        _run_reports_command,
        "run the reports on two CSV inputs",
        display,
        study,
    )
    reports.add_argument(
        "--patients", required=True, help="header CSV file, folder or glob"
    )
    reports.add_argument(
        "--output", help="save the reports here instead of printing them"
    )
    reports.add_argument(
        "--choices",
        type=int,
        nargs="+",
        choices=REPORTS,
        default=list(REPORTS),
        help=choices_help,
    )
    add_command(
        "intake",
        _run_intake_command,
        "take delivered files to saved reports",
        incremental,
        study,
    )

    add_command("list", None, "list the queries")
    query = add_command(
        "query", _run_query_command, "run a query on a data folder", display
    )
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("--data", required=True, help="folder of the input tables")
    query.add_argument("--save", help="write the result to this new Parquet folder")
    query.add_argument("--set", help="a keyword argument of the query", **option_kwargs)

    add_command(
        "merge-updates",
        _run_merge_updates_command,
        "apply a batch of patient updates",
        incremental,
    )
    add_command(
        "refresh-counts",
        _run_refresh_counts_command,
        "apply a batch of delivered files",
        incremental,
    )
    stream = add_command(
        "stream",
        _run_stream_command,
        "follow a folder with a streaming job",
        incremental,
    )
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument("--disease-groups", help="header CSV of the cause list")
    stream.add_argument(
        "--state-partitions", type=int, help="if not the shuffle partitions"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    show = add_command("show", _run_show_command, "print a stored table", display)
    show.add_argument("folder")
    show.add_argument(
        "table", nargs="?", help="without one, list the folders of all tables"
    )
    return parser
