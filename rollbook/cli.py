"""Student-performance analytics on Spark: clean college records, report on them, and keep results current."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs import (
    cleaning,
    end_to_end,
    enrollment_updates,
    ingestion,
    late_grades,
    publishing,
    quarantine,
    reporting,
    review,
    transcripts,
)
from rollbook.operators.figures import figures_of
from rollbook.plans.records import Records
from rollbook.queries import catalog
from rollbook.rules import DEFAULT_THRESHOLDS, Thresholds
from rollbook.session import build_session
from rollbook.sources import deliveries
from rollbook.sources.raw import RawTables
from rollbook.streaming import attendance, marks, risk

_MAX_DISPLAY_ROWS = 60

_THRESHOLD_HELP = {
    "high": "least overall score of a high performer",
    "low": "an overall score below this is low, and a risk",
    "attendance": "an attendance percentage below this is a risk",
    "fail": "an enrollment that scores below this is failed",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    overrides = dict(setting.split("=", 1) for setting in options.conf)
    options.run(build_session(f"rollbook {options.command}", overrides), options)


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Ingest line-delimited exports as a raw dataset, quarantining malformed lines."""
    _show_result(ingestion.run(spark, options.input_dir, options.output_dir))


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Publish a raw CSV dataset from base CSV data and enrollment requests."""
    _show_result(
        publishing.run(spark, options.input_dir, options.output_dir, options.multiline)
    )


def _clean(spark: SparkSession, options: Namespace) -> None:
    """Clean a raw CSV dataset into eight CSV folders."""
    _show_result(
        cleaning.run(spark, options.input_dir, options.output_dir, options.multiline)
    )


def _report(spark: SparkSession, options: Namespace) -> None:
    """Write nine reports and an overview from cleaned CSV folders."""
    _show_result(
        reporting.run(
            spark, options.input_dir, options.output_dir, _parse_thresholds(options)
        )
    )


def _review(spark: SparkSession, options: Namespace) -> None:
    """Show the chart data, profiles and findings for written reports."""
    for name, df in vars(review.run(spark, options.input_dir, options.save)).items():
        print(name)
        _show_result(df)


def _transcripts(spark: SparkSession, options: Namespace) -> None:
    """Write a JSON transcript per student from cleaned CSV folders."""
    _show_result(transcripts.run(spark, options.input_dir, options.output_dir))


def _run(spark: SparkSession, options: Namespace) -> None:
    """Clean, report and review a raw CSV dataset, resuming an earlier run."""
    _show_result(
        end_to_end.run(
            spark,
            options.input_dir,
            options.output_dir,
            _parse_thresholds(options),
            options.multiline,
        )
    )


def _quarantine(spark: SparkSession, options: Namespace) -> None:
    """Quarantine invalid events from raw tables."""
    quarantined_df = quarantine.run(
        spark, RawTables.from_folder(spark, options.input_dir), options.output_dir
    )
    _show_result(quarantined_df.groupBy("table_name", "reasons").count())


def _update_enrollments(spark: SparkSession, options: Namespace) -> None:
    """Update the stored enrollments with requests and letter grades from raw tables."""
    raw = RawTables.from_folder(spark, options.input_dir)
    table = enrollment_updates.open_enrollments(spark, options.output_dir, raw)
    print(f"{enrollment_updates.append_requests(table, raw).count()} enrollments added")
    print(
        f"{enrollment_updates.backfill_letter_grades(table, raw).count()} letters changed"
    )


def _merge_grades(spark: SparkSession, options: Namespace) -> None:
    """Merge late-arriving grade CSV files into the stored grade summary of raw tables."""
    records = Records.from_folder(spark, options.input_dir)
    lines_df = deliveries.read_lines(spark, options.delivery)
    _show_result(
        late_grades.run(spark, records, lines_df, options.output_dir)
        .groupBy("action")
        .count()
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update a table by streaming new files from raw tables."""
    streams = RawTables.follow_folder(
        spark, options.input_dir, multiline=options.multiline
    )
    records = Records.from_folder(spark, options.input_dir)
    output_dir = options.output_dir
    thresholds = _parse_thresholds(options)
    interval = options.interval
    match options.table:
        case "grades":
            query = marks.start_clean_grades_stream(
                streams["grades"], output_dir, interval
            )
        case "weekly":
            query = attendance.start_weekly_stream(
                streams["attendance"], output_dir, interval
            )
        case "attendance":
            query = attendance.start_summary_stream(
                streams["attendance"],
                records.enrollments,
                output_dir,
                thresholds,
                interval,
            )
        case _:
            inputs = (
                streams["grades"],
                streams["attendance"],
                records.enrollments,
                records.students,
            )
            query = risk.start_at_risk_stream(*inputs, output_dir, thresholds, interval)
    query.awaitTermination()


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on raw tables."""
    result_df = catalog()[options.name](spark, options.input_dir)
    if options.save:
        result_df.write.parquet(options.save)
        _print_metrics(result_df)
    else:
        _show_result(result_df)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rollbook", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        command.add_argument("input_dir")
        for add_options in option_groups:
            add_options(command)
        return command

    add_command("ingest", _ingest, _add_output_argument)
    add_command("publish", _publish, _add_output_argument, _add_csv_options)
    add_command("clean", _clean, _add_output_argument, _add_csv_options)
    add_command("report", _report, _add_output_argument, _add_threshold_options)
    add_command("review", _review).add_argument(
        "--save", metavar="FOLDER", help="also write the tables as CSV"
    )
    add_command("transcripts", _transcripts, _add_output_argument)
    add_command(
        "run", _run, _add_output_argument, _add_csv_options, _add_threshold_options
    )
    add_command("quarantine", _quarantine, _add_output_argument)
    add_command("update-enrollments", _update_enrollments, _add_output_argument)

    merge_parser = add_command("merge-grades", _merge_grades, _add_output_argument)
    merge_parser.add_argument(
        "--delivery", required=True, help="a delivered CSV file, or a folder of them"
    )

    stream_parser = add_command(
        "stream",
        _stream,
        _add_output_argument,
        _add_csv_options,
        _add_threshold_options,
    )
    stream_parser.add_argument(
        "--table", required=True, choices=["grades", "attendance", "weekly", "at-risk"]
    )
    stream_parser.add_argument(
        "--interval",
        help="keep running and look for new files this often, such as '5 minutes'",
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=sorted(catalog()), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    return parser


def _add_output_argument(command: argparse.ArgumentParser) -> None:
    command.add_argument("output_dir")


def _add_csv_options(command: argparse.ArgumentParser) -> None:
    help_text = (
        "promise that no field holds a line break, which saves the search for them"
    )
    command.add_argument(
        "--single-line", dest="multiline", action="store_false", help=help_text
    )


def _add_threshold_options(command: argparse.ArgumentParser) -> None:
    for name, help_text in _THRESHOLD_HELP.items():
        default = getattr(DEFAULT_THRESHOLDS, name)
        command.add_argument(
            f"--{name}",
            type=float,
            default=default,
            help=f"{help_text} (default {default})",
        )


def _parse_thresholds(options: Namespace) -> Thresholds:
    return Thresholds(**{name: getattr(options, name) for name in _THRESHOLD_HELP})


def _show_result(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)
    _print_metrics(df)


def _print_metrics(df: DataFrame) -> None:
    for name, value in figures_of(df).items():
        print(f"{name}: {value}")
