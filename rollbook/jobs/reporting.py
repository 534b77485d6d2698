"""Reporting job: reads the cleaned CSV folders and writes nine sorted reports and an overview."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.jobs.cleaning import MASTER
from rollbook.jobs.stages import (
    check_inputs,
    build_count_report,
    csv_dataset_path,
    read_datasets,
    run_concurrently,
    writing,
)
from rollbook.operators.rows import row_counts
from rollbook.plans import reports, standing
from rollbook.rules import DEFAULT_THRESHOLDS, Thresholds
from rollbook.sources import csv_folders, files
from rollbook.sources.scratch import materialize, materialize_measured, temporary_folder

OVERVIEW = "analytics_overview"
STUDENT_LISTS = (
    "high_performing_students",
    "low_performing_students",
    "at_risk_students",
)
REPORTS = (
    "average_marks_by_subject",
    "average_marks_by_semester",
    *STUDENT_LISTS,
    "subject_pass_fail_summary",
    "department_performance_summary",
    "top_10_students",
    "bottom_10_students",
)

# Cleaned tables loaded alongside the master table, mapped to the name of their row count metric.
_COUNTED_TABLES = {
    "students": "total_students",
    "courses": "total_courses",
    "enrollments": "total_enrollments",
    "grade_summary": "total_grade_summary_records",
    "attendance_summary": "total_attendance_summary_records",
}

# Master table columns used by the reports.
_REPORTED_COLUMNS = [
    *["student_id", "first_name", "last_name", "gender", "major"],
    *[
        "course_id",
        "course_name",
        "department",
        "year",
        "semester",
        "average_score",
        "attendance_percentage",
    ],
]

# Reports to preview at the end of a run, mapped to the number of rows to show.
_PREVIEW_ROWS = {
    "average_marks_by_subject": 5,
    "average_marks_by_semester": 10,
    "top_10_students": 10,
    "bottom_10_students": 10,
    "at_risk_students": 10,
}


class _ReportSpec(NamedTuple):
    rows: DataFrame
    order: list[Column]


def overview_path(reports_dir: str) -> str:
    """Return the path of the overview, which is a single file rather than a folder."""
    return files.join(reports_dir, f"{OVERVIEW}.csv")


def input_paths(cleaned_dir: str) -> list[str]:
    """Return the paths the job reads."""
    return [
        csv_dataset_path(cleaned_dir, dataset) for dataset in (*_COUNTED_TABLES, MASTER)
    ]


def output_paths(reports_dir: str) -> list[str]:
    """Return the paths the job writes."""
    return [
        *(csv_dataset_path(reports_dir, report) for report in REPORTS),
        overview_path(reports_dir),
    ]


def run(
    spark: SparkSession,
    cleaned_dir: str,
    reports_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Write all reports, print previews, and return the input and output row counts.

    Args:
        cleaned_dir: Output directory of the cleaning job.
        reports_dir: Output directory for the ``<report>_csv`` folders and ``analytics_overview.csv``.
    """
    check_inputs(spark, cleaned_dir, input_paths(cleaned_dir))
    tables = read_datasets(spark, cleaned_dir, [*_COUNTED_TABLES, MASTER])

    report_paths = {name: csv_dataset_path(reports_dir, name) for name in REPORTS}
    with writing(spark, reports_dir, report_paths.values()), temporary_folder(
        spark
    ) as scratch:
        master, input_counts = _load_master_and_counts(spark, tables, scratch)
        summary = materialize(standing.summarize_students(master, thresholds), scratch)
        specs = _plan_reports(master, summary, thresholds)
        writers = {
            name: partial(csv_folders.write_sorted, *spec, report_paths[name])
            for name, spec in specs.items()
        }
        output_counts = run_concurrently(spark, writers)
        overview = [
            (metric, input_counts[table]) for table, metric in _COUNTED_TABLES.items()
        ]
        overview += [(name, output_counts[name]) for name in STUDENT_LISTS]
        csv_folders.write_single_csv(
            spark, overview_path(reports_dir), ["metric", "value"], overview
        )

    for name, n_rows in _PREVIEW_ROWS.items():
        print(name)
        csv_folders.read_in_order(
            spark, report_paths[name], dict(specs[name].rows.dtypes)
        ).show(n_rows, truncate=False)
    return build_count_report(
        spark, loaded=input_counts, written=output_counts | {OVERVIEW: len(overview)}
    )


def _load_master_and_counts(
    spark: SparkSession, tables: dict[str, DataFrame], scratch: str
) -> tuple[DataFrame, dict[str, int]]:
    """Count each table's rows and materialize a typed copy of the master table, scanning each CSV folder once."""
    actions = {
        "sizes": row_counts(
            "dataset", {name: tables[name] for name in _COUNTED_TABLES}
        ).collect,
        "master": partial(
            materialize_measured,
            tables[MASTER].select(_REPORTED_COLUMNS),
            scratch,
            rows=F.count("*"),
        ),
    }
    counts, (master, metrics) = run_concurrently(spark, actions).values()
    return master, dict(counts) | {MASTER: metrics["rows"]}


def _plan_reports(
    master: DataFrame, summary: DataFrame, thresholds: Thresholds
) -> dict[str, _ReportSpec]:
    course_order = F.asc_nulls_last("course_id")
    return {
        "average_marks_by_subject": _ReportSpec(
            reports.summarize_scores_by_subject(master),
            [F.desc("average_mark"), course_order],
        ),
        "average_marks_by_semester": _ReportSpec(
            reports.summarize_scores_by_semester(master),
            [F.asc("year"), F.asc("semester")],
        ),
        "high_performing_students": _ReportSpec(
            standing.filter_high_performers(summary, thresholds),
            standing.high_performer_order(),
        ),
        "low_performing_students": _ReportSpec(
            standing.filter_low_performers(summary, thresholds),
            standing.low_performer_order(),
        ),
        "at_risk_students": _ReportSpec(
            standing.filter_at_risk(summary, thresholds), standing.risk_priority_order()
        ),
        "subject_pass_fail_summary": _ReportSpec(
            reports.compute_subject_pass_rates(master, thresholds),
            [F.desc("fail_rate_percentage"), course_order],
        ),
        "department_performance_summary": _ReportSpec(
            reports.summarize_department_performance(master),
            [F.desc("department_average_score"), F.asc_nulls_last("department")],
        ),
        "top_10_students": _ReportSpec(
            standing.get_top_students(summary), standing.high_performer_order()
        ),
        "bottom_10_students": _ReportSpec(
            standing.get_bottom_students(summary), standing.low_performer_order()
        ),
    }
