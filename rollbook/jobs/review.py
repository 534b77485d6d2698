"""Review job: reads the reports and builds the source tables for the result charts."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.jobs.reporting import STUDENT_LISTS, overview_path
from rollbook.jobs.stages import (
    check_inputs,
    csv_dataset_path,
    read_datasets,
    run_concurrently,
    writing,
)
from rollbook.plans import review, standing
from rollbook.sources import files
from rollbook.sources.csv_folders import read_in_order, read_typed, write_folder

_REVIEWED_REPORTS = (
    "average_marks_by_subject",
    "average_marks_by_semester",
    *STUDENT_LISTS,
)


@dataclass(frozen=True)
class Review:
    """Output of the review job. All four tables are small enough to display or plot.

    Attributes:
        charts: Data points for the subject, semester, classification and risk factor charts.
        profiles: The top high performers and the bottom low performers.
        at_risk_preview: The highest-priority at-risk students.
        findings: A single-row summary of the reports.
    """

    charts: DataFrame
    profiles: DataFrame
    at_risk_preview: DataFrame
    findings: DataFrame


def run(spark: SparkSession, reports_dir: str, review_dir: str | None = None) -> Review:
    """Validate and load the output of the reporting job, then build the review tables.

    Args:
        review_dir: Optional output directory. Each of the four tables is written to a ``<table>_csv`` folder.

    Raises:
        FileNotFoundError: If reports are missing or a report folder has no CSV file. The message lists the paths.
    """
    overview_file = overview_path(reports_dir)
    report_paths = [csv_dataset_path(reports_dir, name) for name in _REVIEWED_REPORTS]
    check_inputs(spark, reports_dir, [*report_paths, overview_file])
    if empty_dirs := [
        path
        for path in report_paths
        if not files.has_matching_file(spark, path, "*.csv*")
    ]:
        raise FileNotFoundError(f"No CSV file in {', '.join(empty_dirs)}")
    reports = read_datasets(spark, reports_dir, _REVIEWED_REPORTS)
    high_performers_df, low_performers_df, at_risk_df = (
        reports[name] for name in STUDENT_LISTS
    )
    tables = Review(
        charts=review.build_chart_points(
            review.get_top_subjects(reports["average_marks_by_subject"]),
            review.build_semester_table(reports["average_marks_by_semester"]),
            review.classification_counts(read_typed(spark, overview_file), reports),
            review.count_risk_factors(at_risk_df),
        ),
        profiles=review.select_student_profiles(high_performers_df, low_performers_df),
        at_risk_preview=review.at_risk_preview(at_risk_df),
        findings=review.findings(reports),
    )
    return (
        tables if review_dir is None else _materialize_review(spark, tables, review_dir)
    )


def _materialize_review(spark: SparkSession, tables: Review, review_dir: str) -> Review:
    """Write the review tables and read them back to avoid recomputation."""
    sort_orders = {
        "charts": [F.asc("chart"), F.asc("position")],
        "profiles": standing.high_performer_order(),
        "at_risk_preview": standing.risk_priority_order(),
        "findings": [F.asc("subject_summaries")],
    }

    def write_and_reload(name: str, df: DataFrame) -> DataFrame:
        write_folder(
            df.repartition(1).sortWithinPartitions(sort_orders[name]),
            csv_dataset_path(review_dir, name),
        )
        return read_in_order(spark, csv_dataset_path(review_dir, name), dict(df.dtypes))

    with writing(
        spark, review_dir, [csv_dataset_path(review_dir, name) for name in sort_orders]
    ):
        return Review(
            **run_concurrently(
                spark,
                {
                    name: partial(write_and_reload, name, df)
                    for name, df in vars(tables).items()
                },
            )
        )
