"""Small presentation tables derived from the reports."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.rows import aggregate_to_rows
from rollbook.plans import review, standing
from rollbook.queries import reports
from rollbook.sources.scratch import materialize


def subject_top_10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten courses by average mark, with chart labels."""
    return review.get_top_subjects(reports.average_marks_by_subject(spark, data_dir))


def semester_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return semester averages with a period label for plotting the trend over time."""
    return review.build_semester_table(
        reports.average_marks_by_semester(spark, data_dir)
    )


def classification_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high-performing, low-performing and at-risk students."""
    summary = materialize(reports.student_performance_summary(spark, data_dir))
    overview = aggregate_to_rows(
        summary, "metric", "value", standing.list_size_aggregates()
    )
    return review.classification_counts(overview, standing.build_student_lists(summary))


def student_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten high performers and the bottom ten low performers."""
    summary = materialize(reports.student_performance_summary(spark, data_dir))
    return review.select_student_profiles(
        standing.filter_high_performers(summary),
        standing.filter_low_performers(summary),
    )


def at_risk_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-priority at-risk students."""
    return review.at_risk_preview(reports.at_risk_students(spark, data_dir))


def risk_factor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students affected by each risk factor."""
    return review.count_risk_factors(reports.at_risk_students(spark, data_dir))


def risk_reason_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students with each combination of risk factors."""
    return review.count_risk_combinations(reports.at_risk_students(spark, data_dir))
