"""Standard reports, computed directly from the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans import reports, standing
from rollbook.plans.records import Records
from rollbook.queries.cleaning import student_performance_master


def average_marks_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average score, student count and scored enrollment count per course."""
    return reports.summarize_scores_by_subject(
        student_performance_master(spark, data_dir)
    )


def average_marks_by_semester(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average score, student count and scored enrollment count per semester."""
    return reports.summarize_scores_by_semester(
        student_performance_master(spark, data_dir)
    )


def subject_pass_fail_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pass and fail counts and rates for each course's scored enrollments."""
    return reports.compute_subject_pass_rates(
        student_performance_master(spark, data_dir)
    )


def department_performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average score, average attendance and student count per department."""
    return reports.summarize_department_performance(
        student_performance_master(spark, data_dir)
    )


def student_performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enrolled student's overall score, attendance, course count and failed enrollment count."""
    return standing.summarize_students(student_performance_master(spark, data_dir))


def high_performing_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students whose overall score is at or above the high threshold."""
    return standing.filter_high_performers(student_performance_summary(spark, data_dir))


def low_performing_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students whose overall score is below the low threshold."""
    return standing.filter_low_performers(student_performance_summary(spark, data_dir))


def at_risk_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students with a low score, low attendance or multiple failures, along with their risk reasons."""
    return standing.filter_at_risk(student_performance_summary(spark, data_dir))


def top_10_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten students with the highest overall score."""
    return standing.get_top_students(student_performance_summary(spark, data_dir))


def bottom_10_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten students with the lowest overall score."""
    return standing.get_bottom_students(student_performance_summary(spark, data_dir))


def analytics_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the cleaned tables and the three student lists."""
    records = Records.from_folder(spark, data_dir)
    return standing.build_overview(records.students, records.courses, records.master)
