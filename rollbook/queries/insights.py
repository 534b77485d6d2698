"""Analytical queries for trends, peer comparisons and threshold sensitivity."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans import histories, reports, sketches, standing
from rollbook.plans.records import Records
from rollbook.queries.cleaning import (
    clean_enrollments,
    clean_grades,
    student_performance_master,
)
from rollbook.queries.reports import student_performance_summary


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high-performing, low-performing and at-risk students for 54 threshold combinations."""
    return standing.threshold_sweep(student_performance_master(spark, data_dir))


def student_rank_in_major(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each scored student overall and within their major."""
    return standing.rank_students(student_performance_summary(spark, data_dir))


def credit_weighted_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's credits attempted, credits earned and credit-weighted score."""
    return standing.compute_credit_standing(student_performance_master(spark, data_dir))


def performance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up scores, attendance and failures by department and semester, with subtotals and a grand total."""
    return reports.performance_rollup(student_performance_master(spark, data_dir))


def major_versus_elective_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each major's scores in courses inside and outside its own department."""
    return reports.compare_major_and_electives(
        student_performance_master(spark, data_dir)
    )


def instructor_performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each instructor's courses, students, average score, attendance and failure rate."""
    return reports.summarize_instructor_performance(
        student_performance_master(spark, data_dir)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students from each starting-semester cohort who are enrolled in each later semester."""
    return histories.compute_cohort_retention(clean_enrollments(spark, data_dir))


def student_semester_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's score by semester, with the semester-over-semester change and running average."""
    return histories.compute_semester_trend(student_performance_master(spark, data_dir))


def at_risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when and why each student became at risk, and when the reasons changed or the student recovered."""
    return histories.build_risk_history(student_performance_master(spark, data_dir))


def failed_course_retakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed enrollment with the student's next attempt at the same course."""
    return histories.find_retakes(student_performance_master(spark, data_dir))


def absence_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive missed class days within an enrollment."""
    records = Records.from_folder(spark, data_dir)
    return histories.find_absence_streaks(
        records.raw["attendance"], records.enrollments
    )


def approx_active_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct students present in each department by month, by year and overall."""
    records = Records.from_folder(spark, data_dir)
    return sketches.estimate_active_students(records.attendance, records.courses)


def approx_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of individual scores per course and assignment type."""
    return sketches.estimate_score_percentiles(clean_grades(spark, data_dir))
