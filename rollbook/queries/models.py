"""Fitted models and their predictions.

Prediction queries also attach holdout evaluation metrics to their result; see ``rollbook.operators.figures``.
"""

from pyspark.sql import DataFrame, SparkSession

from rollbook.models import (
    difficulty,
    early_warning,
    gpa,
    regression,
    segments,
    suggestions,
)
from rollbook.operators.figures import with_metrics
from rollbook.plans.enrollments import ENROLLMENT_KEY
from rollbook.plans.records import Records
from rollbook.queries.cleaning import student_performance_master
from rollbook.queries.reports import student_performance_summary
from rollbook.sources.scratch import materialize


def attendance_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between attendance and scores for each course."""
    return regression.attendance_correlation(
        student_performance_master(spark, data_dir)
    )


def score_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress scores on GPA and attendance for each department."""
    return regression.score_regression(student_performance_master(spark, data_dir))


def course_difficulty_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each course's average score adjusted for student ability."""
    return difficulty.estimate_course_difficulty(
        student_performance_master(spark, data_dir)
    )


def student_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster students into four segments by overall score and attendance."""
    return segments.student_segments(student_performance_summary(spark, data_dir))


def early_failure_warning(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Predict the failure probability of each scored enrollment in ``year`` from its midterm snapshot."""
    snapshot = early_warning.build_midterm_snapshot(
        Records.from_folder(spark, data_dir)
    )
    predictions = early_warning.predict_failures(snapshot, year)
    columns = ["enrollment_id", "student_id", "course_id", "failed", "fail_probability"]
    labeled_predictions = predictions.dropna(subset="failed").select(columns)
    return with_metrics(
        labeled_predictions, early_warning.evaluate_predictions(predictions)
    )


def gpa_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each student's GPA from scores and attendance, for imputing invalid GPAs."""
    features = materialize(
        gpa.build_student_features(Records.from_folder(spark, data_dir))
    )
    return with_metrics(gpa.estimate_gpas(features), gpa.evaluate_holdout(features))


def course_suggestions(
    spark: SparkSession, data_dir: str, year: int = 2025, term_name: str = "Fall"
) -> DataFrame:
    """Recommend three courses per student for the given term, based on enrollments in earlier terms."""
    records = Records.from_folder(spark, data_dir)
    enrollments = materialize(records.enrollments.select(ENROLLMENT_KEY))
    history = suggestions.get_course_history(
        enrollments, records.students, year, term_name
    )
    candidates = materialize(suggestions.rank_candidate_courses(history))
    hit_rates = suggestions.compute_hit_rates(candidates, enrollments, year, term_name)
    return with_metrics(suggestions.select_suggestions(candidates), hit_rates)
