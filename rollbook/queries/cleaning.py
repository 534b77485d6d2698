"""Queries that return the cleaned tables."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.records import Records


def clean_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one normalized row per student ID, with invalid GPAs imputed using the mean."""
    return Records.from_folder(spark, data_dir).students


def clean_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one normalized row per course code, with defaults applied for credits and instructor."""
    return Records.from_folder(spark, data_dir).courses


def clean_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollments with a known student and course, deduplicated by ID and by student, course and term."""
    return Records.from_folder(spark, data_dir).enrollments


def clean_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated grade records with a valid score and date, each assigned to a term."""
    return Records.from_folder(spark, data_dir).grades


def clean_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated attendance records with a valid status and date, each assigned to a term."""
    return Records.from_folder(spark, data_dir).attendance


def grade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average score and assessment count for each enrollment with grade records."""
    return Records.from_folder(spark, data_dir).grade_summary


def attendance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attendance percentage and class count for each enrollment with attendance records."""
    return Records.from_folder(spark, data_dir).attendance_summary


def student_performance_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per enrollment with its score, attendance, and student and course attributes."""
    return Records.from_folder(spark, data_dir).master
