"""Enrollment-level event aggregates and the denormalized master table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.days import count_distinct_days, day_bitmap_agg
from rollbook.functions.rounding import rounded_percentage, rounded_score
from rollbook.functions.terms import semester_of
from rollbook.operators.joins import join_dimension, join_one_to_one
from rollbook.operators.rows import aggregate, empty_as_null, select_columns
from rollbook.plans.enrollments import ENROLLMENT_KEY
from rollbook.plans.events import IS_PRESENT, ATTENDANCE_SPEC
from rollbook.rules import Thresholds

SUMMARY_KEY = ["student_id", "course_id", "year", "semester", "term_name"]
GRADE_MEASURES = ["average_score", "assessment_count"]
ATTENDANCE_MEASURES = ["attendance_percentage", "class_count"]
MASTER_COLUMNS = [
    *[
        "course_id",
        "student_id",
        "year",
        "semester",
        "term_name",
        "enrollment_id",
        "enrollment_grade",
        "source",
    ],
    *GRADE_MEASURES,
    *ATTENDANCE_MEASURES,
    *["first_name", "last_name", "gender", "date_of_birth", "major", "gpa"],
    *["course_name", "department", "credits", "instructor"],
]


def aggregate_grades(grades: DataFrame) -> DataFrame:
    """Compute the mean and count of cleaned scores per student, course and term, regardless of enrollment."""
    return aggregate(
        grades,
        ENROLLMENT_KEY,
        average_score=rounded_score("score"),
        assessment_count=F.count("score"),
    )


def aggregate_attendance(attendance: DataFrame) -> DataFrame:
    """Compute the percent present and count of cleaned records per student, course and term, regardless of enrollment."""
    return _aggregate_attendance_measures(
        attendance, present="sum(attended_flag)", classes="count(*)"
    )


def aggregate_raw_attendance(valid_rows: DataFrame) -> DataFrame:
    """Compute the same result as ``aggregate_attendance`` from valid raw records that still contain duplicates.

    Attendance is the largest table, and deduplicating it would shuffle every row. A record in canonical
    format is just a status on one day of the term, so it can be stored as one bit in a per-enrollment
    bitmap. Duplicates set the same bit, and only the bitmaps are shuffled. A record in any other format
    counts as a distinct event, so each spelling variant gets a separate bitmap.
    """
    counts = aggregate(
        encode_attendance_days(valid_rows),
        [*ENROLLMENT_KEY, "spelling"],
        **day_count_aggregates()
    )
    return _aggregate_attendance_measures(
        counts, present="sum(present)", classes="sum(present + absent)"
    )


def encode_attendance_days(valid_rows: DataFrame) -> DataFrame:
    """Encode valid attendance records as a ``day`` of year, a presence flag and a raw ``spelling`` (null if canonical)."""
    is_noncanonical = F.expr(
        "attendancestatus != value OR octet_length(eventdate) > 10 OR contains(eventdate, '/')"
    )
    spelling = F.when(is_noncanonical, ATTENDANCE_SPEC.spelling())
    return select_columns(
        valid_rows,
        *ENROLLMENT_KEY,
        spelling=spelling,
        day=F.dayofyear("event_date"),
        came=F.expr(IS_PRESENT)
    )


def day_count_aggregates() -> dict[str, Column]:
    """Return ``present`` and ``absent`` day-count aggregates over ``encode_attendance_days`` rows of one term and spelling."""
    return {
        "present": count_distinct_days("day", where="came"),
        "absent": count_distinct_days("day", where="NOT came"),
    }


def day_bitmap_aggregates() -> dict[str, Column]:
    """Return aggregates like ``day_count_aggregates`` that produce day bitmaps instead of counts."""
    return {
        "present": day_bitmap_agg("day", where="came"),
        "absent": day_bitmap_agg("day", where="NOT came"),
    }


def filter_enrolled(summary: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Keep the aggregated rows that match an enrollment and add the semester number."""
    enrolled = join_one_to_one(summary, enrollments, ENROLLMENT_KEY, "left_semi")
    return select_columns(
        enrolled, *SUMMARY_KEY, *summary.columns, semester=semester_of("term_name")
    )


def build_enrollment_results(
    enrollments: DataFrame, grade_agg: DataFrame, attendance_agg: DataFrame
) -> DataFrame:
    """Left join grade and attendance aggregates to enrollments. Measures are null where there are no events."""
    return join_one_to_one(
        join_one_to_one(enrollments, grade_agg, ENROLLMENT_KEY, "left"),
        attendance_agg,
        ENROLLMENT_KEY,
        "left",
    )


def build_master_table(
    results: DataFrame, students: DataFrame, courses: DataFrame
) -> DataFrame:
    """Join enrollment results to the course and student dimensions, dropping rows that lack either match.

    Courses are joined first, which limits each student to one row per course and term. Empty strings
    are converted to null so reports are identical with or without a CSV round trip.
    """
    with_course = join_dimension(results, courses, ["course_id"])
    return empty_as_null(
        select_columns(
            join_dimension(with_course, students, ["student_id"]), *MASTER_COLUMNS
        )
    )


def filter_scored(master: DataFrame) -> DataFrame:
    """Return enrollments with at least one valid score."""
    return master.filter("average_score IS NOT NULL")


def is_failed(thresholds: Thresholds, score_col: str = "average_score") -> Column:
    """Return whether an enrollment's score is below the fail threshold, or null if it has no score."""
    return F.col(score_col) < thresholds.fail


def _aggregate_attendance_measures(
    rows: DataFrame, present: str, classes: str
) -> DataFrame:
    percentage = rounded_percentage(present, classes)
    return aggregate(
        rows,
        ENROLLMENT_KEY,
        attendance_percentage=percentage,
        class_count=F.expr(classes),
    )
