"""Reports on courses, semesters, departments, instructors and majors, all read from the master table.

Means are taken over the rounded enrollment averages, so every enrollment has equal weight regardless of
its number of grades. Each report is a plain aggregation with partial aggregation before the shuffle, and
distinct student counts are partitioned by student id, so a course that every student takes causes no skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.rounding import rounded_mean, rounded_percentage
from rollbook.functions.text import first_true_label
from rollbook.operators.rows import aggregate, select_columns
from rollbook.plans.summaries import is_failed, filter_scored
from rollbook.rules import DEFAULT_THRESHOLDS, Thresholds

SUBJECT_COLUMNS = ["course_id", "course_name", "department"]


def summarize_scores_by_subject(master: DataFrame) -> DataFrame:
    """Compute each course's average score, student count and scored enrollment count."""
    return _summarize_scores_by(master, SUBJECT_COLUMNS)


def summarize_scores_by_semester(master: DataFrame) -> DataFrame:
    """Compute each semester's average score, student count and scored enrollment count."""
    return _summarize_scores_by(master, ["year", "semester"])


def compute_subject_pass_rates(
    master: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute each course's pass and fail counts and percentages, over scored enrollments."""
    failed = is_failed(thresholds)
    counts = aggregate(
        filter_scored(master),
        SUBJECT_COLUMNS,
        total_student_course_records=F.count("*"),
        pass_count=F.count_if(~failed),
        fail_count=F.count_if(failed),
    )
    rates = {
        "pass_rate_percentage": rounded_percentage(
            "pass_count", "total_student_course_records"
        ),
        "fail_rate_percentage": rounded_percentage(
            "fail_count", "total_student_course_records"
        ),
    }
    return counts.withColumns(rates)


def summarize_department_performance(master: DataFrame) -> DataFrame:
    """Compute each department's average score, average attendance and student count, over scored enrollments."""
    return aggregate(
        filter_scored(master),
        ["department"],
        department_average_score=rounded_mean("average_score"),
        department_average_attendance=rounded_mean("attendance_percentage"),
        student_count=F.count_distinct("student_id"),
    )


def summarize_instructor_performance(
    master: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Summarize each instructor's courses, students, scores, attendance and failure rate, over scored enrollments."""
    return aggregate(
        filter_scored(master).withColumn("failed", is_failed(thresholds)),
        ["instructor"],
        course_count=F.count_distinct("course_id"),
        student_count=F.count_distinct("student_id"),
        record_count=F.count("*"),
        average_mark=rounded_mean("average_score"),
        average_attendance=rounded_mean("attendance_percentage"),
        fail_rate_percentage=rounded_percentage("count_if(failed)", "count(*)"),
    )


def performance_rollup(
    master: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Roll up results by department, year and semester. ``level`` distinguishes a subtotal from a null department."""
    rolled_up_column_by_level = {
        "all": "department",
        "department": "year",
        "year": "semester",
    }
    level = first_true_label(
        {
            name: F.grouping(column) == 1
            for name, column in rolled_up_column_by_level.items()
        },
        otherwise="semester",
    )
    grouped = filter_scored(master).rollup("department", "year", "semester")
    report = grouped.agg(
        level.alias("level"),
        rounded_mean("average_score").alias("average_mark"),
        rounded_mean("attendance_percentage").alias("average_attendance"),
        F.count_distinct("student_id").alias("student_count"),
        F.count("*").alias("record_count"),
        F.count_if(is_failed(thresholds)).alias("fail_count"),
    )
    return select_columns(report, "level", *report.columns)


def compare_major_and_electives(master: DataFrame) -> DataFrame:
    """Compare the average scores of each major's students inside and outside their own department."""
    with_major = (
        filter_scored(master)
        .dropna(subset="major")
        .withColumn("inside", F.equal_null("department", "major"))
    )
    return aggregate(
        with_major,
        ["major"],
        student_count=F.count_distinct("student_id"),
        inside_count=F.count_if("inside"),
        outside_count=F.count_if(~F.col("inside")),
        inside_score=rounded_mean("average_score", where="inside"),
        outside_score=rounded_mean("average_score", where="NOT inside"),
    )


def _summarize_scores_by(master: DataFrame, group_keys: list[str]) -> DataFrame:
    return aggregate(
        filter_scored(master),
        group_keys,
        average_mark=rounded_mean("average_score"),
        student_count=F.count_distinct("student_id"),
        record_count=F.count("*"),
    )
