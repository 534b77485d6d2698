"""Incremental maintenance of the at-risk students table from the grade and attendance streams.

Each micro-batch updates the running totals per enrollment. The previous contribution of each affected enrollment
is retracted from its student's sums, and the new contribution is added. Those students are then upserted into
or deleted from the at-risk table. Their other enrollments are not read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.operators.joins import join_one_to_one
from rollbook.operators.rows import aggregate, empty_as_null, select_columns
from rollbook.plans import standing
from rollbook.plans.enrollments import ENROLLMENT_KEY
from rollbook.rules import DEFAULT_THRESHOLDS, Thresholds
from rollbook.sources import files
from rollbook.sources.scratch import materialize
from rollbook.sources.stored import DELETED, StoredTable
from rollbook.streaming.arrivals import compute_running_totals
from rollbook.streaming.totals import with_measures, start_totals_stream


def at_risk_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table that ``start_at_risk_stream`` maintains under ``folder``."""
    schema = (
        "student_id bigint, full_name string, gender string, major string, "
        "overall_average_score double, overall_attendance_percentage double, course_count bigint, "
        "failed_courses bigint, risk_low_score boolean, risk_low_attendance boolean, "
        "risk_failed_courses boolean, risk_reasons string"
    )
    return StoredTable(
        spark, files.join(folder, "at_risk_students"), schema, ["student_id"]
    )


def start_at_risk_stream(
    raw_grades: DataFrame,
    raw_attendance: DataFrame,
    enrollments: DataFrame,
    students: DataFrame,
    folder: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains the at-risk table from raw events and static, cleaned enrollments and students.

    The stored sums depend on ``thresholds``, so changing the thresholds requires a new ``folder``.
    """
    spark = raw_grades.sparkSession
    risk_table = at_risk_table(spark, folder)
    delta_aggregates = standing.additive_result_aggregates(
        thresholds, weight=F.col("sign")
    )
    schema = ", ".join(f"{name} bigint" for name in ("student_id", *delta_aggregates))
    sums_table = StoredTable(
        spark, files.join(folder, "student_sums"), schema, ["student_id"]
    )
    enrollment_keys = materialize(enrollments.select(ENROLLMENT_KEY))
    profiles = materialize(_build_student_profiles(enrollment_keys, students))

    def merge_batch(totals: DataFrame, batch_id: int) -> None:
        retractions = totals.selectExpr("student_id", "previous.*", "-1 AS sign")
        signed_totals = (
            totals.withColumn("sign", F.lit(1))
            .select(retractions.columns)
            .union(retractions)
        )
        student_sums = sums_table.merge(
            compute_running_totals(
                sums_table,
                aggregate(
                    with_measures(signed_totals), sums_table.key, **delta_aggregates
                ),
                batch_id,
            ),
            batch_id,
        )
        previous_risks = standing.with_risks_from_sums(
            student_sums.select(F.struct("*").alias("now"), "previous.*"), thresholds
        )
        current_risks = standing.with_risks_from_sums(
            previous_risks.selectExpr("now.*", "risk_reasons != '' AS was_listed"),
            thresholds,
        )
        changes = current_risks.filter("was_listed OR risk_reasons != ''").join(
            profiles, "student_id"
        )
        risk_table.merge(
            changes.withColumn(DELETED, F.col("risk_reasons") == "").drop("previous"),
            batch_id,
        )

    return start_totals_stream(
        raw_attendance, raw_grades, enrollment_keys, merge_batch, folder, interval
    )


def _build_student_profiles(enrollments: DataFrame, students: DataFrame) -> DataFrame:
    """Return each enrolled student's static attributes: name, gender, major and course count."""
    course_counts = aggregate(
        empty_as_null(enrollments),
        ["student_id"],
        course_count=F.count_distinct("course_id"),
    )
    student_attributes = select_columns(
        empty_as_null(students),
        "student_id",
        "gender",
        "major",
        full_name=standing.full_name(),
    )
    return join_one_to_one(student_attributes, course_counts, ["student_id"])
