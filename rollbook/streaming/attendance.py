"""Streaming attendance aggregates, by enrollment and by course and week."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.functions.days import (
    count_days_in_week,
    date_from_day_of_year,
    bitmap_difference,
    explode_term_mondays,
)
from rollbook.functions.rounding import rounded_percentage
from rollbook.functions.terms import semester_of
from rollbook.jobs.stages import run_concurrently
from rollbook.operators.rows import aggregate, select_columns
from rollbook.plans.enrollments import ENROLLMENT_KEY, KEY_SCHEMA, TERM_KEY
from rollbook.plans.events import ATTENDANCE_SPEC
from rollbook.plans.summaries import (
    ATTENDANCE_MEASURES,
    day_bitmap_aggregates,
    encode_attendance_days,
)
from rollbook.rules import DEFAULT_THRESHOLDS, Thresholds
from rollbook.sources import files
from rollbook.sources.scratch import materialize, temporary_folder
from rollbook.sources.stored import StoredTable
from rollbook.streaming.arrivals import (
    compute_running_totals,
    aggregate_with_new_flag,
    start_stream,
    with_previous_values,
)
from rollbook.streaming.totals import with_measures, start_totals_stream


def summary_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table that ``start_summary_stream`` maintains under ``folder``."""
    schema = (
        "student_id bigint, course_id string, year int, semester int, term_name string, "
        "attendance_percentage double, class_count bigint, low_attendance boolean"
    )
    return StoredTable(
        spark, files.join(folder, "attendance_summary"), schema, ENROLLMENT_KEY
    )


def weekly_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table that ``start_weekly_stream`` maintains under ``folder``."""
    schema = "course_id string, week_start date, class_count bigint, present_count bigint, attendance_percentage double"
    return StoredTable(
        spark,
        files.join(folder, "weekly_attendance"),
        schema,
        ["course_id", "week_start"],
    )


def start_summary_stream(
    raw_attendance: DataFrame,
    enrollments: DataFrame,
    folder: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts each enrollment's attendance summary and flags low attendance."""
    table = summary_table(raw_attendance.sparkSession, folder)

    def upsert_batch(totals: DataFrame, batch_id: int) -> None:
        is_low = F.col("attendance_percentage") < thresholds.attendance
        summary = select_columns(
            with_measures(totals),
            *ENROLLMENT_KEY,
            *ATTENDANCE_MEASURES,
            semester=semester_of("term_name"),
        )
        table.merge(summary.withColumn("low_attendance", is_low), batch_id)

    return start_totals_stream(
        raw_attendance, None, enrollments, upsert_batch, folder, interval
    )


def start_weekly_stream(
    raw_attendance: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts attendance by course and calendar week (Monday to Sunday).

    As in ``totals``, an enrollment's canonically formatted attendance records share one state row of day bitmaps.
    Only days set since the bitmaps were last counted are added to the weekly totals.
    """
    spark = raw_attendance.sparkSession
    table = weekly_table(spark, folder)
    schema = f"{KEY_SCHEMA}, present array<bigint>, absent array<bigint>"
    counted_days_table = StoredTable(
        spark, files.join(folder, "counted_days"), schema, ENROLLMENT_KEY, TERM_KEY
    )
    percentage = rounded_percentage("present_count", "class_count")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        def upsert_weekly_totals() -> None:
            bitmap_deltas = with_previous_values(
                counted_days_table, canonical_bitmaps, batch_id
            ).withColumns(
                {
                    status: bitmap_difference(status, f"previous.{status}")
                    for status in ("present", "absent")
                }
            )
            new_days = bitmap_deltas.drop("previous").unionByName(
                batch_bitmaps.filter("spelling IS NOT NULL").drop("spelling")
            )
            totals = compute_running_totals(
                table, _aggregate_weekly_counts(new_days), batch_id
            ).drop("previous")
            table.merge(
                totals.withColumn("attendance_percentage", percentage), batch_id
            )

        with temporary_folder(spark) as scratch_dir:
            batch_bitmaps = materialize(batch_df.drop("is_new"), scratch_dir, spark)
            canonical_bitmaps = batch_bitmaps.filter("spelling IS NULL").drop(
                "spelling"
            )
            run_concurrently(
                spark,
                {
                    "days": partial(
                        counted_days_table.merge, canonical_bitmaps, batch_id
                    ),
                    "weeks": upsert_weekly_totals,
                },
            )

    encoded_days = encode_attendance_days(ATTENDANCE_SPEC.valid_rows(raw_attendance))
    groups = aggregate_with_new_flag(
        encoded_days, [*ENROLLMENT_KEY, "spelling"], **day_bitmap_aggregates()
    )
    return start_stream(
        groups.filter("is_new OR spelling IS NULL"), upsert_batch, folder, interval
    )


def _aggregate_weekly_counts(day_bitmaps: DataFrame) -> DataFrame:
    present, absent = (
        count_days_in_week(status, "monday") for status in ("present", "absent")
    )
    active_weeks = day_bitmaps.withColumn(
        "monday", explode_term_mondays("year", "term_name")
    ).filter(present + absent > 0)
    with_week_start = active_weeks.withColumn(
        "week_start", date_from_day_of_year("year", "monday")
    )
    aggregates = {
        "class_count": F.sum(present + absent),
        "present_count": F.sum(present),
    }
    return aggregate(with_week_start, ["course_id", "week_start"], **aggregates)
