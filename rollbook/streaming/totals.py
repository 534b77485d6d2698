"""Running grade and attendance totals per student, course and term.

Deduplication state never expires, so it must be compact. An enrollment's canonically formatted (``tidy``)
attendance records share one state row, a day bitmap unaffected by duplicates; every batch that touches
it emits its cumulative counts. Every other event has its own state row and is emitted once, on first arrival.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.functions.rounding import exact_sum, rounded_percentage, rounded_quotient
from rollbook.operators.rows import aggregate, select_columns
from rollbook.plans.enrollments import ENROLLMENT_KEY, KEY_SCHEMA, TERM_KEY
from rollbook.plans.events import GRADES_SPEC, ATTENDANCE_SPEC
from rollbook.plans.summaries import day_count_aggregates, encode_attendance_days
from rollbook.sources import files
from rollbook.sources.scratch import materialize, new_folder, temporary_folder
from rollbook.sources.stored import StoredTable, build_partition_filter
from rollbook.streaming.arrivals import (
    compute_running_totals,
    aggregate_with_new_flag,
    start_stream,
)

_SCHEMA = (
    f"{KEY_SCHEMA}, score_total decimal(31,15), marks bigint, "
    "tidy_present bigint, tidy_absent bigint, other_present bigint, other_absent bigint"
)


def get_totals_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table that ``start_totals_stream`` maintains under ``folder``."""
    return StoredTable(
        spark,
        files.join(folder, "enrollment_totals"),
        _SCHEMA,
        ENROLLMENT_KEY,
        TERM_KEY,
    )


def start_totals_stream(
    raw_attendance: DataFrame,
    raw_grades: DataFrame | None,
    enrollments: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts running totals and passes those of affected enrollments to ``batch_handler``.

    Each row includes its ``previous`` values. Totals and enrollments are partitioned by term, so a micro-batch
    reads only the partitions its events belong to.
    """
    spark = raw_attendance.sparkSession
    table = get_totals_table(spark, folder)
    enrollments_table = StoredTable(
        spark, new_folder(spark), KEY_SCHEMA, partitions=TERM_KEY
    )
    enrollments_table.replace(enrollments.select(ENROLLMENT_KEY))
    events = encode_attendance_days(
        ATTENDANCE_SPEC.valid_rows(raw_attendance)
    ).withColumn("mark", F.expr("double(NULL)"))
    if raw_grades is not None:
        grades = select_columns(
            GRADES_SPEC.valid_rows(raw_grades),
            *ENROLLMENT_KEY,
            spelling=GRADES_SPEC.spelling(),
            mark=F.col("value"),
        )
        events = events.unionByName(grades, allowMissingColumns=True)
    groups = aggregate_with_new_flag(
        events,
        [*ENROLLMENT_KEY, "spelling"],
        mark=F.max("mark"),
        **day_count_aggregates(),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_folder(spark) as scratch_dir:
            batch_totals = materialize(_aggregate_totals(batch_df), scratch_dir, spark)
            totals = compute_running_totals(
                table,
                batch_totals,
                batch_id,
                cumulative=["tidy_present", "tidy_absent"],
            )
            term_enrollments = enrollments_table.read(
                within=build_partition_filter(batch_totals, TERM_KEY)
            )
            batch_handler(
                table.merge(totals, batch_id).join(term_enrollments, ENROLLMENT_KEY),
                batch_id,
            )

    return start_stream(
        groups.filter("is_new OR spelling IS NULL"), upsert_batch, folder, interval
    )


def with_measures(totals: DataFrame) -> DataFrame:
    """Add average score, attendance percentage and class count. The first two are null without matching events."""
    present_count_sql = "tidy_present + other_present"
    class_count_sql = f"{present_count_sql} + tidy_absent + other_absent"
    return select_columns(
        totals,
        *totals.columns,
        average_score=rounded_quotient("score_total * 100", "marks"),
        attendance_percentage=rounded_percentage(present_count_sql, class_count_sql),
        class_count=F.expr(class_count_sql),
    )


def _aggregate_totals(groups: DataFrame) -> DataFrame:
    format_conditions = {"tidy": "spelling IS NULL", "other": "spelling IS NOT NULL"}
    attendance_aggregates = {
        f"{prefix}_{status}": F.expr(f"sum(if({condition}, {status}, 0))")
        for prefix, condition in format_conditions.items()
        for status in ("present", "absent")
    }
    return aggregate(
        groups,
        ENROLLMENT_KEY,
        score_total=exact_sum("mark"),
        marks=F.count("mark"),
        **attendance_aggregates,
    )
