"""Reconciliation of the raw tables with the summaries: which rows are dropped, and why."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import rules
from rollbook.functions.days import date_from_day_of_year, has_day, explode_term_days
from rollbook.functions.parsing import embedded_date
from rollbook.functions.terms import term_end, term_start
from rollbook.functions.text import first_true_label, join_true_labels
from rollbook.operators.joins import join_dimension, join_one_to_one
from rollbook.operators.rows import (
    aggregate,
    compute_once,
    empty_as_null,
    min_row,
    select_columns,
    aggregate_to_rows,
    union_labelled,
)
from rollbook.operators.sizing import aggregate_in_partitions
from rollbook.plans.enrollments import (
    ENROLLMENT_KEY,
    DEDUP_ORDER,
    parse_enrollment_fields,
)
from rollbook.plans.events import (
    EVENT_SPECS,
    GRADES_SPEC,
    ATTENDANCE_SPEC,
    EventTableSpec,
    parse_student_course_key,
)
from rollbook.plans.quality import count_event_occurrences
from rollbook.plans.summaries import day_bitmap_aggregates, encode_attendance_days
from rollbook.sources.raw import RawTables


def count_cleaning_outcomes(
    raw: RawTables, students: DataFrame, courses: DataFrame
) -> DataFrame:
    """Count every raw row once: under the first cleaning rule that drops it, or as kept."""
    keys = parse_student_course_key()
    outcomes = {
        "students": _count_dimension_outcomes(raw["students"], keys["student_id"]),
        "courses": _count_dimension_outcomes(raw["courses"], keys["course_id"]),
        "enrollments": _count_enrollment_outcomes(
            raw["enrollments"], students, courses
        ),
        **{
            spec.table: _count_event_outcomes(spec, raw[spec.table])
            for spec in EVENT_SPECS
        },
    }
    return union_labelled("table_name", outcomes)


def find_invalid_events(spec: EventTableSpec, raw_events: DataFrame) -> DataFrame:
    """Return the raw events that cleaning rejects as invalid, unchanged, with all their rejection ``reasons``."""
    keys = parse_student_course_key()
    rejection_conditions = {
        "no_student": keys["student_id"].isNull(),
        "no_course": keys["course_id"].isNull(),
        **_build_rejection_conditions(spec),
    }
    normalized = empty_as_null(raw_events.withColumn("delivered", F.struct("*")))
    return (
        compute_once(normalized, reasons=join_true_labels(rejection_conditions))
        .filter("reasons != ''")
        .select("delivered.*", "reasons")
    )


def enrollments_without_events(raw: RawTables, enrollments: DataFrame) -> DataFrame:
    """Find the enrollments that have no valid grade, or no valid attendance record, in their term."""
    table_by_flag = {
        "lacks_marks": GRADES_SPEC.table,
        "lacks_attendance": ATTENDANCE_SPEC.table,
    }
    flags = {
        flag: F.every(F.col("table_name") != table)
        for flag, table in table_by_flag.items()
    }
    event_coverage = aggregate(_union_valid_events(raw), ENROLLMENT_KEY, **flags)
    joined = join_one_to_one(
        enrollments, event_coverage, ENROLLMENT_KEY, "left"
    ).fillna(True, list(flags))
    return select_columns(
        joined.filter(" OR ".join(flags)), "enrollment_id", *ENROLLMENT_KEY, *flags
    )


def events_outside_enrolled_term(raw: RawTables, enrollments: DataFrame) -> DataFrame:
    """Find events in a course that the student takes, but outside any enrolled term, with the nearest enrollment.

    Events are deduplicated in day bitmaps, and spelling variants with identical bitmaps are counted together. That
    leaves at most two rows per day of a term, regardless of event volume. Those rows are joined to the student's attempts
    at the course, at most three a year, and only the bitmaps of unmatched terms are exploded back into days.
    """
    student_course_key = ["student_id", "course_id"]
    term_key = ["table_name", *ENROLLMENT_KEY]
    variant_bitmaps = aggregate(
        _union_valid_events(raw), [*term_key, "spelling"], **day_bitmap_aggregates()
    )
    event_bitmaps = aggregate(
        variant_bitmaps, [*term_key, "present", "absent"], spellings=F.count("*")
    )

    term_bounds = {
        "term_start": term_start("year", "term_name"),
        "term_end": term_end("year", "term_name"),
    }
    attempt = F.struct(*term_bounds, "enrollment_id")
    attempts = aggregate(
        enrollments.withColumns(term_bounds),
        student_course_key,
        attempts=F.collect_list(attempt),
    )
    is_enrolled = F.array_contains("attempts.term_start", term_bounds["term_start"])
    term_days = (
        join_dimension(event_bitmaps, attempts, student_course_key)
        .filter(~is_enrolled)
        .withColumn("day", explode_term_days("year", "term_name"))
    )
    status_count = has_day("present", "day").cast("int") + has_day(
        "absent", "day"
    ).cast("int")
    unmatched_events = term_days.filter(status_count > 0).withColumn(
        "event_date", date_from_day_of_year("year", "day")
    )

    attempt_distances = F.transform(
        "attempts",
        lambda term: F.struct(F.abs(_days_outside_term(term)), term.alias("term")),
    )
    with_nearest = unmatched_events.withColumn(
        "nearest", F.array_min(attempt_distances)["term"]
    )
    day_key = ["table_name", *student_course_key, "event_date"]
    return aggregate(
        with_nearest,
        [*day_key, "nearest"],
        event_count=F.sum(status_count * F.col("spellings")),
    ).select(
        *day_key,
        "event_count",
        *(f"nearest.{name}" for name in ("enrollment_id", *term_bounds)),
        _days_outside_term(F.col("nearest")).alias("days_outside"),
    )


def _union_valid_events(raw: RawTables) -> DataFrame:
    """Union valid grades and attendance, with duplicates, in the ``encode_attendance_days`` schema. ``came`` is true for grades."""
    grade_columns = {
        "spelling": GRADES_SPEC.spelling(),
        "day": F.dayofyear("event_date"),
        "came": F.lit(True),
    }
    events = {
        GRADES_SPEC.table: select_columns(
            GRADES_SPEC.valid_rows(raw[GRADES_SPEC.table]),
            *ENROLLMENT_KEY,
            **grade_columns,
        ),
        ATTENDANCE_SPEC.table: encode_attendance_days(
            ATTENDANCE_SPEC.valid_rows(raw[ATTENDANCE_SPEC.table])
        ),
    }
    return union_labelled("table_name", events)


def _days_outside_term(term: Column) -> Column:
    closest_day = F.least(
        F.greatest("event_date", term["term_start"]), term["term_end"]
    )
    return F.datediff("event_date", closest_day)


def _build_rejection_conditions(spec: EventTableSpec) -> dict[str, Column]:
    return {
        spec.value_fault: spec.read_value().isNull(),
        "bad_date": embedded_date("eventdate").isNull(),
    }


def _count_outcomes(df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
    return aggregate_to_rows(df, "outcome", "row_count", aggregates)


def _count_dimension_outcomes(df: DataFrame, key: Column) -> DataFrame:
    row_count = F.col("count")
    has_key = F.isnotnull("key")
    aggregates = {
        "missing_key": F.sum(F.when(~has_key, row_count)),
        "repeated_id": F.sum(F.when(has_key, row_count - 1)),
        "kept": F.count("key"),
    }
    return _count_outcomes(df.groupBy(key.alias("key")).count(), aggregates)


def _count_event_outcomes(spec: EventTableSpec, raw_events: DataFrame) -> DataFrame:
    rejection_conditions = {
        "missing_key": F.isnull("student_id") | F.isnull("course_id"),
        **_build_rejection_conditions(spec),
    }
    events = count_event_occurrences(spec, raw_events).select(
        "copy_count",
        first_true_label(rejection_conditions, otherwise="kept").alias("fate"),
    )
    outcome_counts = {
        outcome: F.count_if(F.col("fate") == outcome)
        for outcome in [*rejection_conditions, "kept"]
    }
    return _count_outcomes(
        events, {"repeated": F.sum(F.col("copy_count") - 1), **outcome_counts}
    )


def _count_enrollment_outcomes(
    raw_enrollments: DataFrame, students: DataFrame, courses: DataFrame
) -> DataFrame:
    """Count enrollment cleaning outcomes in one pass, tracking how many raw rows each deduplicated row represents."""
    fields = parse_enrollment_fields()
    rejection_conditions = {
        "missing_key": reduce(or_, map(F.isnull, fields)),
        "year_range": ~F.col("year").between(*rules.YEAR_RANGE),
    }
    by_id = aggregate_in_partitions(
        raw_enrollments,
        lambda df: compute_once(df, **fields).withColumn(
            "fault", first_true_label(rejection_conditions)
        ),
        ["fault", "enrollment_id"],
        dealt_by=["enrollment_id"],
        key=min_row(DEDUP_ORDER),
        rows=F.count("*"),
    )
    deduplicated = by_id.select("fault", "key.*", "rows")
    by_key = aggregate(
        deduplicated, ["fault", *ENROLLMENT_KEY], rows=F.sum("rows"), ids=F.count("*")
    )
    known_courses = courses.select("course_id", F.lit(True).alias("listed"))
    known_students = students.select("student_id", F.lit(True).alias("registered"))
    joined = join_dimension(
        join_dimension(by_key, known_courses, ["course_id"], "left"),
        known_students,
        ["student_id"],
        "left",
    )

    is_valid = F.isnull("fault")
    orphan_conditions = {
        "unknown_student": F.isnull("registered"),
        "unknown_course": F.isnull("listed"),
    }
    aggregates = {
        **{
            reason: F.sum(F.when(F.col("fault") == reason, F.col("rows")))
            for reason in rejection_conditions
        },
        "repeated_id": F.sum(F.when(is_valid, F.col("rows") - F.col("ids"))),
        "repeated_key": F.sum(F.when(is_valid, F.col("ids") - 1)),
        **{
            outcome: F.count_if(
                is_valid
                & (first_true_label(orphan_conditions, otherwise="kept") == outcome)
            )
            for outcome in [*orphan_conditions, "kept"]
        },
    }
    return _count_outcomes(joined, aggregates)
