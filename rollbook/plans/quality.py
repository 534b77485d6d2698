"""Data quality checks for raw tables: missing and invalid values, spelling variants, duplicates and orphan keys.

Single-column checks count the distinct values first and parse only those, not every row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import rules
from rollbook.functions.parsing import (
    decimal_number,
    embedded_date,
    iso_date,
    whole_number,
)
from rollbook.functions.rounding import rounded_percentage
from rollbook.functions.text import code_case, title_case
from rollbook.operators.joins import join_dimension
from rollbook.operators.rows import (
    aggregate,
    compute_once,
    select_columns,
    with_required_columns,
    union_all,
    union_labelled,
    value_counts,
)
from rollbook.operators.sizing import aggregate_in_partitions
from rollbook.plans.events import (
    EVENT_SPECS,
    IS_PRESENT,
    ATTENDANCE_SPEC,
    STUDENT_COURSE_KEY,
    EventTableSpec,
    parse_student_course_key,
)
from rollbook.sources.raw import RawTables
from rollbook.sources.schemas import CORE_TABLES

# The numeric column of each table, with its parser and valid range.
_NUMERIC_COLUMNS = {
    "students": ("gpa", decimal_number, rules.GPA_RANGE),
    "grades": ("score", decimal_number, rules.SCORE_RANGE),
    "courses": ("credits", whole_number, rules.CREDITS_RANGE),
    "enrollments": ("termyear", whole_number, rules.YEAR_RANGE),
}

# The date column of each table, with its parser.
_DATE_COLUMNS = {
    "grades": ("eventdate", embedded_date),
    "attendance": ("eventdate", embedded_date),
    "students": ("dateofbirth", iso_date),
}

# The id column of each table that should have one row per id, with its parser.
_ID_COLUMNS = {
    "students": ("studentid", whole_number),
    "courses": ("courseid", code_case),
    "enrollments": ("enrollmentid", whole_number),
}

# Categorical columns whose values should each have a single spelling.
_LABEL_COLUMNS = {
    "students": ["gender", "major"],
    "courses": ["department"],
    "enrollments": ["semester"],
    "grades": ["assignmenttype"],
    "attendance": ["attendancestatus"],
}


def count_missing_values(raw: RawTables) -> DataFrame:
    """Count the null and blank values in every raw column."""
    counts = union_labelled(
        "table_name",
        {table: _count_missing_by_column(raw[table]) for table in CORE_TABLES},
    )
    return counts.withColumn(
        "missing_percentage", rounded_percentage("missing_count", "row_count")
    )


def range_violations(raw: RawTables) -> DataFrame:
    """Count the missing, unparseable, below-range, above-range and valid values in every numeric column."""
    counts = {
        table: _count_by_range(raw[table], column, parse(column), bounds)
        for table, (column, parse, bounds) in _NUMERIC_COLUMNS.items()
    }
    return union_labelled("table_name", counts)


def spelling_variants(raw: RawTables) -> DataFrame:
    """Find the raw spellings that share a normalized form with another spelling, with their row counts."""
    unpivoted = {
        table: raw[table].unpivot([], columns, "column_name", "spelling")
        for table, columns in _LABEL_COLUMNS.items()
    }
    counts = value_counts(
        union_labelled("table_name", unpivoted), "table_name", "column_name", "spelling"
    )
    spellings = compute_once(counts, normal_form=title_case("spelling"))
    group_keys = ["table_name", "column_name", "normal_form"]
    # Using row_count on both sides of the join keeps their plans alike, so the tables are scanned once.
    variant_counts = aggregate(
        spellings, group_keys, spelling_count=F.count_if(F.col("row_count") > 0)
    )
    variants = join_dimension(
        spellings, variant_counts.filter(F.col("spelling_count") > 1), group_keys
    )
    return variants.select(
        "table_name",
        "column_name",
        "spelling",
        "normal_form",
        "row_count",
        "spelling_count",
    )


def unreadable_dates(raw: RawTables) -> DataFrame:
    """Find the non-null date strings that cannot be parsed, with their row counts."""
    parsed_dates = {
        table: compute_once(
            value_counts(raw[table], column), day=parse(column)
        ).withColumnRenamed(column, "raw_text")
        for table, (column, parse) in _DATE_COLUMNS.items()
    }
    return (
        union_labelled("table_name", parsed_dates).filter(F.isnull("day")).drop("day")
    )


def duplicate_events(raw: RawTables) -> DataFrame:
    """Return one row per duplicated grade or attendance record, valid or not."""
    columns = ["first_id", "last_id", "student_id", "course_id", "copy_count"]
    occurrences = {
        spec.table: select_columns(
            count_event_occurrences(spec, raw[spec.table]), *columns
        )
        for spec in EVENT_SPECS
    }
    return union_labelled("table_name", occurrences).filter("copy_count > 1")


def count_event_occurrences(spec: EventTableSpec, raw_events: DataFrame) -> DataFrame:
    """Return every distinct raw event with its occurrence count and its first and last sequence numbers."""
    return aggregate_in_partitions(
        raw_events,
        lambda df: df.withColumns(parse_student_course_key()),
        spec.identity,
        dealt_by=STUDENT_COURSE_KEY,
        first_id=F.min(spec.number),
        last_id=F.max(spec.number),
        copy_count=F.count("*"),
    )


def respelled_marks(grades: DataFrame) -> DataFrame:
    """Find the grades that are counted more than once because they were resent with different formatting.

    Deduplication compares raw strings, so 'quiz, 88' and 'Quiz, 88.0' are both kept, as identical cleaned rows.
    """
    grade_key = ["student_id", "course_id", "assignment_type", "score", "event_date"]
    return aggregate(grades, grade_key, times_counted=F.count("*")).filter(
        "times_counted > 1"
    )


def contradictory_roll_calls(raw_attendance: DataFrame) -> DataFrame:
    """Find the days on which a student is recorded as both Present and Absent in a course, with the latest status."""
    daily_attendance = aggregate_in_partitions(
        raw_attendance,
        lambda df: ATTENDANCE_SPEC.interpret(
            with_required_columns(df, **parse_student_course_key())
        ),
        [*STUDENT_COURSE_KEY, "event_date"],
        dealt_by=STUDENT_COURSE_KEY,
        last_present_id=F.max(
            F.when(F.expr(IS_PRESENT), F.col(ATTENDANCE_SPEC.number))
        ),
        last_absent_id=F.max(
            F.when(~F.expr(IS_PRESENT), F.col(ATTENDANCE_SPEC.number))
        ),
    )
    latest_is_present = F.col("last_present_id") > F.col("last_absent_id")
    return daily_attendance.dropna().withColumn(
        "latest_status",
        F.when(latest_is_present, rules.PRESENT).otherwise(rules.ABSENT),
    )


def conflicting_keys(raw: RawTables) -> DataFrame:
    """Find the ids that occur on multiple rows, and flag those whose rows differ in any other column."""
    duplicates = {
        table: _find_duplicate_ids(raw[table], column, parse(column))
        for table, (column, parse) in _ID_COLUMNS.items()
    }
    return union_labelled("table_name", duplicates).withColumn(
        "conflicting", F.col("version_count") > 1
    )


def orphan_references(
    raw: RawTables, students: DataFrame, courses: DataFrame
) -> DataFrame:
    """Find the unknown students and courses that enrollments and events reference, with their row counts.

    References are aggregated first, so each enters the anti join with the known keys once per table.
    """
    tables = ("enrollments", "grades", "attendance")
    raw_keys = union_labelled(
        "table_name",
        {table: raw[table].select("studentid", "courseid") for table in tables},
    )
    unpivoted = raw_keys.toDF("table_name", "student", "course").unpivot(
        "table_name", None, "kind", "text"
    )
    is_student = F.col("kind") == "student"
    key_text = F.when(is_student, whole_number("text").cast("string")).otherwise(
        code_case("text")
    )
    parsed_keys = with_required_columns(
        value_counts(unpivoted, "table_name", "kind", "text"), key_text=key_text
    )
    references = parsed_keys.groupBy("table_name", "kind", "key_text").agg(
        F.sum("row_count").alias("row_count")
    )
    known_keys = union_all(
        dimension.select(
            F.lit(kind).alias("kind"),
            F.col(f"{kind}_id").cast("string").alias("key_text"),
        )
        for kind, dimension in {"student": students, "course": courses}.items()
    )
    return references.join(known_keys, ["kind", "key_text"], "left_anti").select(
        references.columns
    )


def _count_missing_by_column(df: DataFrame) -> DataFrame:
    profile_template = (
        "struct('{0}', count(*), count(*) - count({0}), count_if(trim({0}) = ''))"
    )
    counts = df.selectExpr(
        f"inline(array({', '.join(map(profile_template.format, df.columns))}))"
    )
    return counts.toDF("column_name", "row_count", "missing_count", "blank_count")


def _count_by_range(
    df: DataFrame, column: str, parsed_value: Column, bounds: tuple[float, float]
) -> DataFrame:
    value = F.col("value")
    conditions = {
        "missing_count": F.isnull(column),
        "unreadable_count": F.isnotnull(column) & value.isNull(),
        "below_count": value < bounds[0],
        "above_count": value > bounds[1],
        "valid_count": value.between(*bounds),
    }
    distinct_values = df.groupBy(column).count().withColumn("value", parsed_value)
    counts = (
        F.zeroifnull(F.sum(F.when(condition, F.col("count")))).alias(name)
        for name, condition in conditions.items()
    )
    return distinct_values.agg(F.lit(column).alias("column_name"), *counts)


def _find_duplicate_ids(df: DataFrame, column: str, key: Column) -> DataFrame:
    keyed = with_required_columns(df, key=key).drop(column)
    versions = keyed.groupBy(keyed.columns).count()
    key_counts = versions.groupBy("key").agg(
        F.sum("count").alias("row_count"), F.count("*").alias("version_count")
    )
    duplicates = key_counts.filter(F.col("row_count") > 1)
    return duplicates.select(
        F.col("key").cast("string").alias("key_text"), "row_count", "version_count"
    )
