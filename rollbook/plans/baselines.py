"""Baseline statistics of a dataset before it is extended: distributions, rates, ranges and next available ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import rules
from rollbook.functions.parsing import embedded_date, trailing_number, whole_number
from rollbook.functions.text import code_case, title_case
from rollbook.operators.joins import join_dimension
from rollbook.operators.rows import (
    explode_rows,
    with_required_columns,
    union_all,
    union_labelled,
    value_counts,
)
from rollbook.plans.events import ATTENDANCE_SPEC
from rollbook.plans.registers import filter_valid_student_ids
from rollbook.sources.raw import RawTables

# Fallback values for when the base data is insufficient.
DEFAULT_ASSIGNMENT_TYPES = ("Quiz", "Assignment", "Midterm", "Final")
DEFAULT_FIRST_SEMESTER_SHARES = {"Spring": 0.7, "Summer": 0.3}
DEFAULT_PRESENT_RATE = 0.68

# Plausible bounds for the Present rate, and the prefix for new course codes.
PRESENT_RATE_RANGE = (0.6, 0.85)
NEW_COURSE_PREFIX = "COURSE"


def value_distributions(raw: RawTables, enrollments: DataFrame) -> DataFrame:
    """Compute the distributions of raw major, gender, department and credits values, and the Spring/Summer split."""
    attributes = {"students": ["major", "gender"], "courses": ["department", "credits"]}
    values = union_all(
        raw[table].unpivot([], columns, "attribute", "value")
        for table, columns in attributes.items()
    )
    counts = value_counts(values, "attribute", "value")
    totals = counts.groupBy("attribute").agg(F.sum("row_count").alias("total"))
    share = (F.col("row_count") / F.col("total")).alias("share")
    # Safe to broadcast: there are only four totals, one per attribute.
    shares = counts.join(F.broadcast(totals), "attribute").select(
        *counts.columns, share
    )
    return shares.unionByName(_first_semester_shares(enrollments))


def present_rate(raw_attendance: DataFrame) -> DataFrame:
    """Return one row with the Present rate among non-null statuses, and that rate clamped to plausible bounds."""
    statuses = value_counts(raw_attendance, "attendancestatus")
    status_count = F.zeroifnull(F.sum("row_count"))
    present_count = F.zeroifnull(
        F.sum(F.when(ATTENDANCE_SPEC.read_value() == rules.PRESENT, F.col("row_count")))
    )
    rate = F.try_divide(present_count, status_count)
    min_rate, max_rate = map(F.lit, PRESENT_RATE_RANGE)
    return statuses.agg(
        status_count.alias("status_count"),
        present_count.alias("present_count"),
        rate.alias("present_rate"),
        F.least(
            F.greatest(F.coalesce(rate, F.lit(DEFAULT_PRESENT_RATE)), min_rate),
            max_rate,
        ).alias("baseline_rate"),
    )


def assignment_types(raw_grades: DataFrame) -> DataFrame:
    """Return the distinct assignment types, or the defaults if there are fewer than two."""
    raw_types = raw_grades.select("assignmenttype").distinct()
    normalized_types = with_required_columns(
        raw_types, assignment_type=title_case("assignmenttype")
    ).select("assignment_type")
    distinct_types = normalized_types.filter(F.col("assignment_type") != "").distinct()
    use_defaults_df = distinct_types.agg((F.count("*") < 2).alias("is_default"))
    defaults = F.explode(F.lit(list(DEFAULT_ASSIGNMENT_TYPES))).alias("assignment_type")
    observed_types = distinct_types.withColumn(
        "is_default", use_defaults_df.scalar()
    ).filter(~F.col("is_default"))
    return observed_types.unionByName(
        use_defaults_df.filter("is_default").select(defaults, "is_default")
    )


def next_identifiers(raw: RawTables, enrollments: DataFrame) -> DataFrame:
    """Return the next available student id, enrollment id and course code; null on bigint overflow."""
    entities = {
        "student": _next_identifier(raw["students"], whole_number("studentid")),
        "enrollment": _next_identifier(enrollments, F.col("enrollment_id")),
        "course": _next_identifier(
            raw["courses"], trailing_number("courseid"), NEW_COURSE_PREFIX
        ),
    }
    return union_labelled("entity", entities)


def year_coverage(raw: RawTables) -> DataFrame:
    """Count raw enrollment, grade and attendance records per year. Each distinct string is parsed once."""
    event_year = ("eventdate", F.year(embedded_date("eventdate")).cast("bigint"))
    parsers = {
        "enrollments": ("termyear", whole_number("termyear")),
        "grades": event_year,
        "attendance": event_year,
    }
    year_counts = {
        table: with_required_columns(value_counts(raw[table], raw_col), year=year).drop(
            raw_col
        )
        for table, (raw_col, year) in parsers.items()
    }
    return (
        union_labelled("table_name", year_counts)
        .groupBy("table_name", "year")
        .agg(F.sum("row_count").alias("row_count"))
    )


def major_course_options(raw: RawTables) -> DataFrame:
    """Count the courses whose department matches each student's major, by exact and by normalized name."""
    options = (
        filter_valid_student_ids(raw["students"])
        .select("student_id", "major")
        .distinct()
    )
    for count_col, to_join_key in {
        "exact_course_count": F.col,
        "tidy_course_count": title_case,
    }.items():
        departments = raw["courses"].groupBy(to_join_key("department").alias("name"))
        course_counts = departments.agg(
            F.count_distinct(code_case("courseid")).alias(count_col)
        )
        joined_df = join_dimension(
            options.withColumn("name", to_join_key("major")),
            course_counts,
            ["name"],
            "left",
        )
        options = joined_df.drop("name").fillna({count_col: 0})
    return options


def marks_with_gpa(grades: DataFrame, students: DataFrame) -> DataFrame:
    """Join each cleaned grade to its student's GPA, using a default for unregistered students."""
    return join_dimension(
        grades, students.select("student_id", "gpa"), ["student_id"], "left"
    ).select(
        "student_id",
        "course_id",
        "assignment_type",
        "score",
        "event_date",
        F.coalesce("gpa", F.lit(rules.UNKNOWN_STUDENT_GPA)).alias("gpa"),
        F.isnotnull("gpa").alias("student_known"),
    )


def _first_semester_shares(enrollments: DataFrame) -> DataFrame:
    terms = DEFAULT_FIRST_SEMESTER_SHARES
    counts = enrollments.agg(
        *(F.count_if(F.col("term_name") == term).alias(term) for term in terms)
    )
    total = sum(map(F.col, terms))
    rows = (
        {
            "attribute": "semester_one_term",
            "value": term,
            "row_count": F.col(term),
            "share": F.coalesce(F.try_divide(term, total), F.lit(default)),
        }
        for term, default in terms.items()
    )
    return counts.select(explode_rows(rows)).filter(F.col("share") > 0)


def _next_identifier(
    rows: DataFrame, numeric_id: Column, prefix: str = ""
) -> DataFrame:
    next_number = F.try_add(F.zeroifnull(F.max(numeric_id)), F.lit(1))
    return rows.agg(
        next_number.alias("next_number"),
        F.concat(F.lit(prefix), next_number).alias("next_id"),
    )
