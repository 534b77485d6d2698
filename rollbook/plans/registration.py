"""Registrar workflows: validating enrollments for publication, adding requests and checking course loads.

Validation is stricter than cleaning, since its output is republished as raw data: a course id must
match the catalogue exactly, and only the published years are included.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import rules
from rollbook.functions.parsing import whole_number
from rollbook.functions.terms import semester_of
from rollbook.operators.joins import join_one_to_one
from rollbook.operators.ordering import add_row_numbers
from rollbook.operators.rows import aggregate, explode_rows, with_required_columns
from rollbook.plans.enrollments import (
    ENROLLMENT_KEY,
    deduplicate_enrollments,
    filter_year_range,
    parse_key_fields,
    parse_letter_grade,
)
from rollbook.plans.registers import filter_valid_student_ids, filter_known_references
from rollbook.sources.raw import RawTables

BASE_COLUMNS = [
    "enrollment_id",
    "student_id",
    "course_id",
    "term_name",
    "year",
    "enrollment_grade",
    "source",
]


def build_base_enrollments(raw: RawTables) -> DataFrame:
    """Return enrollments of known students in known courses in the published years, deduplicated by id and by key."""
    parsed = _filter_published_years(
        raw["enrollments"], enrollment_id=whole_number("enrollmentid")
    )
    validated = _filter_known_raw_references(parsed, raw)
    source = F.coalesce(F.trim("entrysource"), F.lit(rules.BASE_SOURCE))
    normalized = validated.withColumns(
        {"enrollment_grade": parse_letter_grade(), "source": source}
    )
    return deduplicate_enrollments(normalized).select(BASE_COLUMNS)


def build_enrollments_from_requests(
    raw: RawTables, enrollments: DataFrame, source: str = rules.REQUEST_SOURCE
) -> DataFrame:
    """Build new enrollments for the valid requests whose key is not yet in ``enrollments``.

    Ids are assigned in order of first request, starting after the maximum id in ``enrollments``. That
    DataFrame is read twice, so it should be a materialized table.
    """
    requests = aggregate(
        _filter_published_years(raw["enrollment_requests"]),
        ENROLLMENT_KEY,
        requestid=F.min("requestid"),
    )
    new_requests = _filter_known_raw_references(
        join_one_to_one(requests, enrollments, ENROLLMENT_KEY, "left_anti"), raw
    )
    max_id = enrollments.agg(F.max("enrollment_id")).first()[0]
    numbered = add_row_numbers(
        new_requests, ["requestid", *ENROLLMENT_KEY], "enrollment_id", after=max_id or 0
    )
    default_columns = {
        "enrollment_grade": F.lit(None).cast("string"),
        "source": F.lit(source),
    }
    return numbered.withColumns(default_columns).select(BASE_COLUMNS)


def compute_term_loads(enrollments: DataFrame) -> DataFrame:
    """Count the courses that each student takes in each term."""
    return enrollments.groupBy("student_id", "year", "term_name").agg(
        F.count("*").alias("course_count")
    )


def find_load_shortfalls(
    enrollments: DataFrame, students: DataFrame, minimum: int = rules.MINIMUM_LOAD
) -> DataFrame:
    """Find every student and published semester with fewer than ``minimum`` courses, including those with none.

    Loads are pivoted into one array element per semester, so students are joined once, not once per semester.
    """
    semesters = list(
        product(rules.PUBLISHED_YEARS, sorted({term.semester for term in rules.TERMS}))
    )
    counts = [
        F.count_if((F.col("year") == year) & (F.col("semester") == semester))
        for year, semester in semesters
    ]
    with_semester = enrollments.withColumn("semester", semester_of("term_name"))
    loads = with_semester.groupBy("student_id").agg(F.array(*counts).alias("loads"))
    semester_rows = (
        {
            "year": year,
            "semester": semester,
            "course_count": F.zeroifnull(F.get("loads", index)),
        }
        for index, (year, semester) in enumerate(semesters)
    )
    student_loads = join_one_to_one(
        students.select("student_id"), loads, ["student_id"], "left"
    )
    shortfalls = student_loads.select("student_id", explode_rows(semester_rows)).filter(
        F.col("course_count") < minimum
    )
    return shortfalls.withColumn("missing_courses", minimum - F.col("course_count"))


def _filter_published_years(rows: DataFrame, **extra_fields: Column) -> DataFrame:
    """Keep the raw enrollments or requests that have a parseable key and fall in the published years."""
    fields = parse_key_fields() | {"course_id": F.trim("courseid")} | extra_fields
    return filter_year_range(
        with_required_columns(rows, **fields),
        rules.PUBLISHED_YEARS[0],
        rules.PUBLISHED_YEARS[-1],
    )


def _filter_known_raw_references(rows: DataFrame, raw: RawTables) -> DataFrame:
    """Keep the rows whose student is in the raw students table and whose course id exactly matches a raw course id."""
    students = filter_valid_student_ids(raw["students"]).select("student_id").distinct()
    courses = raw["courses"].select(F.col("courseid").alias("course_id")).distinct()
    return filter_known_references(rows, students, courses)
