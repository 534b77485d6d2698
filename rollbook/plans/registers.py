"""Cleaning of the student and course dimension tables.

Rows that share an id are deduplicated by keeping the one whose raw strings sort first. This happens before
any other cleaning, so the choice does not depend on the cleaning rules or on the order of the rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook import rules
from rollbook.functions.parsing import decimal_number, iso_date, whole_number
from rollbook.functions.text import code_case, match_label, title_case
from rollbook.operators.joins import join_dimension
from rollbook.operators.rows import (
    deduplicate_by_key,
    select_columns,
    with_required_columns,
)


def filter_valid_student_ids(raw_students: DataFrame) -> DataFrame:
    """Keep the raw rows that have a parseable id, and add it as ``student_id``."""
    return with_required_columns(raw_students, student_id=whole_number("studentid"))


def normalize_students(raw_students: DataFrame) -> DataFrame:
    """Return one normalized row per student, with ``gpa`` null where it is missing or invalid."""
    raw_columns = ["firstname", "lastname", "gender", "dateofbirth", "major", "gpa"]
    return select_columns(
        deduplicate_by_key(
            filter_valid_student_ids(raw_students), "student_id", raw_columns
        ),
        "student_id",
        first_name=title_case("firstname"),
        last_name=title_case("lastname"),
        gender=match_label("gender", rules.GENDERS),
        date_of_birth=iso_date("dateofbirth"),
        major=title_case("major"),
        gpa=decimal_number("gpa", within=rules.GPA_RANGE),
    )


def clean_students(raw_students: DataFrame) -> DataFrame:
    """Return one normalized row per student, imputing a missing or invalid GPA with the mean of the valid ones."""
    students = normalize_students(raw_students)
    # Decimal addition is order-independent, so the imputed value is deterministic across runs.
    mean_gpa = students.selectExpr("double(avg(cast(gpa AS decimal(18,17))))").scalar()
    return students.withColumn(
        "gpa", F.coalesce("gpa", mean_gpa, F.lit(rules.DEFAULT_GPA))
    )


def clean_courses(raw_courses: DataFrame) -> DataFrame:
    """Return one normalized row per course code, with defaults for invalid credits and a missing instructor."""
    with_course_id = with_required_columns(raw_courses, course_id=code_case("courseid"))
    credits = whole_number("credits", within=rules.CREDITS_RANGE).cast("int")
    return select_columns(
        deduplicate_by_key(
            with_course_id,
            "course_id",
            ["coursename", "department", "credits", "instructor"],
        ),
        "course_id",
        course_name=title_case("coursename"),
        department=title_case("department"),
        credits=F.coalesce(credits, F.lit(rules.DEFAULT_CREDITS)),
        instructor=F.coalesce(title_case("instructor"), F.lit(rules.UNKNOWN_TEXT)),
    )


def filter_known_references(
    rows: DataFrame, students: DataFrame, courses: DataFrame
) -> DataFrame:
    """Keep the rows whose ``course_id`` exists in ``courses`` and whose ``student_id`` exists in ``students``."""
    with_known_course = join_dimension(
        rows, courses.select("course_id"), ["course_id"], "left_semi"
    )
    with_known_references = join_dimension(
        with_known_course, students.select("student_id"), ["student_id"], "left_semi"
    )
    return select_columns(with_known_references, *rows.columns)
