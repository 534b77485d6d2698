"""Cleaning and deduplication of enrollments, which link a student to a course in a term."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import rules
from rollbook.functions.parsing import whole_number
from rollbook.functions.terms import semester_of, term_of_text
from rollbook.functions.text import match_label, title_case
from rollbook.operators.rows import (
    aggregate,
    min_row,
    select_columns,
    with_required_columns,
)
from rollbook.plans.events import parse_student_course_key

# Natural key of an enrollment, and the join key from events to enrollments.
ENROLLMENT_KEY = ["student_id", "course_id", "year", "term_name"]
KEY_SCHEMA = "student_id bigint, course_id string, year int, term_name string"

# Partition columns for stored tables, since new events touch only a few terms.
TERM_KEY = ["year", "term_name"]

# Sort order for deduplicating rows that share an enrollment id.
DEDUP_ORDER = ["student_id", "course_id", "term_name", "year"]
_DETAIL_COLUMNS = ["enrollment_grade", "source"]


def parse_key_fields() -> dict[str, Column]:
    """Return expressions that parse the enrollment key from a raw enrollment or request."""
    return {
        **parse_student_course_key(),
        "term_name": term_of_text("semester"),
        "year": whole_number("termyear"),
    }


def parse_enrollment_fields() -> dict[str, Column]:
    """Return expressions that parse the id and key from a raw enrollment."""
    return {"enrollment_id": whole_number("enrollmentid"), **parse_key_fields()}


def parse_letter_grade() -> Column:
    """Parse a raw enrollment's letter grade, returning null unless it is one of the five valid letters."""
    return match_label("grade", rules.LETTER_GRADE_CUTOFFS)


def filter_year_range(rows: DataFrame, min_year: int, max_year: int) -> DataFrame:
    """Keep rows whose ``year`` is within the inclusive bounds, and cast that column to int."""
    return rows.filter(f"year BETWEEN {min_year} AND {max_year}").withColumn(
        "year", F.expr("try_cast(year AS int)")
    )


def deduplicate_enrollments(enrollments: DataFrame) -> DataFrame:
    """Keep the first row per enrollment id by ``DEDUP_ORDER``, then the lowest id per enrollment key.

    Letter grade and source use separate aggregates. A query that needs neither then does not
    read, normalize or shuffle them, because Catalyst prunes unused aggregates.
    """
    deduped_by_id = aggregate(
        enrollments,
        ["enrollment_id"],
        key=min_row(DEDUP_ORDER),
        details=min_row(DEDUP_ORDER + _DETAIL_COLUMNS),
    )
    return aggregate(
        deduped_by_id.select("enrollment_id", "key.*", "details"),
        ENROLLMENT_KEY,
        enrollment_id=F.min("enrollment_id"),
        **{
            name: F.min_by(f"details.{name}", "enrollment_id")
            for name in _DETAIL_COLUMNS
        },
    )


def unique_enrollments(raw_enrollments: DataFrame) -> DataFrame:
    """Normalize raw enrollments and deduplicate them by id and by key.

    Referential integrity against students and courses is checked only afterwards, so a retained row
    with an unknown student is not replaced by one of its duplicates.
    """
    parsed_df = filter_year_range(
        with_required_columns(raw_enrollments, **parse_enrollment_fields()),
        *rules.YEAR_RANGE,
    )
    source = F.coalesce(
        title_case("nullif(trim(entrysource), '')"), F.lit(rules.UNKNOWN_TEXT)
    )
    normalized_df = parsed_df.withColumns(
        {"enrollment_grade": parse_letter_grade(), "source": source}
    )
    columns = [
        "course_id",
        "student_id",
        "enrollment_id",
        "term_name",
        "semester",
        "year",
        *_DETAIL_COLUMNS,
    ]
    return select_columns(
        deduplicate_enrollments(normalized_df),
        *columns,
        semester=semester_of("term_name"),
    )
