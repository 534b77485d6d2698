"""Cleaning and deduplication of the two event tables: grades and attendance.

Two raw rows are duplicates if they refer to the same student and course and have identical raw
values in all other columns except the sequential id. So 'quiz' and 'Quiz' are different events. Every
function here supports both batch and streaming DataFrames.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import rules
from rollbook.functions.parsing import decimal_number, embedded_date, whole_number
from rollbook.functions.terms import semester_of, term_of_date
from rollbook.functions.text import code_case, match_label, title_case
from rollbook.operators.rows import select_columns, with_required_columns
from rollbook.operators.sizing import aggregate_in_partitions

STUDENT_COURSE_KEY = ["student_id", "course_id"]


def parse_student_course_key() -> dict[str, Column]:
    """Return expressions that parse the student and course ids from any raw row that has them."""
    return {"student_id": whole_number("studentid"), "course_id": code_case("courseid")}


def assign_terms(events: DataFrame, **required: Column) -> DataFrame:
    """Keep events with a parseable date and non-null ``required`` columns, and add the date's year and term."""
    valid_df = with_required_columns(
        events, event_date=embedded_date("eventdate"), **required
    )
    return valid_df.withColumns(
        {"year": F.year("event_date"), "term_name": term_of_date("event_date")}
    )


@dataclass(frozen=True)
class EventTableSpec:
    """Parsing and deduplication settings for an event table.

    Attributes:
        table: Name of the raw table.
        number: Name of its sequential id column.
        texts: Raw columns that, with student and course, form the deduplication key.
        read_value: Builds the expression that parses the event's value, yielding null if it is invalid.
        value_fault: Label for an invalid value in data quality reports.
    """

    table: str
    number: str
    texts: tuple[str, ...]
    read_value: Callable[[], Column]
    value_fault: str

    @property
    def identity(self) -> list[str]:
        """The columns of the deduplication key."""
        return ["student_id", "course_id", *self.texts]

    def spelling(self) -> Column:
        """Concatenate the raw ``texts`` columns into one key, length-prefixing each to avoid collisions."""
        parts = ", ".join(
            f"string(zeroifnull(octet_length({column}))), {column}"
            for column in self.texts
        )
        return F.expr(f"concat_ws(':', {parts})")

    def identify(self, raw_df: DataFrame) -> DataFrame:
        """Select the deduplication key of each raw row with parseable student and course ids."""
        return select_columns(
            with_required_columns(raw_df, **parse_student_course_key()), *self.identity
        )

    def without_copies(self, raw_df: DataFrame) -> DataFrame:
        """Return the result of ``identify`` with duplicates removed."""
        return aggregate_in_partitions(
            raw_df, self.identify, self.identity, dealt_by=STUDENT_COURSE_KEY
        )

    def interpret(self, identified: DataFrame) -> DataFrame:
        """Keep the valid events and add their ``value``, ``event_date``, ``year`` and ``term_name``."""
        return assign_terms(identified, value=self.read_value())

    def valid_rows(self, raw_df: DataFrame) -> DataFrame:
        """Parse and return all valid rows, including duplicates. Requires no shuffle."""
        return self.interpret(self.identify(raw_df))


GRADES_SPEC = EventTableSpec(
    table="grades",
    number="gradeid",
    texts=("assignmenttype", "score", "eventdate"),
    read_value=lambda: decimal_number("score", within=rules.SCORE_RANGE),
    value_fault="bad_score",
)
ATTENDANCE_SPEC = EventTableSpec(
    table="attendance",
    number="attendanceid",
    texts=("attendancestatus", "eventdate"),
    read_value=lambda: match_label("attendancestatus", rules.ATTENDANCE_STATUSES),
    value_fault="bad_status",
)
EVENT_SPECS = (GRADES_SPEC, ATTENDANCE_SPEC)

# SQL predicate matching parsed attendance records with status Present.
IS_PRESENT = f"value = {rules.PRESENT!r}"


def clean_grades(raw_grades: DataFrame) -> DataFrame:
    """Return deduplicated grades with a valid score and a parseable date, assigned to that date's term.

    Grades for unknown students or courses are kept; the summaries exclude them.
    """
    return as_clean_grades(GRADES_SPEC.without_copies(raw_grades))


def clean_attendance(raw_attendance: DataFrame) -> DataFrame:
    """Return deduplicated Present or Absent records with a parseable date, assigned to that date's term."""
    return as_clean_attendance(ATTENDANCE_SPEC.without_copies(raw_attendance))


def as_clean_grades(identified: DataFrame) -> DataFrame:
    """Validate keyed, deduplicated grade records and project them to the cleaned schema."""
    return select_columns(
        GRADES_SPEC.interpret(identified),
        *[
            "student_id",
            "course_id",
            "assignment_type",
            "score",
            "event_date",
            "year",
            "term_name",
        ],
        assignment_type=title_case("assignmenttype"),
        score=F.col("value"),
        semester=semester_of("term_name"),
    )


def as_clean_attendance(identified: DataFrame) -> DataFrame:
    """Validate keyed, deduplicated attendance records and project them to the cleaned schema."""
    return select_columns(
        ATTENDANCE_SPEC.interpret(identified),
        *[
            "student_id",
            "course_id",
            "attendance_status",
            "event_date",
            "year",
            "term_name",
        ],
        attendance_status=F.col("value"),
        semester=semester_of("term_name"),
        attended_flag=F.expr(f"int({IS_PRESENT})"),
    )
