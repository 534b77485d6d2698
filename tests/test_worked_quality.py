"""Tests for data quality, data loss and baseline queries on synthetic raw rows with hand-computed expected results."""

from datetime import date

import pytest

from rollbook.plans import histories
from rollbook.queries import catalog
from tests.support import (
    assert_rows_equal,
    add_sequence_ids,
    make_records,
    write_tables,
)

TABLES = {
    "students": [
        ("1", "Ann", "Lee", "female", "2001-01-05", "Art", "4"),
        ("01", "Ann", "Lee", "female", "2001-01-05", "Art", "4"),
        ("2", "Bo", " ", "Female", "2001-02-30", "art ", "4.1"),
        ("S3", "Cy", "", None, None, None, "n/a"),
    ],
    "courses": [
        ("A1", "Drawing", "Art", "1", "Kim"),
        (" a1", "Sketching", "Art", "7", "Kim"),
        ("B20", "Clay", "art", "0", None),
        (None, "Nameless", None, None, None),
    ],
    "enrollments": [
        ("1", "1", "A1", "Spring", "2024", "A"),
        ("1", "1", "A1", "Spring", "2024", "A"),
        ("2", "1", "A1", "Fall", "2024", "B"),
        ("3", "1", "A1", "fall", "2024"),
        ("4", "2", "B20", "Fall", "2024"),
        ("5", "9", "A1", "Fall", "2024"),
        ("6", "1", "Z9", "Fall", "2024"),
        ("7", "1", "A1", "Fall", "1999"),
        ("8", "1", "A1", "Winter", "x"),
    ],
    "grades": add_sequence_ids(
        [
            ("1", "A1", "Quiz", "100", "2024-04-30"),
            ("1", "a1", "Quiz", "100", "2024-04-30"),
            ("1", "A1", "quiz", "100.0", "2024/04/30"),
            ("1", "A1", "Final", "0", "2024-05-31"),
            ("1", "A1", "Quiz", "-1", "2024-04-01"),
            ("1", "A1", "Quiz", "50", "tbd"),
            ("9", "A1", " ", "70", "2023-12-31"),
            (None, "A1", None, None, None),
        ]
    ),
    "attendance": add_sequence_ids(
        [
            ("1", "A1", "2024-06-01", "Present"),
            ("1", "A1", "2024-06-01", "Absent"),
            ("1", "A1", "2024-06-01", "Absent"),
            ("1", "A1", "2024-06-01", "present"),
            ("1", "A1", "2024-07-01", "Late"),
            ("2", "B20", "2024-07-01", "Absent"),
            ("2", "B20", "2024-07-02", None),
        ]
    ),
}
SPRING = (date(2024, 1, 1), date(2024, 4, 30))
FALL = (date(2024, 7, 1), date(2024, 12, 31))

EXPECTED = {
    "range_violations": [
        ("students", "gpa", 0, 1, 0, 1, 2),
        ("grades", "score", 1, 0, 1, 0, 6),
        ("courses", "credits", 1, 0, 1, 1, 1),
        ("enrollments", "termyear", 0, 1, 1, 0, 7),
    ],
    "spelling_variants": [
        ("students", "gender", "female", "Female", 2, 2),
        ("students", "gender", "Female", "Female", 1, 2),
        ("students", "major", "Art", "Art", 2, 2),
        ("students", "major", "art ", "Art", 1, 2),
        ("courses", "department", "Art", "Art", 2, 2),
        ("courses", "department", "art", "Art", 1, 2),
        ("enrollments", "semester", "Fall", "Fall", 5, 2),
        ("enrollments", "semester", "fall", "Fall", 1, 2),
        ("grades", "assignmenttype", "Quiz", "Quiz", 4, 2),
        ("grades", "assignmenttype", "quiz", "Quiz", 1, 2),
        ("attendance", "attendancestatus", "Present", "Present", 1, 2),
        ("attendance", "attendancestatus", "present", "Present", 1, 2),
    ],
    "unreadable_dates": [("grades", "tbd", 1), ("students", "2001-02-30", 1)],
    "duplicate_events": [
        ("grades", 1, 2, 1, "A1", 2),
        ("attendance", 2, 3, 1, "A1", 2),
    ],
    "respelled_marks": [(1, "A1", "Quiz", 100.0, date(2024, 4, 30), 2)],
    "contradictory_roll_calls": [(1, "A1", date(2024, 6, 1), 4, 3, "Present")],
    "conflicting_keys": [
        ("students", "1", 2, 1, False),
        ("courses", "A1", 2, 2, True),
        ("enrollments", "1", 2, 1, False),
    ],
    "orphan_references": [
        ("enrollments", "student", "9", 1),
        ("enrollments", "course", "Z9", 1),
        ("grades", "student", "9", 1),
    ],
    "enrollments_without_events": [
        (1, 1, "A1", 2024, "Spring", False, True),
        (2, 1, "A1", 2024, "Fall", True, True),
        (4, 2, "B20", 2024, "Fall", True, False),
    ],
    # May 31 is 31 days from both terms; ties go to the earlier term.
    "events_outside_enrolled_term": [
        ("grades", 1, "A1", date(2024, 5, 31), 1, 1, *SPRING, 31),
        ("attendance", 1, "A1", date(2024, 6, 1), 3, 2, *FALL, -30),
    ],
    "letter_grade_agreement": [
        ("Art", "A", "A", "same", 1),
        ("Art", "B", None, "recorded_only", 1),
        ("Art", None, None, "none", 1),
    ],
    "value_distributions": [
        ("major", "Art", 2, 2 / 3),
        ("major", "art ", 1, 1 / 3),
        ("gender", "female", 2, 2 / 3),
        ("gender", "Female", 1, 1 / 3),
        ("department", "Art", 2, 2 / 3),
        ("department", "art", 1, 1 / 3),
        *(("credits", credits, 1, 1 / 3) for credits in "017"),
        ("semester_one_term", "Spring", 1, 1.0),
    ],
    "baseline_present_rate": [(6, 2, 1 / 3, 0.6)],
    "assignment_type_catalog": [("Quiz", False), ("Final", False)],
    "next_identifiers": [
        ("student", 3, "3"),
        ("enrollment", 5, "5"),
        ("course", 21, "COURSE21"),
    ],
    "year_coverage": [
        ("enrollments", 1999, 1),
        ("enrollments", 2024, 7),
        ("grades", 2023, 1),
        ("grades", 2024, 5),
        ("attendance", 2024, 7),
    ],
    "major_course_options": [(1, "Art", 1, 2), (2, "art ", 0, 2)],
    "grade_events_with_gpa": [
        *[(1, "A1", "Quiz", 100.0, date(2024, 4, 30), 4.0, True)] * 2,
        (1, "A1", "Final", 0.0, date(2024, 5, 31), 4.0, True),
        (9, "A1", "", 70.0, date(2023, 12, 31), 2.8, False),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, data_dir, name):
    assert_rows_equal(catalog()[name](spark, data_dir), EXPECTED[name])


def test_profile_counts_empty_strings_as_missing_and_whitespace_separately(
    spark, data_dir
):
    profile = {
        row[:2]: row[2:]
        for row in catalog()["missing_value_profile"](spark, data_dir).collect()
    }
    assert len(profile) == 30
    assert profile["students", "lastname"] == (4, 1, 1, 25.0)
    assert profile["enrollments", "grade"] == (9, 6, 0, 66.67)
    assert profile["grades", "gradeid"] == (8, 0, 0, 0.0)


def test_each_raw_row_is_counted_as_kept_or_under_its_first_reject_reason(
    spark, data_dir
):
    outcome_counts = {table: {} for table in TABLES}
    for table, outcome, count in (
        catalog()["cleaning_reject_counts"](spark, data_dir)
        .filter("row_count > 0")
        .collect()
    ):
        outcome_counts[table][outcome] = count
    reject_reasons = [
        "missing_key",
        "year_range",
        "repeated_id",
        "repeated_key",
        "unknown_student",
        "unknown_course",
    ]
    assert outcome_counts == {
        "students": {"missing_key": 1, "repeated_id": 1, "kept": 2},
        "courses": {"missing_key": 1, "repeated_id": 1, "kept": 2},
        "enrollments": dict.fromkeys(reject_reasons, 1) | {"kept": 3},
        "grades": {
            "repeated": 1,
            "missing_key": 1,
            "bad_score": 1,
            "bad_date": 1,
            "kept": 4,
        },
        "attendance": {"repeated": 1, "bad_status": 2, "kept": 4},
    }
    assert all(
        sum(outcome_counts[table].values()) == len(rows)
        for table, rows in TABLES.items()
    )


def test_day_with_any_present_record_ends_absence_streak(spark):
    absent_rows = [
        ("1", "A1", f"2024-12-{day}", "Absent")
        for day in (10, 11, 11, 14, 15, 16, 17, 29, 30, 31)
    ]
    present_rows = [("1", "A1", f"2024-12-{day}", "present") for day in (15, 20)]
    records = make_records(
        spark, **TABLES | {"attendance": add_sequence_ids(absent_rows + present_rows)}
    )
    assert_rows_equal(
        histories.find_absence_streaks(records.raw["attendance"], records.enrollments),
        [
            (2, 1, "A1", date(2024, 12, 10), date(2024, 12, 14), 3, False),
            (2, 1, "A1", date(2024, 12, 29), date(2024, 12, 31), 3, True),
        ],
    )
