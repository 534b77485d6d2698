"""Tests for cleaning rules and aggregations against hand-computed results. All people are fictional."""

from datetime import date, timedelta

from rollbook.plans import letters, summaries
from tests.support import assert_rows_equal, add_sequence_ids, make_records

ONE_ENROLLMENT = {
    "students": [("1",)],
    "courses": [("C1",)],
    "enrollments": [("10", "1", "C1", "Spring", "2024")],
}


def test_students_are_deduplicated_before_cleaning(spark):
    students = [
        ("1", "ann", "lee", "FEMALE", "2001-01-05", "art", "3.9"),
        (" 1.0 ", "ANN ", "o'lee", " male", " 2001-01-05", "  ", "4.5"),
        ("2", None, None, "other", "2000-02-29", None, "2"),
        ("3", "bo", None, None, None, None, "3"),
        ("S4", "nobody"),
    ]
    assert_rows_equal(
        make_records(spark, students=students).students,
        [
            (1, "Ann", "O'lee", "Male", None, "", 2.5),
            (2, None, None, None, date(2000, 2, 29), None, 2.0),
            (3, "Bo", None, None, None, None, 3.0),
        ],
    )


def test_uses_default_gpa_when_no_valid_gpa_exists(spark):
    assert make_records(spark, students=[("1",)]).students.first().gpa == 2.75


def test_missing_or_invalid_course_fields_get_defaults(spark):
    courses = [
        (" c1 ", "intro", "ART", "2.5", "dr who"),
        ("C2", None, None, "7"),
        ("  ", "blank", None, "0", " "),
        ("",),
    ]
    assert_rows_equal(
        make_records(spark, courses=courses).courses,
        [
            ("C1", "Intro", "Art", 2, "Dr Who"),
            ("C2", None, None, 3, "Unknown"),
            ("", "Blank", None, 3, ""),
        ],
    )


def test_enrollments_are_deduplicated_before_student_foreign_key_check(spark):
    enrollments = [
        ("1", "5", "c1", "2", "2000", " a ", "portal"),
        ("2", "5", "C1", "Fall", "2000", "B"),
        ("3", "4", "C1", "Spring", "2024"),
        ("3", "5", "C1", "Spring", "2024"),
        ("4", "5", "C1", "summer", "2100", "E", "  "),
        ("5", "5", "C1", "Fall", "1999"),
        ("6", "5", "C1", "Fall", "2101"),
        ("7", "5", "C2", "Fall", "2024"),
    ]
    assert_rows_equal(
        make_records(
            spark, students=[("5",), ("5",)], courses=[("C1",)], enrollments=enrollments
        ).enrollments,
        [
            ("C1", 5, 1, "Fall", 2, 2000, "A", "Portal"),
            ("C1", 5, 4, "Summer", 1, 2100, None, "Unknown"),
        ],
    )


def test_grades_are_deduplicated_on_cleaned_keys_and_raw_values(spark):
    grades = [
        ("1", "C1", "Quiz", "50.01", "2024-01-05"),
        ("01", " c1", "Quiz", "50.01", "2024-01-05"),
        ("1", "C1", "quiz", "50.01", "2024-01-05"),
        ("1", "C1", None, "50.02", "2024-04-30"),
        ("1", "C1", "", "50.02", "2024-04-30"),
        ("1", "C1", None, "50.02", "2024/04/30"),
        ("1", "C1", "Final", "105", "2024-04-30"),
        ("1", "C1", "Final", "0", "2024-05-01"),
    ]
    cleaned = make_records(spark, grades=add_sequence_ids(grades), **ONE_ENROLLMENT)
    assert cleaned.grades.count() == 5
    assert_rows_equal(cleaned.grade_summary, [(1, "C1", 2024, 1, "Spring", 50.02, 4)])


def test_present_and_absent_on_same_day_count_as_two_classes(spark):
    attendance = [
        ("1", "C1", "2024-01-05", status)
        for status in ("Present", "Present", "Absent", "Late", None)
    ]
    summary_df = make_records(
        spark, attendance=add_sequence_ids(attendance), **ONE_ENROLLMENT
    ).attendance_summary
    assert_rows_equal(summary_df, [(1, "C1", 2024, 1, "Spring", 50.0, 2)])


def test_attendance_bitmaps_distinguish_all_dates_and_raw_formats(spark):
    days = [str(date(2024, 1, 1) + timedelta(offset)) for offset in range(366)]
    raw_events = [
        (day, status) for day in days for status in ("Present", "Absent", "present")
    ]
    raw_events += [(day.replace("-", "/"), "Present") for day in days] + [
        (f"{day} 9:00", "Absent") for day in days
    ]
    tables = ONE_ENROLLMENT | {
        "enrollments": [
            ("1", "1", "C1", "Spring", "2024"),
            ("2", "1", "C1", "Fall", "2024"),
        ]
    }
    cleaned = make_records(
        spark,
        attendance=add_sequence_ids(("1", "C1", *event) for event in raw_events * 2),
        **tables,
    )
    expected = [("Spring", 60.0, 121 * 5), ("Fall", 60.0, 184 * 5)]
    assert_rows_equal(
        cleaned.attendance_summary.select("term_name", *summaries.ATTENDANCE_MEASURES),
        expected,
    )


def test_enrollment_without_events_has_null_measures(spark):
    master_df = make_records(spark, **ONE_ENROLLMENT).master
    assert_rows_equal(
        master_df.select(*summaries.GRADE_MEASURES, *summaries.ATTENDANCE_MEASURES),
        [(None,) * 4],
    )


def test_letter_grades_use_unrounded_mean_including_duplicates(spark):
    scores_by_letter = {
        "A": ["85"],
        "B": ["84.996"],
        "C": ["45", "45", "75"],
        "D": ["39.9", "40.1"],
        "F": ["39.99"],
    }
    grades = [
        ("1", letter, "Quiz", score, "2024-01-05")
        for letter, scores in scores_by_letter.items()
        for score in scores
    ]
    letter_grades_df = letters.derive_letter_grades(
        make_records(spark, grades=add_sequence_ids(grades)).raw["grades"]
    )
    assert_rows_equal(
        letter_grades_df.select("course_id", "letter"),
        [(letter, letter) for letter in scores_by_letter],
    )
