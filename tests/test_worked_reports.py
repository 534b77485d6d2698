"""Tests for reports on a synthetic five-student dataset with hand-computed expected results."""

import pytest

from rollbook.plans import (
    histories,
    registration,
    reports,
    review,
    standing,
    transcripts,
)
from tests.support import assert_rows_equal, make_df

STUDENTS = {
    1: ("Ann", "Lee", "Female", "Art"),
    2: ("Bo", None, "Male", "Art"),
    3: ("Cy", "Fox", None, None),
    4: ("Di", "Oak", None, "Law"),
    5: ("Ed", "Ash", None, "Law"),
}
COURSES = {
    "A1": ("Drawing", "Art", 3, "Kim"),
    "L1": ("Torts", "Law", 4, "Kim"),
    "X1": (None, None, 2, "Roe"),
}
# Student, course, year, semester, term, score and attendance. Enrollment IDs are assigned from 1 in this order.
RESULTS = [
    (1, "A1", 2023, 1, "Spring", 85.0, 100.0),
    (1, "L1", 2024, 1, "Spring", 84.99, 30.0),
    (2, "A1", 2023, 1, "Spring", 30.0, 50.0),
    (2, "A1", 2023, 1, "Summer", 39.99, None),
    (2, "A1", 2023, 2, "Fall", 40.0, 100.0),
    (3, "X1", 2023, 2, "Fall", 20.0, 80.0),
    (3, "X1", 2024, 1, "Spring", None, 60.0),
    (3, "L1", 2024, 1, "Summer", 100.0, None),
    (4, "L1", 2023, 1, "Spring", None, 64.99),
]
LOW_SCORE, LOW_ATTENDANCE, FAILURES = standing.RISK_LABELS.values()


@pytest.fixture(scope="module")
def students(spark):
    schema = "student_id bigint, first_name string, last_name string, gender string, major string"
    return make_df(
        spark,
        [(student_id, *details) for student_id, details in STUDENTS.items()],
        schema,
    )


@pytest.fixture(scope="module")
def master(spark):
    schema = (
        "enrollment_id bigint, student_id bigint, course_id string, year int, semester int, term_name string, "
        "average_score double, attendance_percentage double, first_name string, last_name string, gender string, "
        "major string, course_name string, department string, credits int, instructor string"
    )
    return make_df(
        spark,
        [
            (n, *row, *STUDENTS[row[0]], *COURSES[row[1]])
            for n, row in enumerate(RESULTS, 1)
        ],
        schema,
    )


def test_subject_averages_include_only_scored_enrollments(master):
    expected = [
        ("L1", "Torts", "Law", 92.5, 2, 2),
        ("A1", "Drawing", "Art", 48.75, 2, 4),
        ("X1", None, None, 20, 1, 1),
    ]
    assert_rows_equal(reports.summarize_scores_by_subject(master), expected)


def test_top_subjects_break_ties_by_course_id_and_have_null_label_for_null_name(master):
    tied_df = reports.summarize_scores_by_subject(
        master.replace(20.0, 48.75, "average_score")
    )
    expected_top = [
        ("L1", "Torts", "Law", 92.5, 2, "L1 - Torts"),
        ("A1", "Drawing", "Art", 48.75, 2, "A1 - Drawing"),
    ]
    assert review.get_top_subjects(tied_df, count=2).collect() == expected_top
    assert review.get_top_subjects(tied_df).collect() == [
        *expected_top,
        ("X1", None, None, 48.75, 1, None),
    ]


def test_department_attendance_excludes_unscored_enrollments(master):
    expected = [("Art", 48.75, 83.33, 2), ("Law", 92.5, 30.0, 2), (None, 20.0, 80.0, 1)]
    assert_rows_equal(reports.summarize_department_performance(master), expected)


def test_summarize_instructor_performance(master):
    expected = [
        ("Kim", 2, 3, 6, 63.33, 70.0, 33.33),
        ("Roe", 1, 1, 1, 20.0, 80.0, 100.0),
    ]
    assert_rows_equal(reports.summarize_instructor_performance(master), expected)


def test_overview_high_threshold_is_inclusive_and_low_threshold_is_exclusive(
    spark, students, master
):
    overview = dict(
        standing.build_overview(students, spark.range(len(COURSES)), master).collect()
    )
    assert list(overview.items()) == [
        ("total_students", 5),
        ("total_courses", 3),
        ("total_enrollments", 9),
        ("total_grade_summary_records", 7),
        ("total_attendance_summary_records", 7),
        ("high_performing_students", 1),
        ("low_performing_students", 1),
        ("at_risk_students", 2),
    ]


def test_profiles_and_risk_combinations(master):
    high_df, low_df, at_risk_df = standing.build_student_lists(
        standing.summarize_students(master)
    ).values()
    expected_profiles = [
        ("top", 1, "Ann Lee", "Art", 85.0, 65.0, 0),
        ("bottom", 2, "Bo", "Art", 36.66, 75.0, 2),
    ]
    assert_rows_equal(
        review.select_student_profiles(high_df, low_df), expected_profiles
    )
    assert_rows_equal(
        review.count_risk_combinations(at_risk_df),
        [(f"{LOW_SCORE}; {FAILURES}", 1), (LOW_ATTENDANCE, 1)],
    )


def test_rollup_distinguishes_subtotals_from_null_department(master):
    rollup_df = reports.performance_rollup(master)
    assert_rows_equal(
        rollup_df.filter("department IS NULL OR department = 'Art'"),
        [
            ("all", None, None, None, 57.14, 72.0, 3, 7, 3),
            ("department", None, None, None, 20.0, 80.0, 1, 1, 1),
            ("year", None, 2023, None, 20.0, 80.0, 1, 1, 1),
            ("semester", None, 2023, 2, 20.0, 80.0, 1, 1, 1),
            ("department", "Art", None, None, 48.75, 83.33, 2, 4, 2),
            ("year", "Art", 2023, None, 48.75, 83.33, 2, 4, 2),
            ("semester", "Art", 2023, 1, 51.66, 75.0, 2, 3, 2),
            ("semester", "Art", 2023, 2, 40.0, 100.0, 1, 1, 0),
        ],
    )
    assert_rows_equal(
        rollup_df.groupBy("level").sum("record_count").drop("level"), [(7,)] * 4
    )


def test_compare_major_and_electives(master):
    assert_rows_equal(
        reports.compare_major_and_electives(master), [("Art", 2, 4, 1, 48.75, 84.99)]
    )


def test_sweep_reclassifies_students_at_each_threshold(master):
    sweep_df = standing.threshold_sweep(
        master, highs=[85], lows=[60, 61], attendances=[64, 66], fails=[40]
    )
    expected = [
        (60, 64, 1, 1, 1),
        (60, 66, 1, 1, 3),
        (61, 64, 1, 2, 2),
        (61, 66, 1, 2, 4),
    ]
    assert_rows_equal(sweep_df.drop("high_threshold", "fail_threshold"), expected)
    sweep_df = standing.threshold_sweep(
        master, highs=[86], lows=[0], attendances=[0], fails=[39, 40, 86]
    )
    assert_rows_equal(
        sweep_df,
        [(86, 0, 0, 39, 0, 0, 0), (86, 0, 0, 40, 0, 0, 1), (86, 0, 0, 86, 0, 0, 2)],
    )


def test_retaken_course_earns_credits_once(master):
    expected = [(1, 7, 7, 84.99), (2, 9, 3, 36.66), (3, 6, 4, 73.33), (4, 0, 0, None)]
    assert_rows_equal(standing.compute_credit_standing(master), expected)


def test_compute_semester_trend(master):
    assert_rows_equal(
        histories.compute_semester_trend(master),
        [
            (1, 2023, 1, 1, 85.0, 85.0, None),
            (1, 2024, 1, 1, 84.99, 85.0, -0.01),
            (2, 2023, 1, 2, 35.0, 35.0, None),
            (2, 2023, 2, 1, 40.0, 36.66, 5.0),
            (3, 2023, 2, 1, 20.0, 20.0, None),
            (3, 2024, 1, 1, 100.0, 60.0, 80.0),
        ],
    )


def test_cohort_retention_counts_students_returning_after_a_gap(master):
    first_cohort = [
        (2023, 1, 0, 3, 3, 100.0),
        (2023, 1, 1, 3, 1, 33.33),
        (2023, 1, 2, 3, 1, 33.33),
    ]
    assert_rows_equal(
        histories.compute_cohort_retention(master),
        [*first_cohort, (2023, 2, 0, 1, 1, 100.0), (2023, 2, 1, 1, 1, 100.0)],
    )


def test_retakes_are_matched_in_term_order(master):
    failed_again = (3, 2, "A1", 30.0, 4, 39.99, "failed_again")
    passed = (4, 2, "A1", 39.99, 5, 40.0, "passed")
    assert_rows_equal(
        histories.find_retakes(master),
        [failed_again, passed, (6, 3, "X1", 20.0, 7, None, "unscored")],
    )
    assert_rows_equal(
        histories.find_retakes(master.filter("enrollment_id = 6")),
        [(6, 3, "X1", 20.0, None, None, "not_retaken")],
    )


def test_risk_history_records_outcomes_and_open_periods_match_at_risk_list(master):
    history_df = histories.build_risk_history(master)
    assert_rows_equal(
        history_df,
        [
            (
                2,
                "2023-S1",
                "2023-S2",
                f"{LOW_SCORE}; {LOW_ATTENDANCE}; {FAILURES}",
                "changed",
            ),
            (2, "2023-S2", None, f"{LOW_SCORE}; {FAILURES}", "open"),
            (3, "2023-S2", "2024-S1", LOW_SCORE, "recovered"),
            (4, "2023-S1", None, LOW_ATTENDANCE, "open"),
        ],
    )
    at_risk_df = standing.filter_at_risk(standing.summarize_students(master)).select(
        "student_id", "risk_reasons"
    )
    assert_rows_equal(
        history_df.filter("outcome = 'open'").select(at_risk_df.columns), at_risk_df
    )


def test_transcripts_list_terms_chronologically(students, master):
    enrollments_df = (
        master.selectExpr("*", "'B' AS enrollment_grade")
        .replace("Summer", "Spring")
        .filter("student_id > 2")
    )
    assert_rows_equal(
        transcripts.explode_transcript_terms(
            transcripts.build_transcripts(
                students.filter("student_id > 2"), enrollments_df
            )
        ),
        [
            (3, 1, 2023, "Fall", "X1", 1, 2, 20.0),
            (3, 2, 2024, "Spring", "L1; X1", 2, 6, 100.0),
            (4, 1, 2023, "Spring", "L1", 1, 4, None),
            (5, 0, None, None, None, 0, 0, None),
        ],
    )


def test_spring_and_summer_count_toward_same_semester_load(students, master):
    loads_df = registration.compute_term_loads(
        master.replace("Fall", "Spring").filter("student_id = 2")
    )
    assert_rows_equal(loads_df, [(2, 2023, "Spring", 2), (2, 2023, "Summer", 1)])
    shortfalls_df = registration.find_load_shortfalls(master, students)
    partial_load_keys = [
        (1, 2023, 1),
        (1, 2024, 1),
        (2, 2023, 2),
        (3, 2023, 2),
        (4, 2023, 1),
    ]
    assert_rows_equal(
        shortfalls_df.filter("course_count > 0"),
        [(*key, 1, 1) for key in partial_load_keys],
    )
    assert shortfalls_df.filter("missing_courses = 2").count() == 5 * 8 - 7
