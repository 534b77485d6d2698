"""Test reports, student lists and review tables against hand-calculated results."""

import pytest

from rollbook import Thresholds
from rollbook.plans import reports, review, standing
from tests.support import assert_rows_equal, make_df

MASTER_SCHEMA = (
    "student_id bigint, course_id string, average_score double, attendance_percentage double, year int, semester int, "
    "first_name string, last_name string, gender string, major string, course_name string, department string"
)


@pytest.fixture(scope="module")
def summary(spark):
    enrollments = [
        (1, "C1", 85.0, 65.0),
        (2, "C1", 60.0, None),
        (3, "C1", None, 50.0),
        (4, "C1", None, 90.0),
        (5, "C1", 39.99, 10.0),
        (5, "C1", 10.0, 10.0),
        (6, "C1", 85.0, None),
    ]
    return standing.summarize_students(make_df(spark, enrollments, MASTER_SCHEMA))


def ids(students_df) -> list[int]:
    return [row.student_id for row in students_df.collect()]


def test_summary_weights_enrollments_equally_and_counts_unscored_courses(spark):
    master_df = make_df(
        spark,
        [(1, "A", 80.5), (1, "B", 60.0), (1, "C", None), (1, None, None)],
        MASTER_SCHEMA,
    )
    assert_rows_equal(
        standing.summarize_students(master_df), [(1, "", None, None, 70.25, None, 3, 0)]
    )


def test_same_semester_retake_counts_as_two_records_and_one_student(spark):
    master_df = make_df(
        spark,
        [(1, "A", 39.99, None, 2024, 1), (1, "A", 40.0, None, 2024, 1)],
        MASTER_SCHEMA,
    )
    assert_rows_equal(
        reports.summarize_scores_by_semester(master_df), [(2024, 1, 40.0, 1, 2)]
    )
    assert_rows_equal(
        reports.compute_subject_pass_rates(master_df),
        [("A", None, None, 2, 1, 1, 50.0, 50.0)],
    )


def test_high_threshold_is_inclusive_and_low_threshold_is_exclusive(summary):
    assert sorted(ids(standing.filter_high_performers(summary))) == [1, 6]
    assert ids(standing.filter_low_performers(summary)) == [5]
    assert sorted(
        ids(standing.filter_low_performers(summary, Thresholds(low=60.01)))
    ) == [2, 5]


def test_null_metric_gives_null_flag_and_no_risk_reason(summary):
    assert_rows_equal(
        standing.filter_at_risk(summary).select(
            "student_id", *standing.RISK_LABELS, "risk_reasons"
        ),
        [
            (3, None, True, False, "Low attendance"),
            (
                5,
                True,
                True,
                True,
                "Low average score; Low attendance; Multiple failed courses",
            ),
        ],
    )


def test_student_lists_have_deterministic_order(summary):
    assert ids(standing.get_top_students(summary, 3)) == [1, 6, 2]
    assert ids(standing.get_bottom_students(summary)) == [5, 2, 6, 1]
    assert ids(review.at_risk_preview(standing.filter_at_risk(summary))) == [3, 5]


def test_category_counts_fall_back_to_student_lists(spark, summary):
    metrics = [("high_performing_students", 77), ("at_risk_students", None)]
    overview_df = make_df(spark, metrics, "metric string, value bigint")
    assert_rows_equal(
        review.classification_counts(
            overview_df, standing.build_student_lists(summary)
        ),
        [
            ("High-performing students", 77),
            ("Low-performing students", 1),
            ("At-risk students", 2),
        ],
    )


def test_risk_factors_are_trimmed_and_blanks_dropped(spark):
    reasons_df = make_df(
        spark,
        [("Low score; Low attendance",), (" Low attendance;; ",), (None,)],
        "risk_reasons string",
    )
    assert_rows_equal(
        review.count_risk_factors(reasons_df), [("Low score", 1), ("Low attendance", 2)]
    )
