"""Tests that compare sketch-based estimates with exact results."""

import random
from collections import defaultdict
from datetime import date

from rollbook.plans import sketches
from tests.support import make_df


def test_active_student_estimates_are_within_five_percent(spark):
    rng = random.Random(4)
    departments = {"BIG": "Arts", "SMALL": None}
    days = [date(2023, 12, 31), date(2024, 1, 1), date(2024, 2, 29)]
    rows = [(rng.randint(1, 40_000), "BIG", rng.choice(days), 1) for _ in range(90_000)]
    rows += [(1, "SMALL", day, 1) for day in days] + [
        (2, "SMALL", days[0], 0),
        (3, "UNKNOWN", days[0], 1),
    ]
    attendees_by_group = defaultdict(list)
    for student, course, day, attended in rows:
        if attended and course in departments:
            for level, period in {
                "month": str(day)[:7],
                "year": str(day.year),
                "all": "all",
            }.items():
                attendees_by_group[level, departments[course], period].append(student)

    attendance_df = make_df(
        spark,
        rows,
        "student_id bigint, course_id string, event_date date, attended_flag int",
    )
    courses_df = make_df(
        spark, departments.items(), "course_id string, department string"
    )
    estimates = {
        row[:3]: row[3:]
        for row in sketches.estimate_active_students(
            attendance_df, courses_df
        ).collect()
    }
    assert estimates.keys() == attendees_by_group.keys()
    for group, (count, estimate) in estimates.items():
        assert count == len(attendees_by_group[group])
        assert abs(estimate - len(set(attendees_by_group[group]))) <= 0.05 * len(
            set(attendees_by_group[group])
        )


def test_percentiles_are_observed_scores_within_one_percent_rank_error(spark):
    rng = random.Random(5)
    skewed_scores = [round(100 * rng.random() ** 3, 2) for _ in range(60_000)]
    scores_by_type = {"Quiz": skewed_scores, "Final": [70.0] * 5, None: [1.0, 2.0]}
    rows = [
        ("C1", assignment_type, score)
        for assignment_type, scores in scores_by_type.items()
        for score in scores
    ]
    grades_df = make_df(
        spark, rows, "course_id string, assignment_type string, score double"
    ).repartition(7)
    percentile_rows = sketches.estimate_score_percentiles(grades_df).collect()
    assert len(percentile_rows) == len(scores_by_type)
    for row in percentile_rows:
        scores = scores_by_type[row.assignment_type]
        assert (row.mark_count, row.min_score, row.max_score) == (
            len(scores),
            min(scores),
            max(scores),
        )
        for name, quantile in sketches.PERCENTILES.items():
            assert row[name] in scores
            assert (
                sum(score < row[name] for score in scores)
                <= (quantile + 0.01) * len(scores) + 1
            )
            assert (
                sum(score <= row[name] for score in scores)
                >= (quantile - 0.01) * len(scores) - 1
            )
