"""Test models against closed-form solutions, brute-force implementations and held-out data. All data is synthetic."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from rollbook import Records
from rollbook.models import (
    difficulty,
    early_warning,
    gpa,
    regression,
    segments,
    suggestions,
)
from rollbook.queries import models
from tests.support import (
    assert_rows_equal,
    make_df,
    add_sequence_ids,
    make_records,
    fetch_duckdb_rows,
)

RESULTS_SCHEMA = (
    "department string, gpa double, attendance_percentage double, average_score double"
)
SCORES_SCHEMA = "student_id bigint, course_id string, average_score double"
POINTS_SCHEMA = "student_id bigint, overall_average_score double, overall_attendance_percentage double"
MIDTERM_SCHEMA = "year int, gpa double, early_score double, early_marks bigint, early_attendance double, failed boolean"
GPA_FEATURES_SCHEMA = (
    "student_id bigint, recorded_gpa double, score double, score_count bigint, "
    "attendance double, attendance_count bigint"
)


def test_regression_matches_least_squares(spark):
    rng = np.random.default_rng(1)
    design_matrix = np.column_stack(
        [np.ones(200), rng.uniform(0, 4, 200), rng.uniform(0, 100, 200)]
    )
    scores = design_matrix @ [20, 10, 0.2] + rng.normal(0, 5, 200)
    rows = [
        (None, *row[1:], score)
        for row, score in zip(design_matrix.tolist(), scores.tolist())
    ] + [(None, 3.0, None, 50.0)]
    rows += [("Constant", 2.7, float(i), i + 0.5) for i in range(30)]
    rows += [("Collinear", i / 10, i * 2.5, float(i % 7)) for i in range(30)]
    rows += [("Small", i / 10, float(i % 5), 50.0) for i in range(29)]

    coefficients, squared_error, *_ = np.linalg.lstsq(design_matrix, scores)
    expected_fit = (
        None,
        200,
        *coefficients.tolist(),
        float(np.sqrt(squared_error[0] / 200)),
    )
    expected = [
        expected_fit,
        ("Constant", 30, *[None] * 4),
        ("Collinear", 30, *[None] * 4),
    ]
    assert_rows_equal(
        regression.score_regression(
            make_df(spark, rows, RESULTS_SCHEMA).repartition(5)
        ),
        expected,
    )


def test_correlation_is_null_for_constant_column(spark):
    rows = [
        ("Flat", 10.0, 70.1),
        ("Flat", 20.0, 70.1),
        ("Upright", 33.33, 1.0),
        ("Upright", 33.33, 2.0),
    ] * 7
    rows += [(None, 10.0, 80.0), (None, 30.0, 70.0)]
    master_df = make_df(
        spark,
        rows,
        "course_id string, attendance_percentage double, average_score double",
    )
    expected = [
        ("Flat", 14, None, 0.0),
        ("Upright", 14, None, None),
        (None, 2, -1.0, -0.5),
    ]
    assert_rows_equal(regression.attendance_correlation(master_df), expected)


def test_course_ratings_match_closed_form_ridge_solution(spark):
    rng = random.Random(6)
    pairs = [
        (student, student // 8 + rng.randint(0, 3))
        for student in range(60)
        for _ in range(5)
    ]
    rows = [
        (student, f"C{course}", round(student + 3 * course + rng.random(), 2))
        for student, course in pairs
    ]
    # Two isolated student-course pairs with many retakes are the slowest to converge.
    rows += [(100, "EASY", 99.0), (101, "HARD", 2.0)] * 150

    effect_indices = {
        name: index
        for index, name in enumerate({key for row in rows for key in row[:2]})
    }
    design_matrix = np.zeros((len(rows), len(effect_indices)))
    for index, (student, course, _) in enumerate(rows):
        design_matrix[index, [effect_indices[student], effect_indices[course]]] = 1
    scores = np.array([score for *_, score in rows])
    regularized_gram = design_matrix.T @ design_matrix + 5 * np.eye(len(effect_indices))
    expected_marks = scores.mean() + np.linalg.solve(
        regularized_gram, design_matrix.T @ (scores - scores.mean())
    )

    ratings = difficulty.estimate_course_difficulty(
        make_df(spark, [*rows, (1, None, 5.0), (1, "C0", None)], SCORES_SCHEMA)
    ).collect()
    assert {row.course_id: row.record_count for row in ratings} == Counter(
        course for _, course, _ in rows
    )
    for row in ratings:
        assert row.adjusted_mark == pytest.approx(
            expected_marks[effect_indices[row.course_id]], rel=5e-4
        )


@pytest.mark.parametrize("score", [0.0, 70.1])
def test_equal_scores_give_equal_ratings(spark, score):
    master_df = make_df(
        spark, [(1, "A", score), (1, "B", score), (2, "B", score)], SCORES_SCHEMA
    )
    assert_rows_equal(
        difficulty.estimate_course_difficulty(master_df),
        [("A", 1, score), ("B", 2, score)],
    )


def test_segments_converge_and_outperform_median_split(spark):
    rng = np.random.default_rng(2)
    points = np.clip(
        rng.multivariate_normal([70, 75], [[150, 90], [90, 200]], 800), 0, 100
    ).round(2)
    summary_df = make_df(
        spark, add_sequence_ids([*points.tolist(), (None, 50.0)]), POINTS_SCHEMA
    )
    rows = sorted(segments.student_segments(summary_df).collect())
    assert rows == sorted(
        segments.student_segments(summary_df.repartition(5)).collect()
    )

    labels = np.array([row.segment for row in rows])
    centroids = np.array(sorted({row[-2:] for row in rows}))
    assert centroids == pytest.approx(
        np.array([points[labels == segment].mean(axis=0) for segment in (1, 2, 3, 4)])
    )
    distances = np.linalg.norm(
        (points[:, None] - centroids) / points.std(axis=0), axis=2
    )
    assigned_distances = distances[np.arange(len(points)), labels - 1]
    assert (assigned_distances - distances.min(axis=1)).max() <= 0.05
    quadrants = (points > np.median(points, axis=0)) @ [1, 2]
    scaled = points / points.std(axis=0)
    assert (assigned_distances**2).sum() <= sum(
        scaled[quadrants == q].var(axis=0).sum() * (quadrants == q).sum()
        for q in range(4)
    )


@pytest.mark.parametrize(
    "scores", [[50.01], [0.07, 99.99], [1.1, 2.2, 3.3], [1.0, 2.0, 3.0, 100.0]]
)
def test_few_distinct_points_produce_one_segment_each(spark, scores):
    summary_df = make_df(
        spark,
        add_sequence_ids((score, 33.33) for score in scores + scores[-1:] * 30),
        POINTS_SCHEMA,
    )
    segments_df = (
        segments.student_segments(summary_df)
        .select("segment", "overall_average_score", "centre_score")
        .distinct()
    )
    assert_rows_equal(segments_df, add_sequence_ids((score, score) for score in scores))


def area_under_roc(scores, labels) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return float((np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2)


def test_early_warning_outperforms_gpa_baseline_on_held_out_year(spark, samples):
    data_dir = samples / "sf0.01"
    scored_rows = fetch_duckdb_rows(
        "scored_enrollments", data_dir, "enrollment_id", "year", "gpa", "average_score"
    )
    holdout_rows = sorted(
        (key, gpa, score < 40) for key, year, gpa, score in scored_rows if year == 2025
    )
    midterm_df = early_warning.build_midterm_snapshot(
        Records.from_folder(spark, data_dir)
    )
    predictions_df = early_warning.predict_failures(midterm_df, 2025)
    rows = sorted(
        predictions_df.dropna(subset="failed")
        .select("enrollment_id", "failed", "fail_probability")
        .collect()
    )
    assert [row[:2] for row in rows] == [
        (key, failed) for key, _, failed in holdout_rows
    ]

    _, labels, probabilities = map(np.array, zip(*rows))
    train_failure_rate = np.mean(
        [score < 40 for _, year, _, score in scored_rows if year < 2025]
    )
    metrics = early_warning.evaluate_predictions(predictions_df)
    assert metrics["area_under_roc"] == pytest.approx(
        area_under_roc(probabilities, labels), abs=1e-3
    )
    assert metrics["area_under_roc"] > area_under_roc(
        [-gpa for _, gpa, _ in holdout_rows], labels
    )
    assert metrics["mean_squared_error"] == pytest.approx(
        np.mean((probabilities - labels) ** 2)
    )
    assert metrics["mean_squared_error"] < np.mean((train_failure_rate - labels) ** 2)


def test_early_warning_learns_from_scores_and_handles_missing_scores(spark):
    rng = random.Random(10)
    rows = []
    for _ in range(3000):
        ability = rng.uniform(10, 100)
        grade_count = rng.choice([0, 1, 3])
        early_score = (
            min(100.0, max(0.0, rng.gauss(ability, 5))) if grade_count else None
        )
        rows.append(
            (
                rng.randint(2023, 2025),
                2.75,
                early_score,
                grade_count,
                rng.choice([None, 80.0]),
                ability < 40,
            )
        )
    predictions_df = early_warning.predict_failures(
        make_df(spark, rows, MIDTERM_SCHEMA), 2025
    )
    assert (
        early_warning.evaluate_predictions(predictions_df.filter("early_marks > 0"))[
            "area_under_roc"
        ]
        > 0.97
    )
    ungraded_probabilities = [
        row.fail_probability
        for row in predictions_df.filter("early_marks = 0").collect()
    ]
    assert ungraded_probabilities == pytest.approx(
        [1 / 3] * len(ungraded_probabilities), abs=0.08
    )


def test_midterm_features_exclude_events_after_cutoff(spark):
    records = make_records(
        spark,
        students=[("1",)],
        courses=[("C1",)],
        enrollments=[("9", "1", "C1", "Spring", "2024", "F")],
        grades=add_sequence_ids(
            [
                ("1", "C1", "Quiz", "60", "2024-02-29"),
                ("1", "C1", "Final", "0", "2024-03-01"),
            ]
        ),
        attendance=add_sequence_ids(
            [("1", "C1", "2024-02-29", "Present"), ("1", "C1", "2024-03-01", "Absent")]
        ),
    )
    midterm_df = early_warning.build_midterm_snapshot(records).select(
        "early_score", "early_marks", "early_attendance", "failed"
    )
    assert_rows_equal(midterm_df, [(60.0, 1, 100.0, True)])


@pytest.mark.parametrize("outcomes", [[], [False], [True], [True, False]])
def test_early_warning_returns_valid_probabilities_with_minimal_training_data(
    spark, outcomes
):
    train_rows = [
        (2024, 2.0, 10.0 if failed else 90.0, 1, None, failed) for failed in outcomes
    ]
    holdout_rows = [
        (2025, 2.0, 10.0, 1, None, True),
        (2025, 2.0, 10.0, 1, None, False),
        (2025, 4.0, None, 0, 50.0, None),
    ]
    predictions_df = early_warning.predict_failures(
        make_df(spark, train_rows + holdout_rows, MIDTERM_SCHEMA), 2025
    ).orderBy("gpa")
    first, second, third = (row.fail_probability for row in predictions_df.collect())
    assert first == second and all(
        0 <= probability <= 1 for probability in (first, third)
    )
    assert (first > 0.5) == (True in outcomes)


def test_gpa_estimates_outperform_mean_baseline_on_held_out_students(spark):
    rng = random.Random(8)
    gpas = [rng.uniform(1, 4) for _ in range(600)]
    rows = [(value, 40 + 12 * value + rng.gauss(0, 4), 6, 80.0, 6) for value in gpas]
    features_df = make_df(
        spark,
        add_sequence_ids([(None, 100.0, 90, 100.0, 90), (None,), (1.0,), *rows]),
        GPA_FEATURES_SCHEMA,
    )
    metrics = gpa.evaluate_holdout(features_df)
    assert (
        80 < metrics["students"] < 160
        and metrics["root_mean_squared_error"] < metrics["standard_deviation"] / 2
    )
    top_score_row, no_data_row, gpa_only_row, *_ = sorted(
        gpa.estimate_gpas(features_df).collect()
    )
    assert top_score_row.filled_gpa == 4 and gpa_only_row.filled_gpa == 1
    assert (
        no_data_row.filled_gpa
        == no_data_row.estimated_gpa
        == gpa_only_row.estimated_gpa
    )


@pytest.mark.parametrize(
    ("recorded", "estimate"),
    [([None], 2.75), ([None, 3.0], 3.0), ([None, 2.0, 3.0], 2.5)],
)
def test_gpa_estimate_is_constant_without_features(spark, recorded, estimate):
    estimates_df = gpa.estimate_gpas(
        make_df(
            spark, add_sequence_ids((value,) for value in recorded), GPA_FEATURES_SCHEMA
        )
    )
    assert [row.estimated_gpa for row in estimates_df.collect()] == pytest.approx(
        [estimate] * len(recorded), abs=1e-3
    )


def test_gpa_estimates_cover_all_students_and_preserve_recorded_gpa(spark, messy_dir):
    rows = models.gpa_estimates(spark, messy_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        fetch_duckdb_rows(
            "surviving_students", messy_dir, "student_id", "recorded_gpa"
        ),
    )
    assert all(0 <= row.estimated_gpa <= 4 for row in rows)


def brute_force_suggestions(data_dir):
    """Rank all untaken courses per student and return suggestions, a popularity baseline and held-out enrollments."""
    majors = {
        student: major or ""
        for student, major in fetch_duckdb_rows(
            "clean_students", data_dir, "student_id", "major"
        )
    }
    history = defaultdict(set)
    holdout = defaultdict(set)
    enrollments = fetch_duckdb_rows(
        "clean_enrollments", data_dir, "student_id", "course_id", "year", "semester"
    )
    for student, course, *term in enrollments:
        if term <= [2025, 2]:
            (holdout if term == [2025, 2] else history)[student].add(course)
    overall_counts = Counter(
        course for courses in history.values() for course in courses
    )
    counts_by_major = Counter(
        (majors[student], course)
        for student, courses in history.items()
        for course in courses
    )
    suggested, popular = {}, {}
    for student, courses in history.items():
        candidates = sorted(
            overall_counts.keys() - courses,
            key=lambda course: (-overall_counts[course], course),
        )
        popular[student] = candidates[:3]
        suggested[student] = sorted(
            candidates, key=lambda course: -counts_by_major[majors[student], course]
        )[:3]
    return suggested, popular, holdout


def test_suggestions_match_brute_force(spark, messy_dir):
    suggested, _, _ = brute_force_suggestions(messy_dir)
    expected = [
        (student, *entry)
        for student, courses in suggested.items()
        for entry in enumerate(courses, 1)
    ]
    assert_rows_equal(models.course_suggestions(spark, messy_dir), expected)


def test_suggests_all_candidates_when_below_limit(spark):
    rows = [(1, "A", "Art"), (1, "B", "Art"), (2, "A", None)]
    history_df = make_df(
        spark, rows, "student_id bigint, course_id string, major string"
    )
    assert_rows_equal(
        suggestions.select_suggestions(suggestions.rank_candidate_courses(history_df)),
        [(2, 1, "B")],
    )


def test_suggestion_hit_rate_exceeds_popularity_baseline(spark, samples):
    suggested, popular, holdout = brute_force_suggestions(samples / "sf0.01")
    eval_students = suggested.keys() & holdout.keys()
    hit_rate, popular_hit_rate = (
        np.mean([bool(holdout[key] & set(predicted[key])) for key in eval_students])
        for predicted in (suggested, popular)
    )
    records = Records.from_folder(spark, samples / "sf0.01")
    candidates_df = suggestions.rank_candidate_courses(
        suggestions.get_course_history(
            records.enrollments, records.students, 2025, "Fall"
        )
    )
    metrics = suggestions.compute_hit_rates(
        candidates_df, records.enrollments, 2025, "Fall"
    )
    assert metrics == pytest.approx(
        {
            "students": len(eval_students),
            "hit_rate": hit_rate,
            "popular_hit_rate": popular_hit_rate,
        }
    )
    assert hit_rate > popular_hit_rate
