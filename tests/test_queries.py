"""Test query results against their reference SQL and check their Spark physical plans."""

import re

import pytest

from rollbook import figures_of
from rollbook.queries import catalog, sql
from tests.support import assert_rows_equal, settings, run_duckdb_query

QUERIES = catalog()

# These cannot be expressed in SQL; they are covered by test_models.py, test_sketches.py and test_operators.py.
QUERIES_WITHOUT_SQL = {
    "approx_active_students",
    "approx_score_percentiles",
    "course_difficulty_ratings",
    "course_suggestions",
    "early_failure_warning",
    "gpa_estimates",
    "grade_audit_sample",
    "score_regression",
    "student_segments",
}

# On empty input, these queries still return rows or have to write, persist or iterate over empty DataFrames.
EMPTY_INPUT_QUERIES = [
    "analytics_overview",
    "append_enrollment_requests",
    "assignment_type_catalog",
    "baseline_present_rate",
    "classification_counts",
    "cleaning_reject_counts",
    "duplicate_student_clusters",
    "end_to_end_job",
    "expand_raw_dataset_job",
    "merge_late_grades",
    "missing_value_profile",
    "next_identifiers",
    "performance_rollup",
    "range_violations",
    "stream_at_risk_students",
    "threshold_sweep",
    "value_distributions",
]


def check_against_sql(spark, query_name, data_dir):
    result_df = QUERIES[query_name](spark, str(data_dir))
    expected = run_duckdb_query(query_name, data_dir)
    assert result_df.columns == list(expected.columns)
    assert_rows_equal(result_df, expected.fetchall())
    return result_df


def get_physical_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_empty_input_returns_no_estimates(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_results_do_not_depend_on_session_config(spark, messy_dir):
    config_overrides = {
        "spark.sql.ansi.enabled": False,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 13,
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    with settings(spark, config_overrides):
        for name in (
            "student_performance_master",
            "student_rank_in_major",
            "stream_weekly_attendance",
        ):
            check_against_sql(spark, name, messy_dir)


def test_events_outside_enrolled_term_match_sql_without_broadcast(
    spark, messy_dir, capsys
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "Broadcast" not in get_physical_plan(
            check_against_sql(spark, "events_outside_enrolled_term", messy_dir), capsys
        )


@pytest.mark.parametrize(
    ("name", "figures"),
    [
        (
            "early_failure_warning",
            {"enrollments", "failed", "mean_squared_error", "area_under_roc"},
        ),
        (
            "gpa_estimates",
            {"students", "root_mean_squared_error", "standard_deviation"},
        ),
        ("course_suggestions", {"students", "hit_rate", "popular_hit_rate"}),
    ],
)
def test_prediction_metrics_are_attached_and_preserved_in_parquet(
    spark, messy_dir, tmp_path, name, figures
):
    result_df = QUERIES[name](spark, messy_dir)
    assert (
        set(figures_of(result_df)) == figures
        and None not in figures_of(result_df).values()
    )
    result_df.write.parquet(str(tmp_path / "saved"))
    assert figures_of(spark.read.parquet(str(tmp_path / "saved"))) == figures_of(
        result_df
    )


def test_at_risk_students_match_sql_on_larger_sample(spark, samples):
    check_against_sql(spark, "at_risk_students", samples / "sf0.01")


def test_report_scans_only_required_tables_and_columns(spark, messy_dir, capsys):
    plan = get_physical_plan(
        QUERIES["average_marks_by_semester"](spark, messy_dir), capsys
    )
    assert sorted(
        re.findall(r"(\w+):", schema)
        for schema in re.findall("ReadSchema: struct<(.*)>", plan)
    ) == [
        ["courseid"],
        ["enrollmentid", "studentid", "courseid", "semester", "termyear"],
        ["studentid"],
        ["studentid", "courseid", "assignmenttype", "score", "eventdate"],
    ]


def test_master_table_does_not_force_broadcast(spark, messy_dir, capsys):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "Broadcast" not in get_physical_plan(
            QUERIES["student_performance_master"](spark, messy_dir), capsys
        )
