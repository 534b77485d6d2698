"""Tests for the CLI, using a synthetic dataset with one student."""

from datetime import date

import pytest

from rollbook.cli import main
from rollbook.streaming import attendance
from tests.support import (
    assert_rows_equal,
    read_csv_rows,
    add_sequence_ids,
    write_tables,
)

BASE_FILES = {
    "students": "StudentID,FirstName,LastName,Gender,DateOfBirth,Major,GPA\n1,ann,lee,female,2001-01-05,Art,3.1\n",
    "courses": "CourseID,CourseName,Department,Credits,Instructor\nC1,Drawing,Art,3,\n",
    "enrollments": "EnrollmentID,StudentID,CourseID,Semester,Year,Grade\n1,1,C1,2,2024,\n",
    "grades": "GradeID,StudentID,CourseID,AssignmentType,Score,Date\nG1,1,C1,Quiz,72,2024-09-01\n",
    "attendance": "AttendanceID,StudentID,CourseID,Date,AttendanceStatus\n1,1,C1,2024-09-01,Present\n",
}


def run(*args) -> None:
    main([str(arg) for arg in args])


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    return write_tables(
        tmp_path / "data",
        students=[("1",)],
        courses=[("C1",)],
        enrollments=[("1", "1", "C1", "Fall", "2024")],
        enrollment_requests=add_sequence_ids([("1", "C1", "Fall", "2025")]),
        attendance=add_sequence_ids(
            [("1", "C1", "2024-09-01", "Present"), ("1", "C1", "tbd", "Present")]
        ),
    )


def test_pipeline_runs_from_publish_to_review(spark, tmp_path, capsys):
    for table, content in BASE_FILES.items():
        (tmp_path / f"{table}.csv").write_text(content)
    run("publish", tmp_path, tmp_path / "raw")
    assert read_csv_rows(tmp_path / "raw" / "enrollments.csv") == [
        ["1", "1", "C1", "Fall", "2024", "B", "Original"]
    ]
    assert read_csv_rows(tmp_path / "raw" / "grades.csv")[0][0] == "G1"
    run("clean", tmp_path / "raw", tmp_path / "cleaned", "--single-line")
    run("report", tmp_path / "cleaned", tmp_path / "reports", "--low", 72.5)
    assert "Ann Lee" in capsys.readouterr().out
    run("review", tmp_path / "reports")
    stdout = capsys.readouterr().out
    assert (
        "C1 - Drawing" in stdout
        and "2024-S2" in stdout
        and "Low average score" in stdout
    )


def test_query_saves_result_as_parquet(spark, data_dir, tmp_path):
    run("query", data_dir, "term_course_load", "--save", tmp_path / "load")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "load")), [(1, 2024, "Fall", 1)]
    )


def test_query_and_stream_accept_csv_input(spark, tmp_path, capsys):
    (tmp_path / "attendance.csv").write_text(BASE_FILES["attendance"])
    run("query", tmp_path, "baseline_present_rate")
    assert "|0.85" in capsys.readouterr().out
    run("stream", tmp_path, tmp_path / "live", "--table", "weekly")
    assert_rows_equal(
        attendance.weekly_table(spark, tmp_path / "live").read(),
        [("C1", date(2024, 8, 26), 1, 1, 100.0)],
    )


def test_stream_processes_available_data_and_stops(spark, data_dir, tmp_path):
    run(
        "stream",
        data_dir,
        tmp_path / "live",
        "--table",
        "attendance",
        "--attendance",
        101,
    )
    assert (
        attendance.summary_table(spark, tmp_path / "live").read().first().low_attendance
    )


def test_maintenance_commands_print_change_summary(data_dir, tmp_path, capsys):
    (tmp_path / "late.csv").write_text(BASE_FILES["grades"])
    run(
        "merge-grades",
        data_dir,
        tmp_path / "summary",
        "--delivery",
        tmp_path / "late.csv",
    )
    run("update-enrollments", data_dir, tmp_path / "enrollments")
    run("quarantine", data_dir, tmp_path / "quarantine")
    stdout = capsys.readouterr().out
    assert (
        "|insert|1" in stdout
        and "1 enrollments added" in stdout
        and "|attendance|bad_date|1" in stdout
    )
