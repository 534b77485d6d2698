"""Tests for job outputs, error handling and failure recovery."""

import json
import shutil
from pathlib import Path

import pytest

from rollbook import RawTables, figures_of
from rollbook.jobs import (
    cleaning,
    end_to_end,
    enrollment_updates,
    ingestion,
    late_grades,
    publishing,
    quarantine,
    review,
    transcripts,
)
from rollbook.sources import csv_folders
from rollbook.sources.schemas import CORE_TABLES, CSV_HEADERS, raw_schema
from rollbook.sources.stored import StoredTable
from tests.support import (
    assert_rows_equal,
    read_csv_rows,
    make_df,
    add_sequence_ids,
    make_raw_tables,
    make_records,
    corrupt_other_term_partitions,
    fetch_duckdb_rows,
)


@pytest.fixture(scope="module")
def raw_dir(spark, messy_dir, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("raw")
    publishing.export_raw_tables(
        spark,
        RawTables.from_folder(spark, messy_dir),
        folder,
        (*CORE_TABLES, "enrollment_requests"),
    )
    return folder


@pytest.fixture(scope="module")
def finished(spark, raw_dir, tmp_path_factory) -> Path:
    """Return the output folder of a successful end-to-end run."""
    folder = tmp_path_factory.mktemp("finished")
    end_to_end.run(spark, raw_dir, folder)
    return folder


def simulate_csv_round_trip(rows):
    return [tuple(None if value == "" else value for value in row) for row in rows]


def list_written_files(folder: Path) -> set[Path]:
    return set(folder.glob("*/*.csv"))


def crash(*arguments, **options):
    raise OSError("made-up crash")


@pytest.mark.parametrize("dataset", cleaning.DATASETS)
def test_cleaned_output_matches_reference_sql(spark, messy_dir, finished, dataset):
    expected = fetch_duckdb_rows(
        f"clean_{dataset}" if dataset in CORE_TABLES else dataset, messy_dir
    )
    assert_rows_equal(
        csv_folders.read_typed(spark, finished / "cleaned" / f"{dataset}_csv"),
        simulate_csv_round_trip(expected),
    )


@pytest.mark.parametrize(
    ("report", "column", "descending"),
    [
        ("average_marks_by_subject", 3, True),
        ("average_marks_by_semester", 0, False),
        ("high_performing_students", 4, True),
        ("low_performing_students", 4, False),
        ("at_risk_students", 4, False),
        ("subject_pass_fail_summary", 7, True),
        ("department_performance_summary", 1, True),
        ("top_10_students", 4, True),
        ("bottom_10_students", 4, False),
    ],
)
def test_reports_are_sorted(finished, report, column, descending):
    values = [
        float(row[column] or "-inf")
        for row in read_csv_rows(finished / "reports" / f"{report}_csv")
    ]
    assert len(values) > 1 and values == sorted(values, reverse=descending)


def test_overview_is_single_csv_file_in_fixed_order(messy_dir, finished):
    lines = (finished / "reports" / "analytics_overview.csv").read_text().splitlines()
    expected = [
        f"{metric},{value}"
        for metric, value in fetch_duckdb_rows("analytics_overview", messy_dir)
    ]
    assert lines == ["metric,value", *expected]


def test_cleaning_errors_list_missing_datasets_and_columns(spark, raw_dir, tmp_path):
    for table in ("students", "enrollments", "attendance"):
        shutil.copytree(raw_dir / f"{table}.csv", tmp_path / f"{table}.csv")
    with pytest.raises(FileNotFoundError, match="courses.csv, .*grades.csv"):
        cleaning.run(spark, tmp_path, tmp_path / "out")
    shutil.copytree(raw_dir / "grades.csv", tmp_path / "grades.csv")
    (tmp_path / "courses.csv").write_text("CourseID,CourseName,Instructor\n")
    with pytest.raises(ValueError, match="Department, Credits"):
        cleaning.run(spark, tmp_path, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_review_lists_all_missing_reports_and_rejects_folders_without_csv(
    spark, finished, tmp_path
):
    shutil.copytree(
        finished / "reports",
        tmp_path,
        dirs_exist_ok=True,
        ignore=shutil.ignore_patterns("*_performing_*"),
    )
    with pytest.raises(
        FileNotFoundError,
        match="high_performing_students_csv, .*low_performing_students_csv",
    ):
        review.run(spark, tmp_path)
    for category in ("high", "low"):
        (tmp_path / f"{category}_performing_students_csv").mkdir()
        (tmp_path / f"{category}_performing_students_csv" / "notes.txt").write_text(
            "not a report"
        )
    with pytest.raises(FileNotFoundError, match="No CSV file"):
        review.run(spark, tmp_path)


def test_cleaning_reruns_when_input_changes(spark, tmp_path, monkeypatch):
    publishing.export_raw_tables(
        spark, make_raw_tables(spark, students=[("1",)]), tmp_path / "raw"
    )
    end_to_end.run(spark, tmp_path / "raw", tmp_path / "out")
    publishing.export_raw_tables(
        spark,
        make_raw_tables(spark, students=[("1",), ("2",)]),
        tmp_path / "raw",
        ["students"],
    )
    monkeypatch.setattr(cleaning, "run", crash)
    with pytest.raises(OSError, match="made-up crash"):
        end_to_end.run(spark, tmp_path / "raw", tmp_path / "out")


def test_publishing_preserves_dirty_data_and_writes_valid_enrollments(
    spark, messy_dir, raw_dir, tmp_path
):
    years = figures_of(publishing.run(spark, raw_dir, tmp_path))["years"]
    year_coverage = fetch_duckdb_rows("year_coverage", messy_dir)
    assert years == {
        "enrollments": sorted(
            {
                year
                for (year,) in fetch_duckdb_rows(
                    "append_enrollment_requests", messy_dir, "year"
                )
            }
        ),
        **{
            name: sorted(year for table, year, _ in year_coverage if table == name)
            for name in ("grades", "attendance")
        },
    }
    assert "grades,2024" in (tmp_path / publishing.YEARS_FILE).read_text().splitlines()
    for table in ("students", "courses", "grades", "attendance"):
        actual, expected = (
            read_csv_rows(folder / f"{table}.csv") for folder in (tmp_path, raw_dir)
        )
        assert sorted(actual) == sorted(expected)
    expected_keys = [
        tuple(map(str, row[:5]))
        for row in fetch_duckdb_rows("append_enrollment_requests", messy_dir)
    ]
    assert_rows_equal(
        [
            row[:5]
            for row in RawTables.from_csv(spark, tmp_path)["enrollments"].collect()
        ],
        expected_keys,
    )


def test_publishing_rejects_overwriting_base_data(spark, raw_dir):
    with pytest.raises(ValueError, match="overwrite the base data"):
        publishing.run(spark, raw_dir, f"file:{raw_dir}/")


def test_rejected_overwrite_leaves_output_folder_unchanged(spark, raw_dir, tmp_path):
    (tmp_path / "grades.csv").write_text("someone's own file")
    with pytest.raises(FileExistsError, match="grades.csv"):
        publishing.run(spark, raw_dir, tmp_path)
    assert [(path.name, path.read_text()) for path in tmp_path.iterdir()] == [
        ("grades.csv", "someone's own file")
    ]


def test_ingestion_quarantines_malformed_lines_and_output_can_be_cleaned(
    spark, tmp_path
):
    for table in CORE_TABLES:
        (tmp_path / f"{table}.csv").write_text(",".join(CSV_HEADERS[table]))
    header = "\ufeffdate,Note,SCORE,AssignmentType,CourseID,StudentID"
    lines = [
        header,
        '2024-01-05,x,50,"Quiz, ""é""",C1,1\r',
        '2024-01-06,x,50,"Quiz,C1,1',
    ]
    lines += ["  ", header[1:], ",", "d,,,,,,e"]
    (tmp_path / "grades.csv").write_bytes("\n".join(lines).encode())
    for _ in range(2):
        profile_df = ingestion.run(spark, tmp_path, tmp_path / "raw")
    column_stats = {
        "gradeid": (0, 0),
        "studentid": (1, 1),
        "courseid": (1, 2),
        "assignmenttype": (1, 9),
        "score": (1, 2),
    }
    expected = [
        ("grades", name, 3, 1, *stats)
        for name, stats in (column_stats | {"eventdate": (2, 11)}).items()
    ]
    assert_rows_equal(profile_df.filter("record_count + broken_count > 0"), expected)
    assert_rows_equal(
        spark.read.parquet(ingestion.quarantine_path(tmp_path / "raw", "grades")),
        [("grades.csv", lines[2])],
    )
    counts_df = cleaning.run(spark, tmp_path / "raw", tmp_path / "cleaned")
    assert_rows_equal(
        counts_df.filter("row_count > 0"),
        [("raw", "grades", 3), ("cleaned", "grades", 1)],
    )

    (tmp_path / "courses.csv").write_text("CourseID,CourseName,Department,Instructor")
    with pytest.raises(ValueError, match="courses.csv lacks the columns Credits"):
        ingestion.run(spark, tmp_path, tmp_path / "refused")
    assert not (tmp_path / "refused").exists()


def test_every_student_has_one_transcript_after_rerun(
    spark, messy_dir, finished, tmp_path
):
    for _ in range(2):
        transcripts.run(spark, finished / "cleaned", tmp_path)
    documents = [
        json.loads(line)
        for path in tmp_path.glob("*/*.json")
        for line in path.read_bytes().splitlines()
    ]
    student_columns = ["student_id", "first_name", "last_name", "major"]
    student_rows = [
        [document[name] for name in student_columns] for document in documents
    ]
    assert_rows_equal(
        student_rows,
        simulate_csv_round_trip(
            fetch_duckdb_rows("clean_students", messy_dir, *student_columns)
        ),
    )
    entries = [
        course
        for document in documents
        for term in document["terms"]
        for course in term["courses"]
    ]
    assert_rows_equal(
        [entry.values() for entry in entries],
        fetch_duckdb_rows("student_performance_master", messy_dir, *entries[0]),
    )


def test_enrollment_update_is_idempotent(spark, tmp_path):
    raw = make_raw_tables(
        spark,
        students=[("1",)],
        courses=[("c1",)],
        enrollments=[
            ("7", "1", "c1", "Fall", "2024", "F"),
            ("3", "1", "c1", "Fall", "2023", "B", " desk "),
        ],
        enrollment_requests=add_sequence_ids(
            ("1", "c1", term, "2024") for term in ("Summer", "Fall", "Spring", "summer")
        ),
        grades=add_sequence_ids(
            [
                ("1", "C1", "Quiz", "90", "2024-09-01"),
                ("1", "C1", "Quiz", "60", "2024-01-01"),
            ]
        ),
    )
    for expected_inserts, expected_updates in [(2, 2), (0, 0)]:
        table = enrollment_updates.open_enrollments(spark, str(tmp_path), raw)
        assert (
            enrollment_updates.append_requests(table, raw).count() == expected_inserts
        )
        assert (
            enrollment_updates.backfill_letter_grades(table, raw).count()
            == expected_updates
        )
    assert_rows_equal(
        table.read(),
        [
            (3, 1, "c1", "Fall", 2023, "B", "desk"),
            (7, 1, "c1", "Fall", 2024, "A", "Original"),
            (8, 1, "c1", "Summer", 2024, None, "Synthetic"),
            (9, 1, "c1", "Spring", 2024, "C", "Synthetic"),
        ],
    )


def test_late_grades_merge_incrementally_without_double_counting(
    spark, tmp_path, monkeypatch
):
    records = make_records(
        spark,
        students=[("1",)],
        courses=[("C1",)],
        enrollments=[
            ("1", "1", "C1", "Fall", "2024"),
            ("2", "1", "C1", "Spring", "2024"),
        ],
        grades=add_sequence_ids([("1", "C1", "Quiz", "50", "2024-09-01")]),
    )
    original_merge = StoredTable.merge

    def merge_batch(*lines):
        batch_df = make_df(
            spark,
            add_sequence_ids(("f", line) for line in lines),
            raw_schema("grade_file_lines"),
        )
        return [
            row[4:]
            for row in late_grades.run(
                spark, records, batch_df, str(tmp_path)
            ).collect()
        ]

    first_batch = (
        "5,1,c1,Quiz,50,2024-09-01",
        "6,1,C1,Quiz,51,2024-09-01",
        "7,1,C1,Quiz,80,2024-01-01",
        "8,1,C1,Quiz,0",
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(
            StoredTable,
            "merge",
            lambda table, rows: (crash if table.key else original_merge)(table, rows),
        )
        merge_batch(*first_batch)
    assert_rows_equal(
        merge_batch(*first_batch),
        [
            ("Fall", "update", 50.5, 2, 50.0, 1),
            ("Spring", "insert", 80.0, 1, None, None),
        ],
    )
    stored_files = set(tmp_path.rglob("*"))
    assert merge_batch(*first_batch) == [] and set(tmp_path.rglob("*")) == stored_files
    assert merge_batch(first_batch[1], "9,1,C1,Final,0,2024-12-01") == [
        ("Fall", "update", 33.67, 3, 50.5, 2)
    ]
    summary_df = late_grades.open_summary_table(spark, str(tmp_path)).read()
    assert_rows_equal(
        summary_df,
        [(1, "C1", 2024, 2, "Fall", 33.67, 3), (1, "C1", 2024, 1, "Spring", 80.0, 1)],
    )

    # Later batches must not read the raw tables or the partitions of other terms.
    records = None
    assert corrupt_other_term_partitions(tmp_path, 2024, "Spring") >= 3
    assert merge_batch("10,1,C1,Final,90,2024-04-30") == [
        ("Spring", "update", 85.0, 2, 80.0, 1)
    ]


def test_quarantined_rows_are_unchanged_and_not_duplicated(spark, tmp_path):
    grades = add_sequence_ids(
        [("S1", "", " quiz", "105", "tbd"), ("1", "C1", None, "50", "2024-01-01")]
    )
    raw = make_raw_tables(
        spark,
        grades=grades,
        attendance=add_sequence_ids([("1", " ", "2024-01-01", "Late")] * 2),
    )
    quarantine.run(spark, raw, tmp_path)
    assert quarantine.run(spark, raw, tmp_path).count() == 3
    quarantined_df = spark.read.parquet(str(tmp_path / "faulty_grades"))
    assert_rows_equal(
        quarantined_df, [(*grades[0], "no_student; no_course; bad_score; bad_date")]
    )
