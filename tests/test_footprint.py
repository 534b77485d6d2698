"""Tests for the disk usage of job runs. All test data is synthetic."""

import gzip
from pathlib import Path

import pytest

from rollbook.jobs import cleaning
from rollbook.queries import catalog
from rollbook.sources import csv_folders, scratch
from rollbook.sources.schemas import CORE_TABLES
from tests.support import (
    assert_rows_equal,
    make_df,
    add_sequence_ids,
    fetch_duckdb_rows,
    write_tables,
)

EXPORTED_FILES = {f"{table}.csv" for table in CORE_TABLES}
CLEANED_FOLDERS = {f"{dataset}_csv" for dataset in cleaning.DATASETS}


@pytest.fixture(scope="module")
def college_dir(tmp_path_factory) -> str:
    students = [str(number) for number in range(1, 21)]
    days = [f"2024-02-{day:02}" for day in range(1, 11)]
    return write_tables(
        tmp_path_factory.mktemp("college"),
        students=[
            (student, 'Ann "Jo"', "Two\nLines", "Female", "2001-01-05", "Art", "3")
            for student in students
        ],
        courses=[("C1", "Tides", "Art", "3", "Bo")],
        enrollments=[
            (student, student, "C1", "Spring", "2024") for student in students
        ],
        grades=add_sequence_ids(
            (student, "C1", "Quiz", student, day)
            for day in days
            for student in students
        ),
        attendance=add_sequence_ids(
            (student, "C1", day, "Present") for day in days * 2 for student in students
        ),
    )


def check_and_list_compressed_folders(
    spark, query_name: str, data_dir: str
) -> set[str]:
    """Check a query against DuckDB and return the names of its scratch folders whose part files are all gzipped CSV."""
    checkpoint_dir = Path(scratch.get_checkpoint_dir(spark).removeprefix("file:"))
    existing_dirs = set(checkpoint_dir.iterdir())
    assert_rows_equal(
        catalog()[query_name](spark, data_dir), fetch_duckdb_rows(query_name, data_dir)
    )
    part_files = [
        path
        for folder in set(checkpoint_dir.iterdir()) - existing_dirs
        for path in folder.rglob("part-*")
    ]
    uncompressed_dirs = {
        path.parent for path in part_files if not path.name.endswith(".csv.gz")
    }
    return {
        path.parent.name for path in part_files if path.parent not in uncompressed_dirs
    }


def test_compressed_write_splits_into_gzip_files_and_round_trips(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_folders, "_ROWS_PER_COMPRESSED_FILE", 4)
    rows = add_sequence_ids(
        (text,)
        for text in [
            "a,b",
            'say "hi"',
            "two\nlines",
            "a\r\nb",
            " pad ",
            "澪é",
            "x" * 9999,
            None,
        ]
    )
    df = make_df(spark, rows, "student_id bigint, major string").coalesce(1)
    csv_folders.write_folder(df, tmp_path)
    assert csv_folders.write_folder(df, tmp_path, compressed=True) == len(rows)
    parts = [path.read_bytes() for path in tmp_path.glob("part-*")]
    assert [gzip.decompress(part).splitlines()[0] for part in parts] == [
        b"student_id,major"
    ] * 2
    assert sum(map(len, parts)) < 1000
    assert_rows_equal(csv_folders.read_typed(spark, tmp_path), rows)


def test_transcripts_job_reads_compressed_tables(spark, college_dir):
    assert (
        check_and_list_compressed_folders(spark, "student_transcripts_job", college_dir)
        == EXPORTED_FILES | CLEANED_FOLDERS
    )


def test_cleaning_job_reads_and_writes_compressed_tables(spark, college_dir):
    assert (
        check_and_list_compressed_folders(spark, "preprocess_job", college_dir)
        == EXPORTED_FILES | CLEANED_FOLDERS
    )


def test_publishing_job_reads_compressed_base_data(spark, college_dir):
    assert check_and_list_compressed_folders(
        spark, "expand_raw_dataset_job", college_dir
    ) == EXPORTED_FILES | {"enrollment_requests.csv"}
