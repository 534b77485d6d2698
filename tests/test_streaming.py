"""Tests that streaming output matches the batch queries regardless of micro-batch boundaries, stops and restarts."""

import os
import random
from dataclasses import replace
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rollbook import RawTables, Records
from rollbook.sources.stored import StoredTable
from rollbook.streaming import attendance, marks, risk, totals
from rollbook.streaming.arrivals import start_stream
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    add_sequence_ids,
    corrupt_other_term_partitions,
    fetch_duckdb_rows,
    write_tables,
)


def start_at_risk(streams, fixed, folder):
    return risk.start_at_risk_stream(
        streams["grades"],
        streams["attendance"],
        fixed.enrollments,
        fixed.students,
        folder,
    )


# Maps each stream name to the functions that start it and open its output table.
STREAMS = {
    "stream_clean_grades": (
        lambda streams, fixed, folder: marks.start_clean_grades_stream(
            streams["grades"], folder
        ),
        marks.clean_grades_table,
    ),
    "stream_attendance_summary": (
        lambda streams, fixed, folder: attendance.start_summary_stream(
            streams["attendance"], fixed.enrollments, folder
        ),
        attendance.summary_table,
    ),
    "stream_weekly_attendance": (
        lambda streams, fixed, folder: attendance.start_weekly_stream(
            streams["attendance"], folder
        ),
        attendance.weekly_table,
    ),
    "stream_at_risk_students": (start_at_risk, risk.at_risk_table),
}


def run_stream_to_completion(spark, start_query, data_dir, folder):
    streams = RawTables.follow_folder(spark, data_dir)
    static_records = Records.from_folder(spark, data_dir)
    start_query(streams, static_records, folder).awaitTermination()


@pytest.mark.parametrize(
    ("name", "merges_before_crash"),
    [
        ("stream_clean_grades", [1]),
        ("stream_attendance_summary", [1, 2]),
        ("stream_weekly_attendance", [1, 2]),
        ("stream_at_risk_students", [1, 2, 3]),
    ],
)
def test_output_is_unaffected_by_out_of_order_events_and_crashes(
    spark, tmp_path, monkeypatch, name, merges_before_crash
):
    start_query, open_table = STREAMS[name]
    data_dir = tmp_path / "raw"
    folder = str(tmp_path / "stream")
    tables = generate_edge_case_tables()
    events = {
        table_name: tables.pop(table_name) for table_name in ("grades", "attendance")
    }
    for rows in events.values():
        random.Random(9).shuffle(rows)
    original_merge = StoredTable.merge
    merge_results = []

    def crash_after_merge(*args):
        merge_results.append(original_merge(*args))
        if len(merge_results) >= merge_limit:
            raise OSError("made-up crash before the batch is committed")
        return merge_results[-1]

    # Trigger compaction on the same micro-batch that crashes.
    original_needs_snapshot = StoredTable._needs_snapshot
    monkeypatch.setattr(
        StoredTable,
        "_needs_snapshot",
        lambda self, version: original_needs_snapshot(
            replace(self, max_change_sets=2), version
        ),
    )
    write_tables(
        data_dir,
        **tables,
        **{table_name: rows[::2] for table_name, rows in events.items()},
    )
    run_stream_to_completion(spark, start_query, data_dir, folder)
    write_tables(
        data_dir, **{table_name: rows[1::2] for table_name, rows in events.items()}
    )
    for merge_limit in merges_before_crash:
        merge_results.clear()
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(StoredTable, "merge", crash_after_merge)
            run_stream_to_completion(spark, start_query, data_dir, folder)
    # The replayed micro-batch is followed by one that contains only duplicates.
    write_tables(
        data_dir, **{table_name: rows[:300] for table_name, rows in events.items()}
    )
    run_stream_to_completion(spark, start_query, data_dir, folder)

    assert Path(open_table(spark, folder).folder, "snapshots", "version=1").exists()
    assert_rows_equal(
        open_table(spark, folder).read(), fetch_duckdb_rows(name, data_dir)
    )


@pytest.mark.parametrize(
    ("name", "state_rows"),
    [("stream_clean_grades", 1), ("stream_weekly_attendance", 2)],
)
def test_state_excludes_invalid_rows_and_stores_one_attendance_row_per_enrollment(
    spark, tmp_path, name, state_rows
):
    days = [f"2024-09-{day:02}" for day in range(1, 31)]
    data_dir = write_tables(
        tmp_path / "raw",
        grades=add_sequence_ids(
            [
                ("1", "C1", "Quiz", "50", days[0]),
                *(("1", "C1", "Quiz", "101", day) for day in days),
            ]
        ),
        attendance=add_sequence_ids(
            product(["1", "2"], ["C1"], [*days, "tbd"], ["Present", "Absent", "Late"])
        ),
    )
    query = STREAMS[name][0](
        RawTables.follow_folder(spark, data_dir), None, str(tmp_path / "stream")
    )
    query.awaitTermination()
    assert query.recentProgress[0].stateOperators[0].numRowsUpdated == state_rows


@pytest.mark.parametrize(
    "name",
    [
        "stream_attendance_summary",
        "stream_weekly_attendance",
        "stream_at_risk_students",
    ],
)
def test_small_batch_reads_only_affected_term_partitions(
    spark, tmp_path, monkeypatch, name
):
    start_query, open_table = STREAMS[name]
    terms = [
        ("Spring", "2023", "2023-02-01"),
        ("Fall", "2023", "2023-09-01"),
        ("Fall", "2024", "2024-09-02"),
    ]
    data_dir = write_tables(
        tmp_path / "raw",
        students=[("1",)],
        courses=[("C1",)],
        enrollments=[
            (str(index), "1", "C1", term, year)
            for index, (term, year, _) in enumerate(terms)
        ],
        attendance=add_sequence_ids(("1", "C1", day, "Absent") for _, _, day in terms),
    )
    folder = tmp_path / "stream"
    monkeypatch.setattr(totals, "new_folder", lambda _: str(folder / "enrolled"))
    run_stream_to_completion(spark, start_query, data_dir, str(folder))
    write_tables(tmp_path / "raw", attendance=[(9, "1", "C1", "2024-09-03", "Present")])

    def start_with_other_terms_corrupted(*args):
        input_tables = ("enrolled", "enrollment_totals", "counted_days")
        assert (
            sum(
                corrupt_other_term_partitions(folder / table_name, 2024, "Fall")
                for table_name in input_tables
            )
            >= 2
        )
        return start_stream(*args)

    for module in (totals, attendance):
        monkeypatch.setattr(module, "start_stream", start_with_other_terms_corrupted)
    run_stream_to_completion(spark, start_query, data_dir, str(folder))
    assert_rows_equal(
        open_table(spark, str(folder)).read(), fetch_duckdb_rows(name, data_dir)
    )


def test_running_stream_ingests_files_regardless_of_age(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "raw", grades=[(1, "1", "C1", "Quiz", "50", "2024-12-01")]
    )
    write_tables(
        tmp_path / "archive", grades=[(2, "1", "C1", "Quiz", "60", "2001-01-01")]
    )
    archived_file = next((tmp_path / "archive" / "grades.parquet").iterdir())
    os.utime(archived_file, (10**9, 10**9))

    query = marks.start_clean_grades_stream(
        RawTables.follow_folder(spark, data_dir)["grades"],
        tmp_path / "live",
        "1 second",
    )
    try:
        query.processAllAvailable()
        os.link(archived_file, tmp_path / "raw" / "grades.parquet" / "archived.parquet")
        # The first call may return based on a file listing taken just before the file appeared.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        marks.clean_grades_table(spark, tmp_path / "live").read().select("score"),
        [(50.0,), (60.0,)],
    )


def test_recovered_student_is_deleted_from_at_risk_table(spark, tmp_path):
    data_dir = tmp_path / "raw"
    folder = str(tmp_path / "stream")

    def ingest_and_read_at_risk(**tables):
        run_stream_to_completion(
            spark, start_at_risk, write_tables(data_dir, **tables), folder
        )
        return (
            risk.at_risk_table(spark, folder)
            .read()
            .select("student_id", "risk_reasons")
        )

    initial_df = ingest_and_read_at_risk(
        students=[("1",), ("2",)],
        courses=[("C1",)],
        enrollments=[
            ("1", "1", "C1", "Fall", "2024"),
            ("2", "2", "C1", "Fall", "2024"),
        ],
        grades=add_sequence_ids([("1", "C1", "Quiz", "50", "2024-12-01")]),
        attendance=add_sequence_ids([("2", "C1", "2024-12-01", "Absent")]),
    )
    assert_rows_equal(initial_df, [(1, "Low average score"), (2, "Low attendance")])
    assert_rows_equal(
        ingest_and_read_at_risk(grades=[(2, "1", "C1", "Quiz", "70", "2024-07-01")]),
        [(2, "Low attendance")],
    )
    # No tombstone is needed for a student who is not in the table.
    assert_rows_equal(
        ingest_and_read_at_risk(grades=[(3, "1", "C1", "Quiz", "90", "2024-07-02")]),
        [(2, "Low attendance")],
    )
    assert (
        spark.read.parquet(f"{folder}/at_risk_students/changes/version=2").count() == 0
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
