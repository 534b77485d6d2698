"""Tests for repartitioned aggregation of tables too large for one task. All data is synthetic."""

import pytest
from pyspark.sql import functions as F

from rollbook import RawTables
from rollbook.jobs import cleaning, publishing
from rollbook.operators import sizing
from rollbook.queries import catalog
from rollbook.sources import csv_folders
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    add_sequence_ids,
    fetch_duckdb_rows,
    write_tables,
)

PARTITION_SIZE = 200


@pytest.fixture(autouse=True)
def small_portions(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", PARTITION_SIZE)


@pytest.fixture(scope="module", params=[0, 30], ids=["even", "hot"])
def events_dir(request, tmp_path_factory) -> str:
    """Write edge-case rows plus enough events for several partitions, with or without skew on one student."""
    tables = generate_edge_case_tables()
    students = [*map(str, range(1, 60)), None, "2", *["1"] * request.param]
    event_keys = [
        (student, "C1", f"2024-02-{day:02}")
        for day in range(1, 9)
        for student in students
    ]
    grade_rows = [
        (student, course, "Quiz", day[-2:], day) for student, course, day in event_keys
    ]
    attendance_rows = [(*key, "Present") for key in event_keys] + [
        (*key, "absent") for key in event_keys[::7]
    ]
    tables["grades"] += add_sequence_ids(grade_rows, start=10**15)
    tables["attendance"] += add_sequence_ids(attendance_rows, start=10**15)
    return write_tables(tmp_path_factory.mktemp("events"), **tables)


def check_repartitioned_query(
    spark, query_name: str, data_dir: str, capsys, tables: int = 1
) -> None:
    """Assert that the plan has one repartition per event table and the result matches the reference SQL."""
    result_df = catalog()[query_name](spark, data_dir)
    result_df.explain()
    assert capsys.readouterr().out.count("REPARTITION_BY_NUM") == tables
    assert_rows_equal(result_df, fetch_duckdb_rows(query_name, data_dir))


@pytest.mark.parametrize("size", [4_000, 16_000])
def test_partition_size_stays_bounded_as_input_grows(spark, size):
    grouped_df = sizing.aggregate_in_partitions(
        spark.range(size), lambda df: df, ["id"], ["id"]
    )
    partition_sizes = [
        count
        for _, count in grouped_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == size and max(partition_sizes) < 1.5 * PARTITION_SIZE


def test_skewed_key_is_aggregated_exactly_and_separately_from_other_keys(spark):
    def select_skewed_keys(df):
        return df.selectExpr("if(id < 3000, NULL, id) AS owner", "id % 1000 AS item")

    grouped_df = sizing.aggregate_in_partitions(
        spark.range(4000),
        select_skewed_keys,
        ["owner", "item"],
        ["owner"],
        copies=F.count("*"),
    )
    assert_rows_equal(
        grouped_df,
        [(None, item, 3) for item in range(1000)]
        + [(3000 + item, item, 1) for item in range(1000)],
    )
    partition_counts = (
        grouped_df.groupBy(F.spark_partition_id())
        .agg(F.count("owner"), F.count("*"))
        .collect()
    )
    assert all(
        non_null_count in (0, total) for _, non_null_count, total in partition_counts
    )


def test_cleaning_job_output_is_unchanged_by_repartitioning(
    spark, events_dir, tmp_path
):
    publishing.export_raw_tables(
        spark,
        RawTables.from_folder(spark, events_dir),
        tmp_path / "raw",
        compressed=True,
    )
    counts = cleaning.run(
        spark, tmp_path / "raw", tmp_path / "cleaned", compressed=True
    )
    assert_rows_equal(counts, fetch_duckdb_rows("preprocess_job", events_dir))
    for name in ("clean_grades", "clean_attendance", cleaning.MASTER):
        expected = [
            [None if value == "" else value for value in row]
            for row in fetch_duckdb_rows(name, events_dir)
        ]
        folder = tmp_path / "cleaned" / f"{name.removeprefix('clean_')}_csv"
        assert_rows_equal(csv_folders.read_typed(spark, folder), expected)


def test_reject_counts_repartition_large_inputs(spark, events_dir, capsys):
    check_repartitioned_query(
        spark, "cleaning_reject_counts", events_dir, capsys, tables=3
    )


@pytest.mark.parametrize(
    "name", ["clean_attendance", "clean_grades", "student_performance_master"]
)
def test_deduplication_repartitions_large_inputs(spark, events_dir, capsys, name):
    check_repartitioned_query(spark, name, events_dir, capsys)


def test_duplicate_detection_repartitions_large_inputs(spark, events_dir, capsys):
    check_repartitioned_query(spark, "duplicate_events", events_dir, capsys, tables=2)


def test_attendance_conflict_detection_repartitions_large_inputs(
    spark, events_dir, capsys
):
    check_repartitioned_query(spark, "contradictory_roll_calls", events_dir, capsys)


def test_duplicate_detection_caps_partition_count_to_avoid_buffering_large_splits(
    spark, tmp_path, capsys
):
    students = [*range(220 * PARTITION_SIZE), *range(0, 220 * PARTITION_SIZE, 1000)]
    data_dir = write_tables(
        tmp_path,
        attendance=add_sequence_ids(
            (str(n), "C1", "2024-02-01", "Present") for n in students
        ),
    )
    duplicates_df = catalog()["duplicate_events"](spark, data_dir)
    duplicates_df.explain()
    assert ", 200), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert_rows_equal(duplicates_df, fetch_duckdb_rows("duplicate_events", data_dir))


def test_partition_count_is_not_capped_for_small_splits(spark):
    input_df = spark.range(220 * PARTITION_SIZE, numPartitions=70)
    assert (
        sizing.aggregate_in_partitions(
            input_df, lambda df: df, ["id"], ["id"]
        ).rdd.getNumPartitions()
        == 220
    )


@pytest.mark.parametrize("repeats", [1, PARTITION_SIZE], ids=["even", "hot"])
def test_reject_counts_repartition_large_enrollment_tables(
    spark, tmp_path, capsys, repeats
):
    enrollment_ids = [*map(str, range(3 * PARTITION_SIZE)), *["7", None] * repeats]
    data_dir = write_tables(
        tmp_path,
        students=[(str(student),) for student in range(90)],
        courses=[("C0",), ("C1",)],
        enrollments=[
            (
                enrollment_id,
                str(index % 100),
                f"C{index % 3}",
                "Spring",
                "2024" if index % 11 else "24",
            )
            for index, enrollment_id in enumerate(enrollment_ids)
        ],
    )
    check_repartitioned_query(spark, "cleaning_reject_counts", data_dir, capsys)
