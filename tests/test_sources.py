"""Tests for CSV I/O, grade line parsing, stored tables and scratch storage. All data is synthetic."""

import csv
import itertools
import random
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rollbook import RawTables
from rollbook.sources import csv_folders, csv_records, deliveries, files, scratch
from rollbook.sources.schemas import CSV_HEADERS, raw_schema
from rollbook.sources.stored import StoredTable
from tests.support import assert_rows_equal, make_df, add_sequence_ids, settings


def test_csv_round_trip_preserves_values_and_types(spark, tmp_path):
    strings = [
        "a,b",
        'say "hi"',
        '"',
        '""',
        "two\nlines",
        "a\r\nb",
        "a\rb",
        "\n",
        " pad ",
        "\t",
        "b\\",
        '\\"',
        "#",
        "澪é",
    ]
    strings += [
        "major",
        "\0",
        "a\0b",
        "\ufeffa",
        "a\x85\u2028b",
        "null",
        "x" * 100_000,
        None,
    ]
    rows = [
        (text, 2**63 - 1 - index, 1e-5 / 3, date(1500, 3, 1))
        for index, text in enumerate(strings)
    ] + [(None,) * 4]
    df = make_df(
        spark, rows, "major string, student_id bigint, gpa double, date_of_birth date"
    )
    csv_folders.write_folder(df.limit(2), tmp_path / "out")
    assert csv_folders.write_folder(
        df.repartition(3), tmp_path / "out", rows_per_file=4
    ) == len(rows)
    loaded_df = csv_folders.read_typed(spark, tmp_path / "out")
    assert loaded_df.dtypes == df.dtypes
    assert_rows_equal(loaded_df, rows)


def test_write_refuses_to_overwrite_non_spark_files(spark, tmp_path):
    existing_file = tmp_path / "students.csv"
    existing_file.write_text("StudentID\n1\n")
    for path in (tmp_path, existing_file):
        with pytest.raises(FileExistsError, match="students.csv"):
            csv_folders.write_folder(spark.range(1), path)
    assert existing_file.exists()


def test_unparseable_values_are_read_as_null(spark, tmp_path):
    (tmp_path / "part.csv").write_text(
        "year,gpa,event_date,risk_low_score\n99999999999,high,2023-02-30,maybe\n"
    )
    assert_rows_equal(csv_folders.read_typed(spark, tmp_path), [(None,) * 4])


@pytest.mark.parametrize("size", [0, 3000])
def test_report_is_sorted_in_parallel_and_merged_into_one_file(
    spark, tmp_path, monkeypatch, size
):
    original_join_parts = files.join_parts
    part_files = []

    def spy_join_parts(spark, header, folder, path):
        part_files.extend(files.list_part_files(spark, folder))
        original_join_parts(spark, header, folder, path)

    monkeypatch.setattr(files, "join_parts", spy_join_parts)
    csv_folders.write_folder(spark.range(9), tmp_path)
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 12,
        },
    ):
        assert (
            csv_folders.write_sorted(
                spark.range(size).repartition(5), [F.desc("id")], tmp_path
            )
            == size
        )
    (report_path,) = tmp_path.glob("*.csv")
    assert report_path.read_text().split() == ["id", *map(str, reversed(range(size)))]
    assert len(part_files) == 12 or not size


def test_reads_all_non_hidden_files_in_folder(spark, tmp_path):
    for year, name in enumerate(["a.csv", "B.CSV", "part-00002", "_notes", ".backup"]):
        (tmp_path / name).write_text(f"year\n{year}\n")
    assert_rows_equal(csv_folders.read_typed(spark, tmp_path), [(0,), (1,), (2,)])


def write_malformed_grades(folder: Path, assignment_types: list[str]) -> list[tuple]:
    """Write 1,000 grade rows with mixed line endings and an unclosed quote in the 11th. Return the valid rows."""
    rng = random.Random(5)
    rows = [
        (grade_id, "1", "C1", rng.choice(assignment_types), "50", "2024-01-05")
        for grade_id in range(1000)
    ]
    with (folder / "grades.csv").open("w", newline="", encoding="utf-8-sig") as file:
        file.write(",".join(CSV_HEADERS["grades"]) + "\n")
        for row in rows:
            if row[0] == 10:
                file.write('10,1,C1,"Quiz,50,2024-01-05\n\n')
            else:
                csv.writer(
                    file, lineterminator="\n" if row[0] < 500 else "\r\n"
                ).writerow(row)
    return rows[:10] + rows[11:]


SINGLE_LINE_ASSIGNMENT_TYPES = ["Quiz", 'Quiz, "oral"']
MULTILINE_ASSIGNMENT_TYPES = [
    *SINGLE_LINE_ASSIGNMENT_TYPES,
    "two\nlines",
    "a\r\n\nb,c\r",
    "\n",
    '"\n"',
    ",\n,",
]


@pytest.mark.parametrize(
    "kinds", [["Quiz"], SINGLE_LINE_ASSIGNMENT_TYPES, MULTILINE_ASSIGNMENT_TYPES]
)
def test_file_is_read_in_parallel_and_malformed_line_affects_only_one_row(
    spark, tmp_path, kinds
):
    valid_rows = write_malformed_grades(tmp_path, kinds)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
        grades_df = RawTables.from_folder(spark, tmp_path)["grades"]
        assert (
            grades_df.select(F.spark_partition_id()).distinct().count() > 4
            and grades_df.count() == 1000
        )
        assert_rows_equal(grades_df.dropna(), valid_rows)


def test_quoted_field_can_contain_any_number_of_line_breaks(spark, tmp_path):
    long_text = "line\n" * 100_000
    rows = [
        ("1", long_text, "x"),
        ("2", f'{long_text}say "hi",\r\n{long_text}', "two\nlines"),
        ("3", "short", "y"),
    ]
    for name, terminator in {"lf": "\n", "crlf": "\r\n", "cr": "\r"}.items():
        with (tmp_path / f"{name}.csv").open("w", newline="") as file:
            csv.writer(
                file, lineterminator=terminator, quoting=csv.QUOTE_ALL
            ).writerows([("id", "note", "more"), *rows])
    loaded_df = csv_folders.read_text_columns(spark, tmp_path)
    assert loaded_df.count() == 9
    assert_rows_equal(loaded_df, rows * 3)


def test_distant_malformed_lines_do_not_form_a_multiline_record(spark):
    overrides = {
        0: '1,"open',
        100_000: 'too",many,fields',
        100_001: '2,"open',
        150_000: '3,"b",c',
        200_001: 'shut",c',
    }
    value = F.coalesce(
        *(F.when(F.col("id") == index, text) for index, text in overrides.items()),
        F.lit("a,b,c"),
    )
    lines_df = spark.range(200_002).select(
        F.lit("f").alias("file"), F.col("id").alias("number"), value.alias("value")
    )
    assert csv_records._find_multiline_spans(lines_df, 3).count() == 0


@pytest.mark.parametrize(
    ("multiline", "kinds"),
    [(True, MULTILINE_ASSIGNMENT_TYPES), (False, SINGLE_LINE_ASSIGNMENT_TYPES)],
)
def test_csv_stream_reads_all_valid_rows(spark, tmp_path, multiline, kinds):
    valid_rows = write_malformed_grades(tmp_path, kinds)
    streamed_rows = []
    grades_df = RawTables.follow_folder(spark, tmp_path, multiline=multiline)[
        "grades"
    ].dropna()
    writer = grades_df.writeStream.foreachBatch(
        lambda batch_df, _: streamed_rows.extend(batch_df.collect())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert_rows_equal(streamed_rows, valid_rows)


@pytest.mark.parametrize(
    "open_folder", [RawTables.from_folder, RawTables.follow_folder]
)
def test_missing_parquet_column_is_named_in_error(spark, tmp_path, open_folder):
    schema = "StudentID string, courseid string, assignmenttype string, score string, Date string"
    make_df(spark, [("1", "C1")], schema).write.partitionBy("courseid").parquet(
        str(tmp_path / "grades.parquet")
    )
    with pytest.raises(ValueError, match="grades.parquet lacks the columns eventdate$"):
        open_folder(spark, tmp_path)["grades"]


@pytest.mark.parametrize("multiline", [True, False])
def test_raw_columns_are_resolved_by_header_name(spark, tmp_path, multiline):
    content = "\ufeffDate,extra,STUDENTID,CourseID,AttendanceStatus\r\n2024-01-05,x, 7 ,,Present\r\n"
    (tmp_path / "attendance.csv").write_bytes(content.encode())
    raw = RawTables.from_csv(spark, tmp_path, multiline=multiline)
    assert_rows_equal(raw["attendance"], [(None, " 7 ", None, "2024-01-05", "Present")])


def split_by_hand(line: str) -> list[str] | None:
    """Parse a CSV line into fields with a reference state machine. Return None if the quoting is malformed."""
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (char == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += char
            state = "quoted" if state in ("quoted", "closed") else "plain"
    return None if state == "quoted" else fields


def test_parse_grade_lines_matches_reference_parser(spark):
    suffixes = [
        "".join(chars)
        for size in range(7)
        for chars in itertools.product('a,"', repeat=size)
    ]
    lines = [f"1,2,3,4,{suffix}" for suffix in suffixes]
    lines += ["a\\,\t, b ,c\nd,\r,\n", '"' + 'x""' * 50_000 + '"', "," * 9999]
    skipped_lines = [
        None,
        "",
        "   ",
        "GradeID,StudentID,CourseID,AssignmentType,Score,Date",
    ]
    expected = []
    for line_number, fields in enumerate(map(split_by_hand, lines), 1):
        status = (
            "broken"
            if fields is None
            else "ok" if len(fields) == 6 else "short" if len(fields) < 6 else "long"
        )
        expected.append(
            (
                line_number,
                "f",
                *(field or None for field in [*(fields or []), *[""] * 6][:6]),
                status,
            )
        )
    lines_df = make_df(
        spark,
        add_sequence_ids(("f", line) for line in lines + skipped_lines),
        raw_schema("grade_file_lines"),
    )
    assert_rows_equal(deliveries.parse_grade_lines(lines_df), expected)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path), "id int, name string", ["id"])


def make_changes_df(table, *rows):
    return make_df(table.spark, rows, "id int, name string, deleted boolean")


@pytest.mark.parametrize("max_change_sets", [2, 50])
def test_stored_table_applies_upserts_and_deletes_in_order(table, max_change_sets):
    table = replace(table, max_change_sets=max_change_sets)
    assert not table.exists() and table.read().columns == ["id", "name"]
    table.replace(make_changes_df(table, (1, "a"), (2, "b"), (3, "c")))
    table.merge(make_changes_df(table, (1, "A"), (2, None, True), (4, "d")))
    table.merge(make_changes_df(table, (1, None), (4, None, True)))
    table.merge(make_changes_df(table, (2, "back")))
    assert_rows_equal(table.read(), [(1, None), (2, "back"), (3, "c")])
    assert_rows_equal(table.read(before=2), [(1, "A"), (3, "c"), (4, "d")])


def test_uncommitted_write_is_ignored_then_overwritten(table):
    table.replace(make_changes_df(table, (1, "a")))
    table.merge(make_changes_df(table, (2, "half written")))
    next(Path(table.folder).glob("changes/*/_SUCCESS")).unlink()
    assert_rows_equal(table.read(), [(1, "a")])
    table.merge(make_changes_df(table, (3, "c")))
    assert_rows_equal(table.read(), [(1, "a"), (3, "c")])


def test_only_the_latest_version_can_be_replayed(table):
    table = replace(table, key=())
    for version in (0, 1, 1):
        table.merge(make_changes_df(table, (version, "x")), version)
    assert_rows_equal(table.read(), [(0, "x"), (1, "x")])
    with pytest.raises(ValueError, match="at version 1"):
        table.merge(make_changes_df(table, (0, "x")), 0)


def test_table_without_key_is_compacted(table, monkeypatch):
    table = replace(table, key=(), max_change_sets=3)
    original_exists = files.exists
    checked_dirs = set()
    for version in range(7):
        table.merge(make_changes_df(table, (version, "x")))
    monkeypatch.setattr(
        files,
        "exists",
        lambda spark, path: checked_dirs.add(Path(path).parent.name)
        or original_exists(spark, path),
    )
    assert_rows_equal(table.read(), [(version, "x") for version in range(7)])
    assert checked_dirs == {"version=5", "version=6"}


def test_checkpointer_retains_only_latest_iteration(spark):
    checkpointer = scratch.IterationCheckpointer()
    first_df, _ = checkpointer.store(spark.range(3), rows=F.count("*"))
    first_checkpoint_file = first_df.inputFiles()[0]
    second_df, _ = checkpointer.store(first_df.filter("id > 0"), rows=F.count("*"))
    assert second_df.count() == 2 and not files.exists(spark, first_checkpoint_file)


def test_temporary_folder_is_created_in_checkpoint_dir_and_cleaned_up(spark):
    with scratch.temporary_folder(spark) as folder:
        assert Path(folder).parent == Path(spark.conf.get("spark.checkpoint.dir"))
        assert scratch.materialize(spark.range(3), folder).count() == 3
    assert not Path(folder).exists() and Path(folder).parent.exists()


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster_session)
