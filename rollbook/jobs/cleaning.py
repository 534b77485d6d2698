"""Cleaning job: read five raw CSV datasets and write eight cleaned CSV datasets."""

from collections import ChainMap
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.jobs.stages import (
    check_inputs,
    build_count_report,
    csv_dataset_path,
    run_concurrently,
    writing,
)
from rollbook.operators.rows import observe_metrics, select_columns
from rollbook.plans import enrollments, events, registers, summaries
from rollbook.plans.quality import count_event_occurrences
from rollbook.sources.csv_folders import write_folder
from rollbook.sources.raw import RawTables, csv_path
from rollbook.sources.schemas import CORE_TABLES
from rollbook.sources.scratch import materialize, materialize_measured, temporary_folder

MASTER = "student_performance_master"
DATASETS = (*CORE_TABLES, "grade_summary", "attendance_summary", MASTER)

_REGISTRY_CLEANERS = {
    "students": registers.clean_students,
    "courses": registers.clean_courses,
    "enrollments": enrollments.unique_enrollments,
}
_EVENT_CLEANERS = {
    "grades": (events.GRADES_SPEC, events.as_clean_grades),
    "attendance": (events.ATTENDANCE_SPEC, events.as_clean_attendance),
}


def input_paths(raw_dir: str) -> list[str]:
    """Return the paths of the raw input datasets."""
    return [csv_path(raw_dir, table) for table in CORE_TABLES]


def output_paths(cleaned_dir: str) -> list[str]:
    """Return the paths of the cleaned output datasets."""
    return [csv_dataset_path(cleaned_dir, dataset) for dataset in DATASETS]


def run(
    spark: SparkSession,
    raw_dir: str,
    cleaned_dir: str,
    multiline: bool = True,
    compressed: bool = False,
) -> DataFrame:
    """Clean a raw dataset and return the input and output record counts.

    Args:
        raw_dir: Directory containing ``students.csv`` and the other four datasets, each a file or a directory.
        cleaned_dir: Output directory, with one ``<dataset>_csv`` per cleaned table. Existing output is overwritten.
        multiline: See ``csv_folders.read_text_columns``.
        compressed: See ``csv_folders.write_folder``.
    """
    check_inputs(spark, raw_dir, input_paths(raw_dir))
    source = RawTables.from_csv(spark, raw_dir, multiline=multiline)
    raw = run_concurrently(
        spark, {table: partial(source.__getitem__, table) for table in CORE_TABLES}
    )
    with writing(spark, cleaned_dir, output_paths(cleaned_dir)), temporary_folder(
        spark
    ) as scratch:
        staged = run_concurrently(
            spark,
            {
                table: partial(_clean_table, table, raw[table], scratch)
                for table in CORE_TABLES
            },
        )
        cleaned_tables = {table: df for table, (df, _) in staged.items()}
        output_counts = _write_all(
            spark, cleaned_tables, cleaned_dir, scratch, compressed
        )
    return build_count_report(
        spark,
        raw={table: count for table, (_, count) in staged.items()},
        cleaned=output_counts,
    )


def _clean_table(table: str, raw: DataFrame, scratch: str) -> tuple[DataFrame, int]:
    """Materialize a cleaned, typed copy of a raw table in ``scratch`` and return it with the raw record count.

    Events are sorted by student and course to improve compression and partial aggregation before the shuffle.
    """
    if table in _REGISTRY_CLEANERS:
        parsed_df, metrics = materialize_measured(raw, scratch, records=F.count("*"))
        return (
            materialize(_REGISTRY_CLEANERS[table](parsed_df), scratch),
            metrics["records"],
        )
    spec, clean_events = _EVENT_CLEANERS[table]
    event_counts_df = select_columns(
        count_event_occurrences(spec, raw), *spec.identity, "copy_count"
    )
    distinct_df, metrics = observe_metrics(
        event_counts_df, records=F.zeroifnull(F.sum("copy_count"))
    )
    cleaned_df = clean_events(distinct_df.dropna(subset=events.STUDENT_COURSE_KEY))
    return (
        materialize(
            cleaned_df.sortWithinPartitions(*events.STUDENT_COURSE_KEY), scratch
        ),
        metrics.get["records"],
    )


def _write_all(
    spark: SparkSession,
    tidy: dict[str, DataFrame],
    folder: str,
    scratch: str,
    compressed: bool,
) -> dict[str, int]:
    write_table = partial(write_folder, compressed=compressed)

    def write_tables(tables: dict[str, DataFrame]) -> dict[str, int]:
        writers = {
            name: partial(write_table, df, csv_dataset_path(folder, name))
            for name, df in tables.items()
        }
        return run_concurrently(spark, writers)

    independent_tables = {
        table: df for table, df in tidy.items() if table != "enrollments"
    }
    steps = {
        "finished": lambda: write_tables(independent_tables),
        "joined": lambda: write_tables(_build_joined_tables(tidy, scratch)),
    }
    counts = ChainMap(*run_concurrently(spark, steps).values())
    return {dataset: counts[dataset] for dataset in DATASETS}


def _build_joined_tables(
    tidy: dict[str, DataFrame], scratch: str
) -> dict[str, DataFrame]:
    """Build the four tables that depend on multiple inputs, reusing a single join of enrollments and events."""
    results_df = summaries.build_enrollment_results(
        tidy["enrollments"],
        summaries.aggregate_grades(tidy["grades"]),
        summaries.aggregate_attendance(tidy["attendance"]),
    )
    valid_df = materialize(
        registers.filter_known_references(
            results_df, tidy["students"], tidy["courses"]
        ),
        scratch,
    )
    return {
        "enrollments": select_columns(valid_df, *tidy["enrollments"].columns),
        "grade_summary": select_columns(
            valid_df, *summaries.SUMMARY_KEY, *summaries.GRADE_MEASURES
        ).dropna(),
        "attendance_summary": select_columns(
            valid_df, *summaries.SUMMARY_KEY, *summaries.ATTENDANCE_MEASURES
        ).dropna(),
        MASTER: summaries.build_master_table(
            valid_df, tidy["students"], tidy["courses"]
        ),
    }
