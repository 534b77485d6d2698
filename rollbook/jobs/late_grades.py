"""Incrementally merge late-arriving grades into a stored grade summary.

A rounded mean cannot be updated incrementally, and an incoming grade may duplicate one already counted.
The deduplicated grades and the enrollments are therefore stored alongside the summary, all partitioned by term.
Each batch reads only the affected partitions, appends the new grades, and re-aggregates the affected enrollments.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.jobs.stages import run_concurrently
from rollbook.operators.joins import join_dimension
from rollbook.operators.rows import select_columns
from rollbook.plans import summaries
from rollbook.plans.enrollments import ENROLLMENT_KEY, KEY_SCHEMA, TERM_KEY
from rollbook.plans.events import GRADES_SPEC
from rollbook.plans.records import Records
from rollbook.sources import files
from rollbook.sources.deliveries import extract_raw_grades
from rollbook.sources.scratch import materialize, materialize_measured, temporary_folder
from rollbook.sources.stored import StoredTable, build_partition_filter

_MARKS_SCHEMA = f"{KEY_SCHEMA}, spelling string, score double"


def open_summary_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Open the grade summary table that ``run`` maintains in ``output_dir``."""
    schema = (
        "student_id bigint, course_id string, year int, semester int, term_name string, "
        "average_score double, assessment_count bigint"
    )
    return StoredTable(
        spark, files.join(output_dir, "grade_summary"), schema, ENROLLMENT_KEY, TERM_KEY
    )


def run(
    spark: SparkSession, records: Records, lines_df: DataFrame, output_dir: str
) -> DataFrame:
    """Merge a batch of grades and return the upserted summary rows with their previous values.

    The job is idempotent: a retry never double-counts a grade, and replaying a merged batch writes nothing.

    Args:
        records: The base dataset, read only for the initial load.
        lines_df: The incoming lines, with the schema of the raw table ``grade_file_lines``.
        output_dir: Directory containing the summary, the enrollments, and all grades loaded so far.
    """
    summary_table = open_summary_table(spark, output_dir)
    grades_table = StoredTable(
        spark, files.join(output_dir, "marks"), _MARKS_SCHEMA, (), TERM_KEY
    )
    enrollments_table = StoredTable(
        spark, files.join(output_dir, "enrollments"), KEY_SCHEMA, (), TERM_KEY
    )
    if not summary_table.exists():
        steps = {
            "marks": partial(
                grades_table.replace, _distinct_marks(records.raw["grades"])
            ),
            "enrollments": partial(
                enrollments_table.replace, records.enrollments.select(ENROLLMENT_KEY)
            ),
        }
        run_concurrently(spark, steps)
        summary_table.replace(
            summaries.filter_enrolled(
                summaries.aggregate_grades(grades_table.read()),
                enrollments_table.read(),
            )
        )

    with temporary_folder(spark) as scratch:
        batch_df = materialize(_distinct_marks(extract_raw_grades(lines_df)), scratch)
        partition_filter = build_partition_filter(batch_df, TERM_KEY)
        keys_df = batch_df.select(ENROLLMENT_KEY).distinct()

        def read_affected_rows(table: StoredTable) -> DataFrame:
            return join_dimension(
                table.read(within=partition_filter),
                keys_df,
                ENROLLMENT_KEY,
                "left_semi",
            )

        existing_df = materialize(read_affected_rows(grades_table), scratch)
        inserted_df = _merge_if_nonempty(
            grades_table,
            batch_df.join(existing_df, [*ENROLLMENT_KEY, "spelling"], "left_anti"),
            scratch,
        )
        recomputed_df = summaries.filter_enrolled(
            summaries.aggregate_grades(existing_df.unionByName(inserted_df)),
            read_affected_rows(enrollments_table),
        )
        return _merge_if_nonempty(
            summary_table,
            _detect_changes(recomputed_df, read_affected_rows(summary_table)),
            scratch,
        )


def _distinct_marks(raw_grades_df: DataFrame) -> DataFrame:
    valid_df = GRADES_SPEC.valid_rows(raw_grades_df)
    return select_columns(
        valid_df, *ENROLLMENT_KEY, spelling=GRADES_SPEC.spelling(), score=F.col("value")
    ).distinct()


def _merge_if_nonempty(table: StoredTable, rows: DataFrame, scratch: str) -> DataFrame:
    staged_df, metrics = materialize_measured(rows, scratch, rows=F.count("*"))
    return table.merge(staged_df) if metrics["rows"] else staged_df.limit(0)


def _detect_changes(recomputed_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    previous_columns = {
        "average_score": "previous_score",
        "assessment_count": "previous_count",
    }
    joined_df = recomputed_df.join(
        existing_df.drop("semester").withColumnsRenamed(previous_columns),
        ENROLLMENT_KEY,
        "left",
    )
    return joined_df.filter(
        F.col("assessment_count") != F.zeroifnull("previous_count")
    ).select(
        *summaries.SUMMARY_KEY,
        F.when(F.isnull("previous_count"), "insert")
        .otherwise("update")
        .alias("action"),
        *summaries.GRADE_MEASURES,
        *previous_columns.values(),
    )
