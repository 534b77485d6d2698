"""Streaming ingestion into the append-only table of cleaned grades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rollbook.plans.events import GRADES_SPEC, as_clean_grades
from rollbook.sources import files
from rollbook.sources.stored import StoredTable
from rollbook.streaming.arrivals import deduplicate_stream, start_stream


def clean_grades_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table that ``start_clean_grades_stream`` maintains under ``folder``."""
    schema = (
        "student_id bigint, course_id string, assignment_type string, score double, "
        "event_date date, year int, term_name string, semester int"
    )
    return StoredTable(spark, files.join(folder, "clean_grades"), schema)


def start_clean_grades_stream(
    raw_grades: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that appends valid, deduplicated grades to the table. Only valid rows are kept in state."""
    table = clean_grades_table(raw_grades.sparkSession, folder)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(as_clean_grades(batch_df), batch_id)

    return start_stream(
        deduplicate_stream(
            GRADES_SPEC.valid_rows(raw_grades).select(GRADES_SPEC.identity)
        ),
        append_batch,
        folder,
        interval,
    )
