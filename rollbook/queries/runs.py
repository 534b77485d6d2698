"""Run complete jobs against a Parquet dataset.

The jobs read and write CSV, so the tables are first exported unchanged to scratch space. Uncompressed CSV
takes six times the storage, so the raw and cleaned tables are gzipped.
"""

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs import (
    cleaning,
    end_to_end,
    late_grades,
    publishing,
    reporting,
    review,
    transcripts,
)
from rollbook.jobs.stages import csv_dataset_path
from rollbook.plans.records import Records
from rollbook.sources import csv_folders, scratch
from rollbook.sources.raw import RawTables
from rollbook.sources.schemas import CORE_TABLES


def expand_raw_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw dataset with requested enrollments and derived letter grades, and return record counts."""
    base_dir = _export_raw_tables(
        spark, data_dir, (*CORE_TABLES, "enrollment_requests")
    )
    return publishing.run(spark, base_dir, scratch.new_folder(spark))


def preprocess_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return its input and output record counts."""
    return cleaning.run(
        spark,
        _export_raw_tables(spark, data_dir),
        scratch.new_folder(spark),
        compressed=True,
    )


def analytics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the tables, then run the reporting job and return its input and output record counts."""
    return reporting.run(
        spark, _run_cleaning_job(spark, data_dir), scratch.new_folder(spark)
    )


def results_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the reports, then run the review job and return the data points of its four charts."""
    reports_dir = scratch.new_folder(spark)
    reporting.run(spark, _run_cleaning_job(spark, data_dir), reports_dir)
    return review.run(spark, reports_dir, scratch.new_folder(spark)).charts


def end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning, reporting and review jobs in sequence and return the findings."""
    return end_to_end.run(
        spark,
        _export_raw_tables(spark, data_dir),
        scratch.new_folder(spark),
        compressed=True,
    )


def student_transcripts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the tables, then export one transcript per student and return the per-term results."""
    return transcripts.run(
        spark, _run_cleaning_job(spark, data_dir), scratch.new_folder(spark)
    )


def reload_master_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the master table through CSV and restore its types, matching the reporting job's input."""
    path = csv_dataset_path(scratch.new_folder(spark), cleaning.MASTER)
    csv_folders.write_folder(Records.from_folder(spark, data_dir).master, path)
    return csv_folders.read_typed(spark, path)


def merge_late_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the grade summary, merge late-arriving grades into it and return the changed rows."""
    records = Records.from_folder(spark, data_dir)
    return late_grades.run(
        spark, records, records.raw["grade_file_lines"], scratch.new_folder(spark)
    )


def _export_raw_tables(
    spark: SparkSession, data_dir: str, tables: tuple[str, ...] = CORE_TABLES
) -> str:
    raw_dir = scratch.new_folder(spark)
    publishing.export_raw_tables(
        spark, RawTables.from_folder(spark, data_dir), raw_dir, tables, compressed=True
    )
    return raw_dir


def _run_cleaning_job(spark: SparkSession, data_dir: str) -> str:
    cleaned_dir = scratch.new_folder(spark)
    cleaning.run(
        spark, _export_raw_tables(spark, data_dir), cleaned_dir, compressed=True
    )
    return cleaned_dir
