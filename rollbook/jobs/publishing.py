"""Publishing job: build a complete raw CSV dataset from base data and enrollment requests."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.parsing import embedded_date
from rollbook.jobs.stages import check_inputs, run_concurrently, writing
from rollbook.operators.figures import with_metrics
from rollbook.operators.rows import create_literal_df, observe_metrics, select_columns
from rollbook.plans.letters import derive_letter_grades, with_derived_letter_grades
from rollbook.plans.registration import (
    BASE_COLUMNS,
    build_base_enrollments,
    build_enrollments_from_requests,
)
from rollbook.sources import files
from rollbook.sources.csv_folders import write_single_csv
from rollbook.sources.raw import RawTables, csv_path, write_csv
from rollbook.sources.schemas import CORE_TABLES, raw_columns
from rollbook.sources.scratch import materialize, temporary_folder

YEARS_FILE = "years_covered.csv"


def export_raw_tables(
    spark: SparkSession,
    raw: RawTables,
    output_dir: str,
    tables: Sequence[str] = CORE_TABLES,
    compressed: bool = False,
) -> None:
    """Write raw tables unchanged as CSV datasets with their headers, optionally ``compressed`` with gzip."""
    write_table = partial(write_csv, compressed=compressed)
    with writing(spark, output_dir, [csv_path(output_dir, table) for table in tables]):
        run_concurrently(
            spark,
            {
                table: partial(write_table, raw.as_delivered(table), output_dir, table)
                for table in tables
            },
        )


def run(
    spark: SparkSession, base_dir: str, raw_dir: str, multiline: bool = True
) -> DataFrame:
    """Publish a raw dataset and return its summary counts, with each table's year coverage attached as metrics.

    Enrollments are validated, unioned with the accepted requests and assigned letter grades derived from
    their scores. The other four tables are published unchanged, including any invalid records.

    Args:
        base_dir: Directory containing the five CSV datasets and, optionally, ``enrollment_requests.csv``.
        raw_dir: Output directory for ``years_covered.csv`` and the cleaning job's five CSV inputs.
    """
    if files.is_same_location(spark, base_dir, raw_dir):
        raise ValueError(f"Publishing to {raw_dir} would overwrite the base data")
    check_inputs(spark, base_dir, [csv_path(base_dir, table) for table in CORE_TABLES])
    base_tables = RawTables.from_csv(
        spark, base_dir, optional=["entrysource"], multiline=multiline
    )
    has_requests = files.exists(spark, csv_path(base_dir, "enrollment_requests"))
    # Open the tables up front to fail on missing columns before anything is written.
    required_tables = (
        [*CORE_TABLES, "enrollment_requests"] if has_requests else CORE_TABLES
    )
    run_concurrently(
        spark,
        {table: partial(base_tables.as_delivered, table) for table in required_tables},
    )

    def publish_table(table: str, scratch: str) -> dict:
        df = (
            _build_final_enrollments(base_tables, has_requests, scratch)
            if table == "enrollments"
            else base_tables.as_delivered(table)
        )
        df, observation = observe_metrics(
            df,
            **{f"{table}_rows": F.count("*")},
            **_build_table_metrics().get(table, {}),
        )
        write_csv(df, raw_dir, table)
        return observation.get

    output_paths = [csv_path(raw_dir, table) for table in CORE_TABLES]
    with writing(spark, raw_dir, output_paths), temporary_folder(spark) as scratch_dir:
        metrics_by_table = run_concurrently(
            spark,
            {
                table: partial(publish_table, table, scratch_dir)
                for table in CORE_TABLES
            },
        )
        years = {
            table: sorted(metrics_by_table[table].pop("years"))
            for table in _build_table_metrics()
        }
        coverage_rows = [(table, year) for table in years for year in years[table]]
        write_single_csv(
            spark, files.join(raw_dir, YEARS_FILE), ["table", "year"], coverage_rows
        )
    metrics = [
        metric for counts in metrics_by_table.values() for metric in counts.items()
    ]
    return with_metrics(
        create_literal_df(spark, metrics, "metric string, value bigint"),
        {"years": years},
    )


def _build_final_enrollments(
    base_tables: RawTables, has_requests: bool, scratch: str
) -> DataFrame:
    """Build the enrollments to publish, with raw column names and an ``added`` flag for rows created from requests."""
    validated_df = materialize(build_base_enrollments(base_tables), scratch)
    enrollments_df = validated_df.withColumn("added", F.lit(False))
    if has_requests:
        enrollments_df = enrollments_df.unionByName(
            build_enrollments_from_requests(base_tables, validated_df).withColumn(
                "added", F.lit(True)
            )
        )
    graded_df = with_derived_letter_grades(
        enrollments_df, derive_letter_grades(base_tables["grades"])
    )
    return select_columns(graded_df, *BASE_COLUMNS, "added").toDF(
        *raw_columns("enrollments"), "added"
    )


def _build_table_metrics() -> dict[str, dict[str, Column]]:
    """Return the metrics to observe while writing each table. Years have four digits, so collected sets stay small."""
    event_years = F.collect_set(F.year(embedded_date("eventdate")))
    return {
        "enrollments": {
            "added_enrollments": F.count_if("added"),
            "lettered_enrollments": F.count("grade"),
            "years": F.collect_set("termyear"),
        },
        "grades": {
            "missing_scores": F.count_if(F.isnull("score")),
            "years": event_years,
        },
        "attendance": {
            "missing_statuses": F.count_if(F.isnull("attendancestatus")),
            "years": event_years,
        },
    }
