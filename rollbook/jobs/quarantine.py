"""Quarantine job: saves the grade and attendance records dropped during cleaning so they can be corrected."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.jobs.stages import run_concurrently, writing
from rollbook.operators.rows import union_labelled
from rollbook.plans.events import EVENT_SPECS, EventTableSpec
from rollbook.plans.losses import find_invalid_events
from rollbook.sources import files
from rollbook.sources.raw import RawTables


def run(spark: SparkSession, raw: RawTables, quarantine_dir: str) -> DataFrame:
    """Write invalid rows unchanged with their rejection reasons, and return each row's table, ID and reasons.

    Args:
        quarantine_dir: Output directory with one ``faulty_<table>`` Parquet folder per table, overwritten on each run.
    """
    paths = {
        kind: files.join(quarantine_dir, f"faulty_{kind.table}") for kind in EVENT_SPECS
    }
    with writing(spark, quarantine_dir, paths.values()):
        actions = {
            kind.table: partial(_quarantine_invalid_events, spark, kind, raw, path)
            for kind, path in paths.items()
        }
        return union_labelled("table_name", run_concurrently(spark, actions))


def _quarantine_invalid_events(
    spark: SparkSession, kind: EventTableSpec, raw: RawTables, path: str
) -> DataFrame:
    invalid_df = find_invalid_events(kind, raw.as_delivered(kind.table))
    invalid_df.write.parquet(path, mode="overwrite")
    quarantined_df = spark.read.schema(invalid_df.schema).parquet(path)
    return quarantined_df.select(
        F.col(kind.number).try_cast("bigint").alias("event_id"), "reasons"
    )
