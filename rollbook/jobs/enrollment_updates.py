"""Incremental updates to the enrollment table: insert requested enrollments and backfill letter grades.

Each update is a single write containing only the changed rows. Updates are atomic and idempotent,
so rerunning one is a no-op.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import rules
from rollbook.plans.letters import derive_letter_grades, with_derived_letter_grades
from rollbook.plans.registration import (
    build_base_enrollments,
    build_enrollments_from_requests,
)
from rollbook.sources.raw import RawTables
from rollbook.sources.stored import StoredTable

_SCHEMA = (
    "enrollment_id bigint, student_id bigint, course_id string, term_name string, year int, "
    "enrollment_grade string, source string"
)


def open_enrollments(
    spark: SparkSession, table_dir: str, raw: RawTables
) -> StoredTable:
    """Open the enrollment table, initializing it with the validated base enrollments on first use."""
    table = StoredTable(spark, table_dir, _SCHEMA, ["enrollment_id"])
    if not table.exists():
        table.replace(build_base_enrollments(raw))
    return table


def append_requests(
    table: StoredTable, raw: RawTables, source: str = rules.REQUEST_SOURCE
) -> DataFrame:
    """Insert an enrollment for each valid request whose key is not stored yet, and return the new rows."""
    return table.merge(build_enrollments_from_requests(raw, table.read(), source))


def backfill_letter_grades(table: StoredTable, raw: RawTables) -> DataFrame:
    """Update letter grades from assessment scores and return the changed rows with their ``previous_grade``."""
    graded_df = with_derived_letter_grades(
        table.read(), derive_letter_grades(raw["grades"])
    )
    flagged_df = graded_df.withColumn(
        "regraded", ~F.equal_null("enrollment_grade", "previous_grade")
    )
    return table.merge(flagged_df.filter("regraded")).drop("regraded")


def with_previous_grades(table: StoredTable) -> DataFrame:
    """Read the table with ``previous_grade``: the grade before the last regrade, or the current one if never regraded."""
    audit_df = replace(
        table, schema=f"{table.schema}, previous_grade string, regraded boolean"
    ).read()
    previous_grade = F.when(F.col("regraded"), F.col("previous_grade")).otherwise(
        F.col("enrollment_grade")
    )
    return audit_df.withColumn("previous_grade", previous_grade).drop("regraded")
