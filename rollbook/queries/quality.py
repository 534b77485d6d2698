"""Data quality checks on the raw tables and audits of cleaning outcomes."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs import quarantine
from rollbook.operators.ordering import exact_sample
from rollbook.plans import identities, losses, quality
from rollbook.plans.records import Records
from rollbook.sources import deliveries, scratch
from rollbook.sources.raw import RawTables


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and blank values in every column of the five raw tables."""
    return quality.count_missing_values(RawTables.from_folder(spark, data_dir))


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the GPAs, scores, credits and years that are missing, unparseable, below range, above range or valid."""
    return quality.range_violations(RawTables.from_folder(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw spelling variants that normalize to the same value."""
    return quality.spelling_variants(RawTables.from_folder(spark, data_dir))


def unreadable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date strings that are present but cannot be parsed."""
    return quality.unreadable_dates(RawTables.from_folder(spark, data_dir))


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate grade and attendance records."""
    return quality.duplicate_events(RawTables.from_folder(spark, data_dir))


def respelled_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate grade records that survive deduplication because their raw formatting differs."""
    return quality.respelled_marks(Records.from_folder(spark, data_dir).grades)


def contradictory_roll_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a student is recorded as both Present and Absent in the same course."""
    return quality.contradictory_roll_calls(
        RawTables.from_folder(spark, data_dir)["attendance"]
    )


def conflicting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate student, course and enrollment IDs and report whether their rows conflict."""
    return quality.conflicting_keys(RawTables.from_folder(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find references to unknown students and courses in enrollments and events."""
    records = Records.from_folder(spark, data_dir)
    return quality.orphan_references(records.raw, records.students, records.courses)


def duplicate_student_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students registered under multiple IDs by transitively matching names and birth dates."""
    return identities.find_duplicate_students(
        RawTables.from_folder(spark, data_dir)["students"]
    )


def cleaning_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows rejected by each cleaning rule and the rows retained."""
    records = Records.from_folder(spark, data_dir)
    return losses.count_cleaning_outcomes(
        records.raw, records.students, records.courses
    )


def quarantine_bad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid grade and attendance records and return them with all rejection reasons."""
    return quarantine.run(
        spark, RawTables.from_folder(spark, data_dir), scratch.new_folder(spark)
    )


def enrollments_without_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find enrollments with no valid grade record or no valid attendance record in their term."""
    records = Records.from_folder(spark, data_dir)
    return losses.enrollments_without_events(records.raw, records.enrollments)


def events_outside_enrolled_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events excluded for being dated outside an enrolled term, along with the nearest enrollment."""
    records = Records.from_folder(spark, data_dir)
    return losses.events_outside_enrolled_term(records.raw, records.enrollments)


def grade_audit_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Draw a reproducible, exact-size random sample of raw grade records (1 percent by default) for manual audit."""
    return exact_sample(
        RawTables.from_folder(spark, data_dir).as_delivered("grades"),
        "gradeid",
        fraction,
        seed,
    )


def read_grade_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw grade file lines into fields, distinguishing well-formed lines from malformed ones."""
    return deliveries.parse_grade_lines(
        RawTables.from_folder(spark, data_dir)["grade_file_lines"]
    )
