"""Registration queries: validated enrollments, enrollment requests, letter grades, course loads and baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.jobs import enrollment_updates
from rollbook.plans import baselines, letters, registration
from rollbook.plans.records import Records
from rollbook.sources import scratch
from rollbook.sources.raw import RawTables


def prepare_base_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return publishable enrollments: deduplicated and limited to known students, known courses and published years."""
    return registration.build_base_enrollments(RawTables.from_folder(spark, data_dir))


def append_enrollment_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validated enrollments, append the requested ones, and return the table with new rows flagged."""
    raw = RawTables.from_folder(spark, data_dir)
    table = enrollment_updates.open_enrollments(spark, scratch.new_folder(spark), raw)
    first_new_id = (
        enrollment_updates.append_requests(table, raw)
        .agg(F.min("enrollment_id"))
        .scalar()
    )
    return table.read().withColumn(
        "added", (F.col("enrollment_id") >= first_new_id).eqNullSafe(True)
    )


def backfill_enrollment_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validated enrollments, backfill letter grades from scores, and return the table with previous grades."""
    raw = RawTables.from_folder(spark, data_dir)
    table = enrollment_updates.open_enrollments(spark, scratch.new_folder(spark), raw)
    enrollment_updates.backfill_letter_grades(table, raw)
    return enrollment_updates.with_previous_grades(table)


def derived_letter_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a letter grade from the raw scores for each student, course and term."""
    return letters.derive_letter_grades(
        RawTables.from_folder(spark, data_dir)["grades"]
    )


def letter_grade_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recorded and derived letter grades by department."""
    records = Records.from_folder(spark, data_dir)
    derived = letters.derive_letter_grades(records.raw["grades"])
    return letters.compare_letter_grades(records.enrollments, derived, records.courses)


def term_course_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count courses per student and term."""
    return registration.compute_term_loads(prepare_base_enrollments(spark, data_dir))


def semester_load_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find student-semester pairs below the minimum course load."""
    records = Records.from_folder(spark, data_dir)
    return registration.find_load_shortfalls(
        registration.build_base_enrollments(records.raw), records.students
    )


def major_course_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the courses offered in each student's major and those missed due to inconsistent spelling."""
    return baselines.major_course_options(RawTables.from_folder(spark, data_dir))


def grade_events_with_gpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each cleaned grade record with the student's GPA."""
    records = Records.from_folder(spark, data_dir)
    return baselines.marks_with_gpa(records.grades, records.students)


def value_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distributions of majors, genders, departments, credits and first-semester terms."""
    raw = RawTables.from_folder(spark, data_dir)
    return baselines.value_distributions(raw, registration.build_base_enrollments(raw))


def baseline_present_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall attendance rate, both as observed and clamped to a plausible range."""
    return baselines.present_rate(RawTables.from_folder(spark, data_dir)["attendance"])


def assignment_type_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct assignment types in use."""
    return baselines.assignment_types(RawTables.from_folder(spark, data_dir)["grades"])


def next_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next available student ID, enrollment ID and course code."""
    raw = RawTables.from_folder(spark, data_dir)
    return baselines.next_identifiers(raw, registration.build_base_enrollments(raw))


def year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years covered by the raw enrollment, grade and attendance tables."""
    return baselines.year_coverage(RawTables.from_folder(spark, data_dir))
