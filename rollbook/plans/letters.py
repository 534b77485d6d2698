"""Letter grades derived from scores, and their comparison with the letter grades that teachers recorded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.rounding import exact_sum
from rollbook.functions.text import first_true_label
from rollbook.operators.joins import join_dimension, join_one_to_one
from rollbook.operators.rows import aggregate, select_columns
from rollbook.plans.enrollments import ENROLLMENT_KEY
from rollbook.plans.events import GRADES_SPEC
from rollbook.rules import LETTER_GRADE_CUTOFFS


def derive_letter_grades(raw_grades: DataFrame) -> DataFrame:
    """Derive a letter grade from the mean score of each student, course and term, enrolled or not.

    Unlike in the grade summary, rows are not deduplicated and the mean is not rounded.
    """
    term_totals = aggregate(
        GRADES_SPEC.valid_rows(raw_grades),
        ENROLLMENT_KEY,
        total=exact_sum("value"),
        mark_count=F.count("*"),
    )
    letter = first_true_label(
        {
            letter: F.expr(f"total >= mark_count * {cutoff}")
            for letter, cutoff in LETTER_GRADE_CUTOFFS.items()
        }
    )
    return select_columns(
        term_totals,
        *ENROLLMENT_KEY,
        "mark_count",
        mean_score=F.expr("double(total) / mark_count"),
        letter=letter,
    )


def with_derived_letter_grades(
    enrollments: DataFrame, letter_grades: DataFrame
) -> DataFrame:
    """Replace each enrollment's grade with its derived letter, if any, keeping the original as ``previous_grade``.

    Published enrollments use the catalogue's casing of the course id, so it is upper-cased for the join.
    """
    join_keys = ["student_id", "course_code", "year", "term_name"]
    derived = letter_grades.withColumnRenamed("course_id", "course_code").select(
        *join_keys, "letter"
    )
    joined = join_one_to_one(
        enrollments.withColumn("course_code", F.upper("course_id")),
        derived,
        join_keys,
        "left",
    )
    recorded = F.col("enrollment_grade")
    return select_columns(
        joined,
        *enrollments.columns,
        enrollment_grade=F.coalesce("letter", recorded),
        previous_grade=recorded,
    )


def compare_letter_grades(
    enrollments: DataFrame, letter_grades: DataFrame, courses: DataFrame
) -> DataFrame:
    """Count the enrollments for each combination of recorded and derived letter grade, per department."""
    joined = join_one_to_one(
        enrollments,
        letter_grades.select(*ENROLLMENT_KEY, "letter"),
        ENROLLMENT_KEY,
        "left",
    )
    recorded = F.col("enrollment_grade")
    derived = F.col("letter")
    verdict_conditions = {
        "same": recorded == derived,
        "different": recorded != derived,
        "recorded_only": recorded.isNotNull(),
        "derived_only": derived.isNotNull(),
    }
    grouped = join_dimension(
        joined, courses.select("course_id", "department"), ["course_id"]
    ).groupBy(
        "department",
        recorded.alias("recorded_letter"),
        derived.alias("derived_letter"),
        first_true_label(verdict_conditions, otherwise="none").alias("verdict"),
    )
    return grouped.agg(F.count("*").alias("enrollment_count"))
