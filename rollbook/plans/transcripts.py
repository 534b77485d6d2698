"""Student transcripts with courses nested by term. Array sizes are bounded by the number of courses and terms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.rounding import rounded_quotient
from rollbook.functions.terms import term_start
from rollbook.operators.joins import join_one_to_one
from rollbook.operators.rows import aggregate, select_columns

_COURSE_COLUMNS = [
    "course_id",
    "course_name",
    "credits",
    "average_score",
    "attendance_percentage",
    "enrollment_grade",
]


def build_transcripts(students: DataFrame, master: DataFrame) -> DataFrame:
    """Build one row per student with chronological ``terms`` (possibly empty), each holding ``courses`` sorted by ID."""
    courses = _collect_sorted(F.struct(*_COURSE_COLUMNS), F.isnull("course_id"))
    terms = aggregate(
        master.repartition("student_id"),
        ["student_id", "year", "term_name"],
        courses=courses,
    )
    sorted_terms = _collect_sorted(
        F.struct("year", "term_name", "courses"), term_start("year", "term_name")
    )
    student_info = select_columns(
        students, "student_id", "first_name", "last_name", "major"
    )
    transcripts = join_one_to_one(
        student_info,
        aggregate(terms, ["student_id"], terms=sorted_terms),
        ["student_id"],
        "left",
    )
    return transcripts.withColumn("terms", F.coalesce("terms", F.array()))


def explode_transcript_terms(transcripts: DataFrame) -> DataFrame:
    """Explode transcripts to one row per term with a 1-based ``position``. A transcript without terms gets position 0."""
    terms = transcripts.select(
        "student_id", F.posexplode_outer("terms").alias("place", "term")
    )
    scores = F.array_compact("term.courses.average_score")
    total_hundredths = _array_sum(
        F.transform(scores, lambda score: F.rint(score * 100).cast("bigint"))
    )
    return select_columns(
        terms.withColumns({"points": total_hundredths, "scored": F.array_size(scores)}),
        "student_id",
        position=F.zeroifnull(F.col("place") + 1),
        year=F.col("term.year"),
        term_name=F.col("term.term_name"),
        course_ids=F.array_join("term.courses.course_id", "; "),
        course_count=F.zeroifnull(F.array_size("term.courses")).cast("bigint"),
        credits=F.zeroifnull(_array_sum(F.col("term.courses.credits"))),
        term_score=rounded_quotient("points", "scored"),
    )


def _collect_sorted(entry: Column, sort_key: Column) -> Column:
    """Collect entries into an array sorted by ``sort_key``, breaking ties on the entries' own fields."""
    return F.sort_array(F.collect_list(F.struct(sort_key, entry.alias("entry"))))[
        "entry"
    ]


def _array_sum(values: Column) -> Column:
    return F.aggregate(
        values, F.lit(0).cast("bigint"), lambda acc, x: acc + F.zeroifnull(x)
    )
