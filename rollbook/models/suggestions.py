"""Course suggestions: courses popular within a student's major that the student has not taken yet.

Avoids a cross join of students and courses. For a student who has taken h courses, the top n new ones
lie within the top h + n entries of any ranking, so only those ranks are joined. The cost is linear
in the number of enrollments, and the result is the same as scoring every course.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.terms import term_start
from rollbook.operators.joins import join_dimension
from rollbook.operators.rows import aggregate, select_columns
from rollbook.rules import TERMS
from rollbook.sources.scratch import materialize

_STUDENT_COURSE_KEY = ["student_id", "course_id"]

# Group key of the ranking over all students. It cannot collide with a major, since majors are in title case.
_GLOBAL_RANKING = "everyone"


def get_course_history(
    enrollments: DataFrame, students: DataFrame, year: int, term_name: str
) -> DataFrame:
    """Return each student's major and the distinct courses they took before the given term."""
    first_month = {term.name: term.first_month for term in TERMS}[term_name]
    prior_df = enrollments.filter(
        term_start("year", "term_name") < date(year, first_month, 1)
    )
    return join_dimension(
        prior_df.select(_STUDENT_COURSE_KEY).distinct(),
        students.select("student_id", "major"),
        ["student_id"],
    )


def rank_candidate_courses(history: DataFrame, top_k: int = 3) -> DataFrame:
    """Return the top courses not yet taken by each student in ``history``, under two rankings.

    ``position`` ranks by popularity within the student's major and then overall. ``popular_position``
    ranks by overall popularity alone, as a baseline. Each is null beyond ``top_k``.
    """
    history = materialize(history)
    search_depths = history.groupBy("student_id", "major").agg(
        (F.count("*") + top_k).cast("int").alias("depth")
    )
    ranks = search_depths.select(
        "student_id",
        _explode_ranking_groups(),
        F.explode(F.sequence(F.lit(1), "depth")).alias("place"),
    )
    candidates = join_dimension(
        ranks, _rank_by_popularity(history), ["ranking", "place"]
    )
    combined_df = candidates.drop("ranking").unionByName(
        history.select(_STUDENT_COURSE_KEY), allowMissingColumns=True
    )
    courses = aggregate(
        combined_df,
        _STUDENT_COURSE_KEY,
        taken=F.bool_or(F.isnull("place")),
        in_major=F.max("in_major"),
        overall=F.max("overall"),
    )
    positions = {
        "position": _top_k_position([F.desc("in_major"), F.desc("overall")], top_k),
        "popular_position": _top_k_position([F.desc("overall")], top_k),
    }
    return select_columns(
        courses.filter("NOT taken"), *_STUDENT_COURSE_KEY, **positions
    ).dropna(how="all", subset=list(positions))


def select_suggestions(candidates: DataFrame) -> DataFrame:
    """Return each student's suggested courses, with ``position`` 1 for the best."""
    return candidates.dropna(subset="position").select(
        "student_id", "position", "course_id"
    )


def compute_hit_rates(
    candidates: DataFrame, enrollments: DataFrame, year: int, term_name: str
) -> dict[str, float | None]:
    """Compute suggestion and popularity baseline hit rates over students with suggestions who enrolled in the term."""
    actual_df = enrollments.filter(
        (F.col("year") == year) & (F.col("term_name") == term_name)
    ).select(_STUDENT_COURSE_KEY)
    eligible_df = actual_df.join(candidates, "student_id", "left_semi")
    per_student = eligible_df.join(candidates, _STUDENT_COURSE_KEY, "left").groupBy(
        "student_id"
    )
    hits = per_student.agg(
        F.min("position").alias("suggested"), F.min("popular_position").alias("popular")
    )
    metrics = hits.agg(
        F.count("*").alias("students"),
        F.try_divide(F.count("suggested"), F.count("*")).alias("hit_rate"),
        F.try_divide(F.count("popular"), F.count("*")).alias("popular_hit_rate"),
    )
    return metrics.first().asDict()


def _explode_ranking_groups() -> Column:
    """Explode each row into its major's ranking group and the global one. Null majors share one group."""
    return F.explode(
        F.array(F.coalesce("major", F.lit("")), F.lit(_GLOBAL_RANKING))
    ).alias("ranking")


def _rank_by_popularity(history: DataFrame) -> DataFrame:
    """Compute each course's rank (``place``) per group. Window partitions hold one row per course or per major."""
    counts = (
        history.select("course_id", _explode_ranking_groups())
        .groupBy("ranking", "course_id")
        .count()
    )
    popularity = counts.select(
        "ranking",
        "course_id",
        F.when(F.col("ranking") != _GLOBAL_RANKING, F.col("count"))
        .otherwise(0)
        .alias("in_major"),
        F.max("count").over(Window.partitionBy("course_id")).alias("overall"),
    )
    window = Window.partitionBy("ranking").orderBy(
        F.desc("in_major"), F.desc("overall"), "course_id"
    )
    return popularity.withColumn("place", F.row_number().over(window))


def _top_k_position(order_by: list[Column], top_k: int) -> Column:
    position = F.row_number().over(
        Window.partitionBy("student_id").orderBy(*order_by, "course_id")
    )
    return F.when(position <= top_k, position)
