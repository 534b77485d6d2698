"""Academic standing: per-student summaries, the student lists derived from them, and list counts."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.rounding import to_hundredths, rounded_mean, rounded_quotient
from rollbook.functions.text import join_true_labels
from rollbook.operators.joins import join_dimension
from rollbook.operators.ordering import rank_values
from rollbook.operators.rows import (
    aggregate,
    create_literal_df,
    explode_rows,
    aggregate_to_rows,
    union_all,
)
from rollbook.plans.summaries import is_failed
from rollbook.rules import DEFAULT_THRESHOLDS, Thresholds
from rollbook.sources.scratch import materialize

SCORE = "overall_average_score"
ATTENDANCE = "overall_attendance_percentage"

# Display label for each risk flag.
RISK_LABELS = {
    "risk_low_score": "Low average score",
    "risk_low_attendance": "Low attendance",
    "risk_failed_courses": "Multiple failed courses",
}


def summarize_students(
    master: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute each enrolled student's overall score, attendance, course count and failed enrollment count."""
    return aggregate(
        master.withColumn("full_name", full_name()),
        ["student_id", "full_name", "gender", "major"],
        **_overall_mean_aggregates(),
        course_count=F.count_distinct("course_id"),
        failed_courses=F.count_if(is_failed(thresholds)),
    )


def full_name() -> Column:
    """Concatenate a student's first and last name, skipping nulls."""
    return F.concat_ws(" ", "first_name", "last_name")


def additive_result_aggregates(
    thresholds: Thresholds = DEFAULT_THRESHOLDS, weight: Column | int = 1
) -> dict[str, Column]:
    """Return the additive enrollment aggregates that ``with_risks_from_sums`` uses to flag at-risk students.

    Args:
        weight: Multiplier applied to each enrollment. Use -1 to retract an earlier contribution.
    """
    contributions = {
        "score_sum": to_hundredths("average_score"),
        "score_count": F.isnotnull("average_score"),
        "attendance_sum": to_hundredths("attendance_percentage"),
        "attendance_count": F.isnotnull("attendance_percentage"),
        "failed_courses": is_failed(thresholds),
    }
    return {
        name: F.zeroifnull(F.sum(expr.cast("bigint") * weight))
        for name, expr in contributions.items()
    }


def with_risks_from_sums(
    sums: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add the overall score, attendance and risk columns computed from ``additive_result_aggregates``."""
    means = {
        SCORE: rounded_quotient("score_sum", "score_count"),
        ATTENDANCE: rounded_quotient("attendance_sum", "attendance_count"),
    }
    return with_risk_flags(sums.withColumns(means), thresholds)


def high_performer_order() -> list[Column]:
    """Return the sort order for high performers, highest score first."""
    return [F.desc(SCORE), F.desc_nulls_last(ATTENDANCE), F.asc("student_id")]


def low_performer_order() -> list[Column]:
    """Return the sort order for low performers, lowest score first."""
    return [F.asc_nulls_last(SCORE), F.asc_nulls_first(ATTENDANCE), F.asc("student_id")]


def risk_priority_order() -> list[Column]:
    """Return the sort order for at-risk students, with null scores first."""
    return [
        F.asc_nulls_first(SCORE),
        F.asc_nulls_first(ATTENDANCE),
        F.desc("failed_courses"),
        F.asc("student_id"),
    ]


def filter_high_performers(
    summary: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return students whose overall score is at or above the high threshold."""
    return summary.filter(_is_high(thresholds))


def filter_low_performers(
    summary: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return students whose overall score is below the low threshold."""
    return summary.filter(_is_low(thresholds))


def with_risk_flags(
    summary: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add the three risk flags and a readable ``risk_reasons`` column. A flag is null when its measure is null."""
    reasons = join_true_labels(
        {label: F.col(flag) for flag, label in RISK_LABELS.items()}
    )
    return summary.withColumns(_risk_flags(thresholds)).withColumn(
        "risk_reasons", reasons
    )


def filter_at_risk(
    summary: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return students with at least one risk flag set."""
    return with_risk_flags(summary.filter(_is_at_risk(thresholds)), thresholds)


def get_top_students(summary: DataFrame, count: int = 10) -> DataFrame:
    """Return the highest-scoring students, excluding null scores."""
    return summary.dropna(subset=SCORE).orderBy(high_performer_order()).limit(count)


def get_bottom_students(summary: DataFrame, count: int = 10) -> DataFrame:
    """Return the lowest-scoring students, excluding null scores."""
    return summary.dropna(subset=SCORE).orderBy(low_performer_order()).limit(count)


def build_student_lists(
    summary: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> dict[str, DataFrame]:
    """Return the high-performing, low-performing and at-risk student lists, keyed by name."""
    return {
        "high_performing_students": filter_high_performers(summary, thresholds),
        "low_performing_students": filter_low_performers(summary, thresholds),
        "at_risk_students": filter_at_risk(summary, thresholds),
    }


def list_size_aggregates(
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> dict[str, Column]:
    """Return aggregates over student summaries that count the members of each list, keyed by list name."""
    return {
        "high_performing_students": F.count_if(_is_high(thresholds)),
        "low_performing_students": F.count_if(_is_low(thresholds)),
        "at_risk_students": F.count_if(_is_at_risk(thresholds)),
    }


def build_overview(
    students: DataFrame,
    courses: DataFrame,
    master: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute the eight overview counts as ``metric`` and ``value`` rows, in one pass over the master table."""
    record_counts = {
        "total_enrollments": F.count("*"),
        "total_grade_summary_records": F.count("average_score"),
        "total_attendance_summary_records": F.count("attendance_percentage"),
    }
    fail_count = F.count_if(is_failed(thresholds))
    per_student = aggregate(
        master,
        ["student_id"],
        **_overall_mean_aggregates(),
        failed_courses=fail_count,
        **record_counts,
    )
    totals = [
        (students, {"total_students": F.count("*")}),
        (courses, {"total_courses": F.count("*")}),
        (
            per_student,
            {metric: F.sum(metric) for metric in record_counts}
            | list_size_aggregates(thresholds),
        ),
    ]
    return union_all(
        aggregate_to_rows(df, "metric", "value", aggregates)
        for df, aggregates in totals
    )


def threshold_sweep(
    master: DataFrame,
    highs: Sequence[int] = (80, 85, 90),
    lows: Sequence[int] = (55, 60, 65),
    attendances: Sequence[int] = (55, 65, 75),
    fails: Sequence[int] = (40, 50),
) -> DataFrame:
    """Count high-performing, low-performing and at-risk students for every combination of the given thresholds.

    Scores and attendance are first floored to the nearest threshold, which preserves every comparison. This
    groups students into a few buckets, so the combinations are evaluated per bucket rather than per student.
    """
    fail_cap = F.lit(DEFAULT_THRESHOLDS.failures)
    fail_counts = F.array(
        *(
            F.least(F.count_if(is_failed(Thresholds(fail=fail))), fail_cap)
            for fail in fails
        )
    )
    students = aggregate(
        master, ["student_id"], **_overall_mean_aggregates(), failures=fail_counts
    )
    floored = {
        SCORE: _floor_to_threshold(SCORE, [*highs, *lows]),
        ATTENDANCE: _floor_to_threshold(ATTENDANCE, attendances),
    }
    buckets = (
        students.withColumns(floored).groupBy(SCORE, ATTENDANCE, "failures").count()
    )
    # Add a zero-count bucket so every combination appears in the result, even for empty input.
    grid = buckets.unionByName(
        create_literal_df(master.sparkSession, [(0,)], "count bigint"),
        allowMissingColumns=True,
    )

    candidates = {
        "high_threshold": highs,
        "low_threshold": lows,
        "attendance_threshold": attendances,
    }
    for name, values in candidates.items():
        grid = grid.withColumn(name, F.explode(F.lit(list(values))))
    fail_rows = (
        {"fail_threshold": fail, "failed_courses": F.get("failures", index)}
        for index, fail in enumerate(fails)
    )
    grid = grid.select("*", explode_rows(fail_rows))
    # Pass columns instead of constants so each row is evaluated against its own thresholds.
    thresholds = Thresholds(*map(F.col, candidates))
    predicates = {
        "high_count": _is_high(thresholds),
        "low_count": _is_low(thresholds),
        "at_risk_count": _is_at_risk(thresholds),
    }
    counts = {
        name: F.sum(F.when(predicate, F.col("count")).otherwise(0))
        for name, predicate in predicates.items()
    }
    return aggregate(grid, [*candidates, "fail_threshold"], **counts)


def rank_students(summary: DataFrame) -> DataFrame:
    """Rank each scored student overall and within their major.

    Ranks are computed per distinct score and joined back to the students. There are at most 10,001
    distinct scores, which bounds the size of both the window partitions and the broadcast.
    """
    students = materialize(
        summary.dropna(subset=SCORE).select("student_id", "major", SCORE)
    )
    # Wrap the major in a struct to make the join key null-safe.
    keyed = students.withColumn("peers", F.struct("major"))
    overall_ranks = rank_values(students, SCORE).select(
        SCORE, F.col("rank").alias("overall_rank")
    )
    major_ranks = rank_values(keyed, SCORE, ["peers"]).withColumnsRenamed(
        {"rank": "major_rank", "size": "major_size"}
    )
    ranked = join_dimension(
        keyed.join(F.broadcast(overall_ranks), SCORE), major_ranks, ["peers", SCORE]
    )
    return ranked.select(*students.columns, "overall_rank", "major_rank", "major_size")


def compute_credit_standing(
    master: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute each student's credits attempted, credits earned and credit-weighted mean score.

    Every scored attempt counts toward credits attempted, but a course's credits can be earned only once.
    """
    credits = F.col("credits")
    per_course = aggregate(
        master,
        ["student_id", "course_id"],
        attempted=F.sum(F.when(F.isnotnull("average_score"), credits).otherwise(0)),
        earned=F.max(F.when(~is_failed(thresholds), credits).otherwise(0)),
        points=F.sum(to_hundredths("average_score") * credits),
    )
    return aggregate(
        per_course,
        ["student_id"],
        credits_attempted=F.sum("attempted"),
        credits_earned=F.sum("earned"),
        weighted_score=rounded_quotient("sum(points)", "sum(attempted)"),
    )


def _overall_mean_aggregates() -> dict[str, Column]:
    return {
        SCORE: rounded_mean("average_score"),
        ATTENDANCE: rounded_mean("attendance_percentage"),
    }


def _floor_to_threshold(column: str, thresholds: Sequence[int]) -> Column:
    """Return the largest threshold at or below the value, or negative infinity if there is none. Preserves nulls."""
    return F.greatest(
        *(
            F.when(F.col(column) >= threshold, threshold)
            for threshold in (-math.inf, *thresholds)
        )
    )


def _is_high(thresholds: Thresholds) -> Column:
    return F.col(SCORE) >= thresholds.high


def _is_low(thresholds: Thresholds) -> Column:
    return F.col(SCORE) < thresholds.low


def _risk_flags(thresholds: Thresholds) -> dict[str, Column]:
    return {
        "risk_low_score": _is_low(thresholds),
        "risk_low_attendance": F.col(ATTENDANCE) < thresholds.attendance,
        "risk_failed_courses": F.col("failed_courses") >= thresholds.failures,
    }


def _is_at_risk(thresholds: Thresholds) -> Column:
    return reduce(or_, _risk_flags(thresholds).values())
