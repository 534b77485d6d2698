"""Tables for the results review, built from the finished reports rather than the source data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.terms import period_label
from rollbook.functions.text import lookup
from rollbook.operators.rows import row_counts, union_labelled
from rollbook.plans.reports import SUBJECT_COLUMNS
from rollbook.plans.standing import (
    ATTENDANCE,
    SCORE,
    high_performer_order,
    risk_priority_order,
    low_performer_order,
)

# Display labels for the three student lists, in chart order.
CLASS_LABELS = {
    "high_performing_students": "High-performing students",
    "low_performing_students": "Low-performing students",
    "at_risk_students": "At-risk students",
}

_PROFILE_COLUMNS = [
    "student_id",
    "full_name",
    "major",
    SCORE,
    ATTENDANCE,
    "failed_courses",
]


def get_top_subjects(by_subject: DataFrame, count: int = 10) -> DataFrame:
    """Return the courses with the highest average score, each with a chart label."""
    top_subjects = by_subject.orderBy(
        F.desc("average_mark"), F.asc_nulls_last("course_id")
    ).limit(count)
    label = F.concat("course_id", F.lit(" - "), "course_name")
    return top_subjects.select(
        *SUBJECT_COLUMNS, "average_mark", "student_count", label.alias("subject_label")
    )


def build_semester_table(by_semester: DataFrame) -> DataFrame:
    """Add a chronologically sortable ``period`` label, such as '2023-S1', to the semester report."""
    return by_semester.withColumn("period", period_label("year", "semester"))


def classification_counts(
    overview: DataFrame, student_lists: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the student count per category from the overview, falling back to the list's row count."""
    list_counts = row_counts(
        "metric", {name: student_lists[name] for name in CLASS_LABELS}
    )
    overview_counts = overview.filter(F.col("metric").isin(*CLASS_LABELS))
    all_counts = list_counts.unionByName(overview_counts, allowMissingColumns=True)
    by_category = all_counts.groupBy(
        lookup("metric", CLASS_LABELS).alias("classification")
    )
    return by_category.agg(
        F.coalesce(F.max("value"), F.max("row_count")).alias("count")
    )


def select_student_profiles(
    high_performers: DataFrame, low_performers: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top ``count`` high performers and the bottom ``count`` low performers."""
    ordered = {
        "top": high_performers.orderBy(high_performer_order()),
        "bottom": low_performers.orderBy(low_performer_order()),
    }
    return union_labelled(
        "profile",
        {
            name: df.limit(count).select(_PROFILE_COLUMNS)
            for name, df in ordered.items()
        },
    )


def at_risk_preview(at_risk: DataFrame, count: int = 10) -> DataFrame:
    """Return the highest-priority at-risk students."""
    return (
        at_risk.orderBy(risk_priority_order())
        .limit(count)
        .select(*_PROFILE_COLUMNS, "risk_reasons")
    )


def count_risk_combinations(at_risk: DataFrame) -> DataFrame:
    """Count students per distinct combination of risk reasons."""
    return at_risk.groupBy("risk_reasons").agg(F.count("*").alias("student_count"))


def count_risk_factors(at_risk: DataFrame) -> DataFrame:
    """Count students per individual risk reason."""
    reasons = at_risk.select(F.explode(F.split("risk_reasons", ";")).alias("piece"))
    return (
        reasons.groupBy(F.trim("piece").alias("risk_factor"))
        .count()
        .filter(F.col("risk_factor") != "")
    )


def build_chart_points(
    subjects: DataFrame, semesters: DataFrame, categories: DataFrame, factors: DataFrame
) -> DataFrame:
    """Build the data points for the four result charts, numbered per chart. The semester count bounds each chart's size."""
    category_order = F.array_position(
        F.lit(list(CLASS_LABELS.values())), F.col("classification")
    )
    charts = {
        "subject": _points(
            subjects,
            "subject_label",
            "average_mark",
            -F.col("average_mark"),
            "course_id",
        ),
        "semester": _points(
            semesters, "period", "average_mark", F.col("year"), "period"
        ),
        "classification": _points(
            categories, "classification", "count", category_order, "classification"
        ),
        "risk_factor": _points(
            factors, "risk_factor", "count", -F.col("count"), "risk_factor"
        ),
    }
    chart_window = Window.partitionBy("chart").orderBy(
        F.asc_nulls_last("place"), F.asc_nulls_last("tie_break")
    )
    points = union_labelled("chart", charts)
    return points.select(
        "chart", F.row_number().over(chart_window).alias("position"), "label", "value"
    )


def findings(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize the reports, keyed by name, in a single row of metrics."""
    row_count = F.count("*")
    top_risk_factor = F.min_by("risk_factor", F.struct(-F.col("count"), "risk_factor"))
    metrics = {
        "subject_summaries": reports["average_marks_by_subject"].agg(row_count),
        "semester_summaries": reports["average_marks_by_semester"].agg(row_count),
        "high_students": reports["high_performing_students"].agg(row_count),
        "low_students": reports["low_performing_students"].agg(row_count),
        "at_risk_students": reports["at_risk_students"].agg(row_count),
        "lowest_semester_mark": reports["average_marks_by_semester"].agg(
            F.min("average_mark")
        ),
        "highest_semester_mark": reports["average_marks_by_semester"].agg(
            F.max("average_mark")
        ),
        "leading_risk_factor": count_risk_factors(reports["at_risk_students"]).agg(
            top_risk_factor
        ),
    }
    one_row = reports["at_risk_students"].sparkSession.range(0, 1, numPartitions=1)
    return one_row.select(
        *(metric.scalar().alias(name) for name, metric in metrics.items())
    )


def _points(
    df: DataFrame, label_col: str, value_col: str, sort_key: Column, tiebreaker_col: str
) -> DataFrame:
    return df.select(
        F.col(label_col).alias("label"),
        F.col(value_col).cast("double").alias("value"),
        sort_key.cast("double").alias("place"),
        F.col(tiebreaker_col).alias("tie_break"),
    )
