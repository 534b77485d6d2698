"""Approximate aggregations using mergeable sketches, whose size does not grow with the event count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import join_dimension
from rollbook.operators.rows import explode_rows

PERCENTILES = {"p10": 0.10, "p25": 0.25, "p50": 0.50, "p75": 0.75, "p90": 0.90}


def estimate_active_students(
    attendance: DataFrame, courses: DataFrame, precision: int = 14
) -> DataFrame:
    """Estimate the number of distinct students present in each department by month, by year and overall.

    Attendance records are aggregated once into monthly HyperLogLog sketches, which are merged for longer periods.

    Args:
        precision: Base-2 logarithm of the sketch's bucket count. 14 gives a standard error of 0.8 percent.
    """
    present = attendance.filter(F.col("attended_flag") == 1)
    with_department = join_dimension(
        present, courses.select("course_id", "department"), ["course_id"]
    )
    monthly = with_department.groupBy(
        "department", F.trunc("event_date", "month").alias("month")
    ).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg("student_id", precision).alias("students"),
    )
    month_start = F.col("month").cast("string")
    periods = {
        "month": month_start.substr(1, len("yyyy-mm")),
        "year": month_start.substr(1, len("yyyy")),
        "all": "all",
    }
    exploded = monthly.select(
        "*",
        explode_rows(
            {"level": level, "period": period} for level, period in periods.items()
        ),
    )
    return exploded.groupBy("level", "department", "period").agg(
        F.sum("rows").alias("present_count"),
        F.hll_sketch_estimate(F.hll_union_agg("students")).alias("estimated_students"),
    )


def estimate_score_percentiles(grades: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate percentiles of individual scores per course and assignment type.

    Args:
        accuracy: Approximation accuracy. The relative rank error is at most ``1 / accuracy``.
    """
    grouped = grades.groupBy("course_id", "assignment_type")
    estimates = F.percentile_approx("score", list(PERCENTILES.values()), accuracy)
    return grouped.agg(
        F.count("*").alias("mark_count"),
        F.min("score").alias("min_score"),
        *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        F.max("score").alias("max_score"),
    )
