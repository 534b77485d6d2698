"""Per-group linear regressions relating marks, attendance and GPA.

A least-squares fit needs only means and covariances. Spark computes these for all groups in a single
aggregation, so no group's rows are ever collected into one task, regardless of its size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCORE = "average_score"
_GPA = "gpa"
_ATTENDANCE = "attendance_percentage"

# Two predictors are treated as collinear if their unexplained variance fraction (1 - r^2) is below this value.
_COLLINEARITY_TOLERANCE = 1e-10


def attendance_correlation(master: DataFrame) -> DataFrame:
    """Compute each course's attendance-score Pearson correlation and slope, in points per percent attended."""
    covariance = F.covar_pop(_ATTENDANCE, _SCORE)
    correlation = covariance / F.sqrt(
        _variance_or_null(_ATTENDANCE) * _variance_or_null(_SCORE)
    )
    by_course = _drop_incomplete_rows(master).groupBy("course_id")
    return by_course.agg(
        F.count("*").alias("record_count"),
        F.when(F.abs(correlation) > 1, F.signum(correlation))
        .otherwise(correlation)
        .alias("correlation"),
        (
            F.nvl2(_variance_or_null(_SCORE), covariance, F.lit(0.0))
            / _variance_or_null(_ATTENDANCE)
        ).alias("points_per_percent"),
    )


def score_regression(master: DataFrame, min_records: int = 30) -> DataFrame:
    """Fit a least-squares regression of score on GPA and attendance for each department.

    The intercept, both weights and the RMSE are null if the fit has no unique solution.
    """
    by_department = _drop_incomplete_rows(master).groupBy("department")
    moments = by_department.agg(
        F.count("*").alias("record_count"),
        *(F.avg(name).alias(name) for name in (_SCORE, _GPA, _ATTENDANCE)),
        _variance_or_null(_GPA).alias("gg"),
        _variance_or_null(_ATTENDANCE).alias("aa"),
        F.var_pop(_SCORE).alias("ss"),
        F.covar_pop(_GPA, _ATTENDANCE).alias("ga"),
        F.covar_pop(_GPA, _SCORE).alias("gs"),
        F.covar_pop(_ATTENDANCE, _SCORE).alias("sa"),
    )
    # Solve the normal equations by Cramer's rule, using the covariances of GPA (g), attendance (a) and score (s).
    gg, aa, ss, ga, gs, sa = map(F.col, ("gg", "aa", "ss", "ga", "gs", "sa"))
    determinant = F.when(
        ga * ga < gg * aa * (1 - _COLLINEARITY_TOLERANCE), gg * aa - ga * ga
    )
    gpa_weight = (gs * aa - sa * ga) / determinant
    attendance_weight = (sa * gg - gs * ga) / determinant
    return moments.filter(F.col("record_count") >= min_records).select(
        "department",
        "record_count",
        (
            F.col(_SCORE)
            - gpa_weight * F.col(_GPA)
            - attendance_weight * F.col(_ATTENDANCE)
        ).alias("intercept"),
        gpa_weight.alias("gpa_weight"),
        attendance_weight.alias("attendance_weight"),
        # Rounding error can make the residual variance of a perfect fit slightly negative.
        F.sqrt(F.abs(ss - gpa_weight * gs - attendance_weight * sa)).alias("rmse"),
    )


def _drop_incomplete_rows(master: DataFrame) -> DataFrame:
    return master.dropna(subset=[_SCORE, _ATTENDANCE])


def _variance_or_null(column: str) -> Column:
    """Return a variance aggregate that is null for a constant column, whose computed variance may not be exactly 0."""
    return F.when(F.min(column) < F.max(column), F.nullifzero(F.var_pop(column)))
