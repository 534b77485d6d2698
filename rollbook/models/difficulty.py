"""Course difficulty ratings, adjusted for the ability of the students in each course.

A score is modelled as the global mean plus a student effect and a course effect, fitted by ridge
regression. Given the course effects, the optimal student effects have a closed form, which leaves a
positive definite linear system in the course effects alone. It is solved with the conjugate gradient
method. Each iteration is one pass over the student-course pairs, so the course-by-course matrix
is never materialized and the vectors stay in DataFrames.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.rounding import to_hundredths
from rollbook.operators.joins import join_dimension
from rollbook.operators.rows import aggregate, select_columns
from rollbook.plans.summaries import filter_scored
from rollbook.sources.scratch import materialize, materialize_measured

_COURSE_STATE = [
    "course_id",
    "record_count",
    "diagonal",
    "margin",
    "effect",
    "residual",
    "direction",
]


def estimate_course_difficulty(
    master: DataFrame,
    penalty: float = 5.0,
    tolerance: float = 5e-4,
    max_iter: int = 500,
) -> DataFrame:
    """Estimate each course's ``adjusted_mark``, the expected score of an average student. Lower means harder.

    Args:
        penalty: L2 regularization strength, which shrinks ratings based on few records towards the mean.
        tolerance: Guaranteed bound on each mark's relative error from the exact solution.
    """
    grouped = (
        filter_scored(master)
        .dropna(subset="course_id")
        .groupBy("student_id", "course_id")
    )
    pairs, totals = materialize_measured(
        grouped.agg(
            F.count("*").alias("attempts"),
            F.sum(to_hundredths("average_score")).alias("points"),
        ),
        attempts=F.sum("attempts"),
        points=F.sum("points"),
    )
    mean = totals["points"] / 100 / totals["attempts"] if totals["attempts"] else 0.0
    courses = _solve_conjugate_gradient(
        pairs,
        materialize(_initial_state(pairs, mean, penalty)),
        mean,
        penalty,
        tolerance,
        max_iter,
    )
    return courses.select(
        "course_id", "record_count", (F.col("effect") + mean).alias("adjusted_mark")
    )


def _initial_state(pairs: DataFrame, mean: float, penalty: float) -> DataFrame:
    """Build the per-course solver state: right-hand side (``residual``), ``diagonal`` and row sum (``margin``)."""
    attempts = F.col("attempts")
    deviation = F.col("points") / 100 - attempts * mean
    weighted_pairs = pairs.withColumns(
        {
            "share": _pair_weight(penalty),
            "student_surplus": _sum_over_student(deviation),
        }
    )
    weight = F.col("share")
    state = aggregate(
        weighted_pairs,
        ["course_id"],
        record_count=F.sum(attempts),
        diagonal=F.sum(attempts * (1 - weight)) + penalty,
        margin=(F.sum(weight) + 1) * penalty,
        residual=F.sum(deviation - weight * F.col("student_surplus")),
    )
    return state.withColumns({"effect": F.lit(0.0), "direction": F.lit(0.0)})


def _solve_conjugate_gradient(
    pairs: DataFrame,
    courses: DataFrame,
    mean: float,
    penalty: float,
    tolerance: float,
    max_iter: int,
) -> DataFrame:
    """Solve for the course effects using conjugate gradients with a Jacobi (diagonal) preconditioner."""
    effect = F.col("effect")
    residual = F.col("residual")
    direction = F.col("direction")
    prev_residual_sq_norm = float("inf")
    for _ in range(max_iter):
        residual_sq_norm, error_bound, min_abs_mark = courses.agg(
            F.sum(residual * residual / F.col("diagonal")),
            # This bound holds because the matrix is diagonally dominant with no positive off-diagonal entries.
            F.max(F.abs(residual) / F.col("margin")),
            F.min(F.abs(effect + mean)),
        ).first()
        if not residual_sq_norm or error_bound <= max(
            tolerance * (min_abs_mark - error_bound), 1e-9
        ):
            return courses
        with_direction = courses.withColumn(
            "direction",
            residual / F.col("diagonal")
            + direction * (residual_sq_norm / prev_residual_sq_norm),
        )
        courses, metrics = materialize_measured(
            _with_matrix_vector_product(pairs, with_direction, penalty),
            curvature=F.sum(direction * F.col("product")),
        )
        step_size = residual_sq_norm / metrics["curvature"]
        updates = {
            "effect": effect + direction * step_size,
            "residual": residual - F.col("product") * step_size,
        }
        courses = courses.withColumns(updates).select(_COURSE_STATE)
        prev_residual_sq_norm = residual_sq_norm
    raise RuntimeError(f"Course ratings did not settle within {max_iter} steps")


def _with_matrix_vector_product(
    pairs: DataFrame, courses: DataFrame, penalty: float
) -> DataFrame:
    """Add a ``product`` column holding the system matrix multiplied by the ``direction`` vector."""
    pairs_with_direction = join_dimension(
        pairs, courses.select("course_id", "direction"), ["course_id"]
    )
    # The part of a change in the course effects that refitting the student effects would offset.
    student_offset = _pair_weight(penalty) * _sum_over_student(
        F.col("attempts") * F.col("direction")
    )
    offsets_by_course = aggregate(
        pairs_with_direction.withColumn("response", student_offset),
        ["course_id"],
        absorbed=F.sum("response"),
    )
    product = (F.col("record_count") + penalty) * F.col("direction") - F.col("absorbed")
    return select_columns(
        courses.join(offsets_by_course, "course_id"), *_COURSE_STATE, product=product
    )


def _sum_over_student(value: Column) -> Column:
    """Sum ``value`` over a per-student window, which holds at most one row per course."""
    return F.sum(value).over(Window.partitionBy("student_id"))


def _pair_weight(penalty: float) -> Column:
    """Return the weight of a student-course pair in that student's effect."""
    attempts = F.col("attempts")
    return attempts / (_sum_over_student(attempts) + penalty)
