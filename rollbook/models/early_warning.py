"""Midterm early-warning model for enrollments at risk of failing.

A logistic regression trained on earlier years predicts the final outcome from the data available at
midterm: the student's GPA, and the enrollment's marks and attendance up to that date.
"""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.rounding import rounded_score
from rollbook.functions.terms import term_halfway
from rollbook.models.features import feature_vector, linear_prediction
from rollbook.operators.joins import join_dimension
from rollbook.operators.rows import aggregate, empty_as_null
from rollbook.plans.enrollments import ENROLLMENT_KEY
from rollbook.plans.events import ATTENDANCE_SPEC
from rollbook.plans.records import Records
from rollbook.plans.summaries import (
    build_enrollment_results,
    is_failed,
    aggregate_raw_attendance,
)
from rollbook.rules import DEFAULT_THRESHOLDS, Thresholds
from rollbook.sources.scratch import materialize


def build_midterm_snapshot(
    records: Records, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each enrollment with its features as of midterm and its final ``failed`` label.

    ``failed`` is null for an enrollment without marks.
    """
    is_first_half = F.col("event_date") <= term_halfway("year", "term_name")
    grade_summary = aggregate(
        records.grades.withColumn("early", is_first_half),
        ENROLLMENT_KEY,
        average_score=rounded_score("score"),
        early_score=rounded_score("score", where="early"),
        early_marks=F.count_if("early"),
    )
    attendance_summary = aggregate_raw_attendance(
        ATTENDANCE_SPEC.valid_rows(records.raw["attendance"]).filter(is_first_half)
    )
    results = empty_as_null(
        build_enrollment_results(records.enrollments, grade_summary, attendance_summary)
    )
    return join_dimension(
        results, records.students.select("student_id", "gpa"), ["student_id"]
    ).select(
        "enrollment_id",
        *ENROLLMENT_KEY,
        "gpa",
        "early_score",
        F.zeroifnull("early_marks").alias("early_marks"),
        F.col("attendance_percentage").alias("early_attendance"),
        is_failed(thresholds).alias("failed"),
    )


def predict_failures(snapshot: DataFrame, year: int) -> DataFrame:
    """Return the enrollments for ``year`` with a ``fail_probability`` from a model trained only on earlier years."""
    enrollments = materialize(snapshot.filter(F.col("year") <= year))
    train_df = enrollments.filter(F.col("year") < year).dropna(subset="failed")
    return enrollments.filter(F.col("year") == year).withColumn(
        "fail_probability", _fit(train_df)
    )


def evaluate_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Compute evaluation metrics for the predictions with known outcomes.

    ROC AUC is None unless both failed and passed enrollments are present.
    """
    labelled = predictions.dropna(subset="failed").withColumn(
        "label", F.col("failed").cast("double")
    )
    metrics = labelled.agg(
        F.count("*").alias("enrollments"),
        F.count_if("failed").alias("failed"),
        F.avg((F.col("fail_probability") - F.col("label")) ** 2).alias(
            "mean_squared_error"
        ),
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="fail_probability")
    roc_auc = (
        evaluator.evaluate(labelled)
        if 0 < metrics.failed < metrics.enrollments
        else None
    )
    return metrics.asDict() | {"area_under_roc": roc_auc}


def _build_features() -> list[Column]:
    """Build the features. A mean of several early marks is more informative than one mark, so each case has its own slope."""
    score = F.zeroifnull("early_score") / 100
    mark_count = F.col("early_marks")
    has_one_mark = (mark_count == 1).cast("double")
    has_multiple_marks = (mark_count > 1).cast("double")
    return [
        F.col("gpa"),
        has_one_mark,
        has_one_mark * score,
        has_multiple_marks,
        has_multiple_marks * score,
        F.isnotnull("early_attendance").cast("double"),
        F.zeroifnull("early_attendance") / 100,
    ]


def _fit(train_df: DataFrame) -> Column:
    """Fit the model and return a failure probability expression, or a constant if there are fewer than two classes."""
    examples = train_df.select(
        feature_vector(_build_features()), F.col("failed").cast("double").alias("label")
    )
    failure_rate = examples.agg(F.zeroifnull(F.avg("label"))).first()[0]
    if failure_rate in (0, 1):
        return F.lit(failure_rate)
    # With so few features, Newton's method needs far fewer passes over the data than gradient descent.
    model = GeneralizedLinearRegression(family="binomial", regParam=1e-4, tol=1e-3).fit(
        examples
    )
    return 1 / (1 + F.exp(-linear_prediction(model, _build_features())))
