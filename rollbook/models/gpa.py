"""Impute invalid GPAs by regression on marks and attendance, which is more accurate than mean imputation."""

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import rules
from rollbook.functions.rounding import rounded_mean
from rollbook.models.features import feature_vector, linear_prediction
from rollbook.operators.joins import join_one_to_one
from rollbook.plans.records import Records
from rollbook.plans.registers import normalize_students

# The number of enrollments at which a student's mean gets a shrinkage weight of 0.5.
_SHRINKAGE_PRIOR_COUNT = 2


def build_student_features(records: Records) -> DataFrame:
    """Return each registered student with their recorded GPA, if valid, and their score and attendance aggregates."""
    student_stats = records.master.groupBy("student_id").agg(
        rounded_mean("average_score").alias("score"),
        F.count("average_score").alias("score_count"),
        rounded_mean("attendance_percentage").alias("attendance"),
        F.count("attendance_percentage").alias("attendance_count"),
    )
    students = normalize_students(records.raw["students"]).select(
        "student_id", F.col("gpa").alias("recorded_gpa")
    )
    return join_one_to_one(students, student_stats, ["student_id"], "left")


def estimate_gpas(student_features: DataFrame) -> DataFrame:
    """Return each student's recorded and estimated GPA, coalesced in that order into ``filled_gpa``."""
    estimates = student_features.select(
        "student_id", "recorded_gpa", _fit(student_features).alias("estimated_gpa")
    )
    return estimates.withColumn(
        "filled_gpa", F.coalesce("recorded_gpa", "estimated_gpa")
    )


def evaluate_holdout(
    student_features: DataFrame, n_buckets: int = 5
) -> dict[str, float | None]:
    """Hold out one of ``n_buckets`` student hash buckets and return its GPA count, RMSE and GPA standard deviation."""
    is_holdout = F.pmod(F.xxhash64("student_id"), n_buckets) == 0
    error = _fit(student_features.filter(~is_holdout)) - F.col("recorded_gpa")
    metrics = student_features.filter(is_holdout).agg(
        F.count("recorded_gpa").alias("students"),
        F.sqrt(F.avg(error**2)).alias("root_mean_squared_error"),
        F.stddev_pop("recorded_gpa").alias("standard_deviation"),
    )
    return metrics.first().asDict()


def _build_features() -> list[Column]:
    """Build features that weight each mean by its enrollment count, so a student with no enrollments gets a typical GPA."""
    features = []
    for measure in ("score", "attendance"):
        count = F.zeroifnull(f"{measure}_count")
        shrinkage_weight = count / (count + _SHRINKAGE_PRIOR_COUNT)
        features += [shrinkage_weight, shrinkage_weight * F.zeroifnull(measure) / 100]
    return features


def _fit(train_df: DataFrame) -> Column:
    """Fit the model and return an estimated GPA expression, or a constant if there are fewer than two distinct GPAs."""
    examples = train_df.select(
        feature_vector(_build_features()), F.col("recorded_gpa").alias("label")
    ).dropna(subset="label")
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return F.lit(rules.DEFAULT_GPA if min_label is None else min_label)
    model = GeneralizedLinearRegression(family="gaussian", regParam=1e-4).fit(examples)
    min_gpa, max_gpa = map(F.lit, rules.GPA_RANGE)
    return F.least(
        F.greatest(linear_prediction(model, _build_features()), min_gpa), max_gpa
    )
