"""Helpers for using column expressions with MLlib's linear models."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F

# Round fitted weights for reproducibility: their last digits depend on task completion order.
_WEIGHT_DECIMALS = 6


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble the ``features`` vector column expected by MLlib estimators."""
    return array_to_vector(F.array(*features)).alias("features")


def linear_prediction(
    model: GeneralizedLinearRegressionModel, features: Sequence[Column]
) -> Column:
    """Return the model's linear predictor (intercept plus weighted features) as a column expression."""
    intercept, *weights = (
        round(float(weight), _WEIGHT_DECIMALS)
        for weight in (model.intercept, *model.coefficients)
    )
    return sum(
        (feature * weight for feature, weight in zip(features, weights, strict=True)),
        F.lit(intercept),
    )
