"""Fit linear models with MLlib and apply them as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, tanh

from vidlake.workspace import checkpoint_with_metrics

HOLDOUT_MODULUS = 5
RIDGE = 1e-4
# Partial sums are merged in nondeterministic order. Rounding the coefficients makes fits reproducible.
COEFFICIENT_DIGITS = 6


def is_held_out(id_col: str) -> Column:
    """Return whether an id is in the 20% holdout set, which is scored but excluded from training."""
    return col(id_col) % HOLDOUT_MODULUS == 0


def fit_logistic_regression(
    training: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return the positive-class probability as an expression."""
    return 0.5 + 0.5 * tanh(_fit_glm(training, features, label, "binomial") / 2)


def fit_linear_regression(
    training: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a least-squares regression and return its prediction as an expression."""
    return _fit_glm(training, features, label, "gaussian")


def _fit_glm(
    training: DataFrame, features: Sequence[Column], label: Column, family: str
) -> Column:
    """Fit a GLM and return its linear predictor, or a constant if there are fewer than two distinct labels.

    Duplicate examples are first aggregated into one weighted row, so each solver iteration reads fewer rows.
    """
    feature_array = array(*[feature.cast("double") for feature in features])
    counts = training.groupBy(
        feature_array.alias("features"), label.cast("double").alias("label")
    ).count()
    examples, label_range = checkpoint_with_metrics(
        counts.withColumn("features", array_to_vector("features")),
        lowest=F.min("label"),
        highest=F.max("label"),
    )
    if label_range["lowest"] == label_range["highest"]:
        return lit(label_range["lowest"] or 0.0) if family == "gaussian" else lit(0.0)
    model = GeneralizedLinearRegression(
        family=family, regParam=RIDGE, weightCol="count"
    ).fit(examples)
    intercept, *weights = (
        round(float(value), COEFFICIENT_DIGITS)
        for value in [model.intercept, *model.coefficients]
    )
    return sum(
        (weight * feature.cast("double") for weight, feature in zip(weights, features)),
        lit(intercept),
    )
