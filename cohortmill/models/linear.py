"""Linear models fitted with Spark ML and returned as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, lit, pmod, xxhash64

RIDGE_PENALTY = 1e-3


def fit_logistic_regression(
    df: DataFrame, feature_cols: Sequence[str], label: Column
) -> Column:
    """Fit a logistic regression and return the predicted probability that ``label`` is true.

    Falls back to the Laplace-smoothed positive rate unless both classes are present.
    """
    num_rows, num_positive = df.agg(count("*"), count_if(label)).first()
    if num_positive in (0, num_rows):
        return lit((num_positive + 1) / (num_rows + 2))
    return 1 / (1 + exp(-_fit_linear_predictor(df, feature_cols, label, "binomial")))


def fit_linear_regression(
    df: DataFrame, feature_cols: Sequence[str], label: Column
) -> Column:
    """Fit a linear regression and return the predicted ``label``.

    Falls back to the label's value if it is constant, or 0 if there are no labels.
    """
    min_label, max_label = df.agg(F.min(label), F.max(label)).first()
    if min_label == max_label:
        return lit(float(min_label or 0))
    return _fit_linear_predictor(df, feature_cols, label, "gaussian")


def assign_fold(key_col: str, num_folds: int) -> Column:
    """Hash each key to a deterministic fold, so rows can be scored without label leakage."""
    return pmod(xxhash64(key_col), lit(num_folds))


def _fit_linear_predictor(
    df: DataFrame, feature_cols: Sequence[str], label: Column, family: str
) -> Column:
    """Fit a GLM and return its linear predictor. With few features, IRLS needs few passes."""
    labelled = df.select(*feature_cols, label.cast("double").alias("label"))
    training_data = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(labelled)
    model = GeneralizedLinearRegression(
        family=family, regParam=RIDGE_PENALTY, tol=1e-4
    ).fit(training_data)
    terms = [
        col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    ]
    return sum(terms, lit(model.intercept))
