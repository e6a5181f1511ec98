"""Fit regression models with Spark ML and return them as plain column expressions.

Each training iteration aggregates a small matrix across the cluster, and prediction is row-level
arithmetic, so neither is affected by data skew across elections.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, exp, greatest, least, lit, pmod, zeroifnull

NUM_FOLDS = 5

_HUBER_ITERATIONS = 2
# Logistic regression raises an error if it has not converged after this many iterations.
MAX_PASSES = 1000


def is_holdout() -> Column:
    """Return a predicate for the deterministic 20% of areas held out from all model training."""
    return pmod("election_id", lit(NUM_FOLDS)) == pmod("area_id", lit(NUM_FOLDS))


def fit_huber_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column, usual_error: float
) -> Column | None:
    """Fit a robust linear model and return its prediction, or None if ``train_df`` is empty.

    Rows with an absolute residual above ``usual_error`` are downweighted (Huber loss), so outliers
    such as mistyped counts do not distort the fit.
    """
    if train_df.isEmpty():
        return None
    estimator = GeneralizedLinearRegression(regParam=1e-6, weightCol="weight")
    prediction = _fit_linear_predictor(estimator, train_df, features, label, lit(1.0))
    for _ in range(_HUBER_ITERATIONS):
        weight = usual_error / greatest(F.abs(label - prediction), lit(usual_error))
        prediction = _fit_linear_predictor(estimator, train_df, features, label, weight)
    return prediction


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column | None:
    """Return the fitted probability that ``label`` is true, or None if ``train_df`` is empty."""
    if train_df.isEmpty():
        return None
    estimator = LogisticRegression(
        regParam=1e-3, weightCol="weight", maxIter=MAX_PASSES, tol=1e-4
    )
    return logistic(
        _fit_linear_predictor(estimator, train_df, features, label, lit(1.0))
    )


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability, clamped so it is never exactly 0."""
    return 1 / (1 + exp(least(-log_odds, lit(50.0))))


def _fit_linear_predictor(
    estimator: Estimator,
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column,
) -> Column:
    """Fit ``estimator`` and return its linear predictor. Null features are treated as 0."""
    inputs = [zeroifnull(feature.cast("double")) for feature in features]
    model = estimator.fit(
        train_df.select(
            array_to_vector(array(*inputs)).alias("features"),
            label.cast("double").alias("label"),
            weight.alias("weight"),
        )
    )
    if (
        isinstance(estimator, LogisticRegression)
        and model.summary.totalIterations >= MAX_PASSES
    ):
        raise RuntimeError(f"The fit did not converge in {MAX_PASSES} passes.")
    terms = (
        value * float(coefficient)
        for value, coefficient in zip(inputs, model.coefficients)
    )
    return sum(terms, lit(model.intercept))
