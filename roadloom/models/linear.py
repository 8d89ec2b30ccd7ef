"""Linear models fitted with MLlib and scored as column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )

    def probability(self) -> Column:
        """Convert the score from log-odds to a probability."""
        return 1 / (1 + F.exp(-self.score()))


def fit_least_squares(
    df: DataFrame, features: Sequence[str], label: Column, reg_param: float = 1e-4
) -> LinearModel:
    """Fit a ridge regression with the normal equation solver, which needs a single pass over the data."""
    return _fit(
        LinearRegression(solver="normal", regParam=reg_param), df, features, label
    )


def fit_logistic(
    df: DataFrame, features: Sequence[str], label: Column, reg_param: float = 1e-4
) -> LinearModel:
    """Fit a logistic regression on a boolean label. Raise `ArithmeticError` if it does not converge."""
    estimator = LogisticRegression(
        family="binomial", regParam=reg_param, maxIter=_MAX_ITERATIONS, tol=1e-4
    )
    return _fit(estimator, df, features, label)


def _fit(
    estimator: Estimator, df: DataFrame, features: Sequence[str], label: Column
) -> LinearModel:
    """Fit the estimator, or return a model that always scores 0 if `df` is empty."""
    if df.isEmpty():
        return LinearModel(0.0, {})
    feature_vector = array_to_vector(
        F.array(*(F.col(name).cast("double") for name in features))
    )
    model = estimator.fit(
        df.select(feature_vector.alias("features"), label.cast("double").alias("label"))
    )
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise ArithmeticError(
            f"the regression did not converge in {_MAX_ITERATIONS} iterations"
        )
    return LinearModel(
        model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
    )
