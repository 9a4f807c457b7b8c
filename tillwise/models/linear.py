"""Linear models fitted with MLlib and returned as column expressions, so that scoring needs no UDF.

All models are solved from normal equations aggregated on the executors. This takes few passes over the
training data, and the result does not depend on its partitioning.
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, exp, greatest, lit

# A small ridge penalty keeps the coefficients finite under collinearity or perfect separation.
_RIDGE_PENALTY = 1e-4


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[Column], target: Column, fallback: Column
) -> Column:
    """Fit a logistic regression and return the probability of boolean `target`, or `fallback` if a class is missing."""
    row_count, positive_count = train_df.agg(count("*"), count_if(target)).first()
    if positive_count in (0, row_count):
        return fallback
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=_RIDGE_PENALTY + 1 / row_count
    )
    model = estimator.fit(_build_training_set(train_df, features, target, 1))
    return 1 / (
        1 + exp(-(weighted_sum(model.coefficients, features) + model.intercept))
    )


def fit_least_squares(
    train_df: DataFrame,
    features: Sequence[Column],
    target: Column,
    weight: Column | int = 1,
    ridge: float = _RIDGE_PENALTY,
) -> list[float]:
    """Return the coefficients of a weighted least-squares fit with no intercept. `target` must not be constant."""
    estimator = GeneralizedLinearRegression(
        fitIntercept=False, weightCol="weight", regParam=ridge
    )
    return (
        estimator.fit(_build_training_set(train_df, features, target, weight))
        .coefficients.toArray()
        .tolist()
    )


def fit_median_regression(
    train_df: DataFrame,
    features: Sequence[Column],
    target: Column,
    guess: Column,
    iterations: int = 6,
) -> Column:
    """Return least-absolute-error predictions, fitted by iteratively reweighted least squares starting from `guess`."""
    for _ in range(iterations):
        weight = 1 / greatest(F.abs(target - guess), F.abs(guess) * 0.02, lit(1.0))
        guess = weighted_sum(
            fit_least_squares(train_df, features, target, weight), features
        )
    return guess


def has_variance(df: DataFrame, target: Column) -> bool:
    """Return whether `target` has more than one distinct value, which is required to fit a model."""
    return bool(df.agg(F.min(target) < F.max(target)).first()[0])


def weighted_sum(coefficients: Sequence[float], features: Sequence[Column]) -> Column:
    """Return the linear combination of `features` with the given `coefficients`."""
    return sum(
        feature.cast("double") * float(coefficient)
        for coefficient, feature in zip(coefficients, features)
    )


def _build_training_set(
    df: DataFrame, features: Sequence[Column], target: Column, weight: Column | int
) -> DataFrame:
    feature_vector = array_to_vector(
        array(*(feature.cast("double") for feature in features))
    )
    return df.select(feature_vector, target.cast("double"), lit(weight)).toDF(
        "features", "label", "weight"
    )
