"""Fit linear models with MLlib and return them as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Light regularisation keeps the fit stable with collinear features or few rows.
_REG_PARAM = 1e-3


def fit_linear(train_df: DataFrame, features: Sequence[str], target: Column) -> Column:
    """Fit a linear regression and return its prediction of ``target``, or 0 without training rows."""
    if train_df.isEmpty():
        return F.lit(0.0)
    model = LinearRegression(solver="normal", regParam=_REG_PARAM).fit(
        _to_training_data(train_df, features, target)
    )
    return _linear_predictor(features, model.coefficients, model.intercept)


def fit_logistic(train_df: DataFrame, features: Sequence[str], label: Column) -> Column:
    """Fit a logistic regression and return the probability that ``label`` is true.

    Falls back to the Laplace-smoothed positive rate unless both classes are present.
    """
    row_count, positive_count = train_df.agg(F.count("*"), F.count_if(label)).first()
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 2))
    model = LogisticRegression(regParam=_REG_PARAM, tol=1e-5).fit(
        _to_training_data(train_df, features, label)
    )
    return 1 / (
        1 + F.exp(-_linear_predictor(features, model.coefficients, model.intercept))
    )


def clip_feature(value: Column, limit: float) -> Column:
    """Clip a feature to ``[-limit, limit]`` so that one outlier can't dominate. Nulls become 0."""
    return F.greatest(
        F.lit(-limit), F.least(F.lit(limit), F.coalesce(value, F.lit(0.0)))
    )


def _to_training_data(
    df: DataFrame, features: Sequence[str], label: Column
) -> DataFrame:
    return df.select(
        array_to_vector(F.array(*features)).alias("features"),
        label.cast("double").alias("label"),
    )


def _linear_predictor(
    features: Sequence[str], weights: Sequence[float], intercept: float
) -> Column:
    return sum(
        (F.col(name) * float(weights[i]) for i, name in enumerate(features)),
        F.lit(intercept),
    )
