"""Shared training utilities: the holdout day, leakage-free means and linear model fitting."""

from collections.abc import Sequence

from pyspark.ml import Predictor
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lanewise.functions.clock import day_start


def last_day_start(reports: DataFrame) -> int:
    """Return the start of the feed's last day, which is held out from training, or 0 if empty."""
    return reports.agg(day_start(F.max("time_s"))).first()[0] or 0


def feature_vector(features: Sequence[str | Column]) -> Column:
    """Assemble numeric, non-null columns into an MLlib ``features`` vector."""
    return array_to_vector(F.array(*features).cast("array<double>")).alias("features")


def shrunk_mean(value: Column, window: WindowSpec, prior_weight: float = 1) -> Column:
    """Compute the mean over a window, shrunk toward 0 by ``prior_weight`` pseudo-observations."""
    return F.zeroifnull(F.sum(value).over(window)) / (
        F.count(value).over(window) + prior_weight
    )


def leave_one_day_out_mean(
    value: Column, keys: Sequence[str], prior_weight: float
) -> Column:
    """Compute the shrunk mean per ``keys`` over all training days except the row's own.

    This avoids target leakage, so the feature has the same quality for training and test rows.
    Requires the ``is_training`` and ``day_start`` columns.
    """
    train_value = F.when(F.col("is_training"), value)
    key_window = Window.partitionBy(*keys)
    day_window = Window.partitionBy(*keys, "day_start")
    total = F.zeroifnull(F.sum(train_value).over(key_window)) - F.zeroifnull(
        F.sum(train_value).over(day_window)
    )
    return total / (
        F.count(train_value).over(key_window)
        - F.count(train_value).over(day_window)
        + prior_weight
    )


def fit_linear_predictor(
    estimator: Predictor, train_df: DataFrame, features: Sequence[str], label: Column
) -> Column:
    """Fit a linear model and return its linear predictor as a plain column expression."""
    examples = train_df.select(
        feature_vector(features), label.cast("double").alias("label")
    )
    model = estimator.fit(examples)
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
