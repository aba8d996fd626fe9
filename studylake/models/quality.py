"""Hold out the latest day as a test set and evaluate predicted probabilities on it."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studylake.storage.scratch import materialize

QUALITY_SCHEMA = "cases bigint, auc double, log_loss double, base_log_loss double"
_AUC_ROUNDING_DIGITS = 4
_MAX_LOGIT = 12.0


class HoldoutSplit(NamedTuple):
    """The training set (all but the latest day), the test set (the latest day) and the training positive rate."""

    training: DataFrame
    test: DataFrame
    base_rate: float


def hold_out_latest_day(df: DataFrame) -> HoldoutSplit:
    """Split rows with ``dt``, ``hits`` and ``misses`` into training and test sets.

    Laplace smoothing keeps the base rate strictly between 0 and 1.
    """
    materialized = materialize(df)
    daily_counts = sorted(
        materialized.groupBy("dt")
        .agg(F.sum("hits").alias("hits"), F.sum("misses").alias("misses"))
        .collect()
    )
    hits = 1 + sum(day.hits for day in daily_counts[:-1])
    misses = 1 + sum(day.misses for day in daily_counts[:-1])
    is_test = F.col("dt") == (daily_counts[-1].dt if daily_counts else None)
    return HoldoutSplit(
        materialized.filter(~is_test),
        materialized.filter(is_test),
        hits / (hits + misses),
    )


def chance(logit: Column) -> Column:
    """Apply the sigmoid function, clipping the logit so the probability is strictly between 0 and 1."""
    return 1 / (
        1 + F.exp(-F.least(F.greatest(logit, F.lit(-_MAX_LOGIT)), F.lit(_MAX_LOGIT)))
    )


def _total_log_loss(probability: Column) -> Column:
    return -F.sum(
        F.col("hits") * F.log(probability) + F.col("misses") * F.log1p(-probability)
    )


def evaluate_predictions(
    predictions: DataFrame, probability_col: str, base_rate: float
) -> DataFrame:
    """Return one row with the ROC AUC, the log loss, and the baseline log loss of always predicting ``base_rate``.

    Each row of ``predictions`` holds counts of positive (``hits``) and negative (``misses``) examples. Probabilities
    are rounded to four decimals for ranking, so the curve has at most 10,001 points regardless of input size.
    """
    bins = predictions.groupBy(
        F.round(probability_col, _AUC_ROUNDING_DIGITS).alias("level")
    ).agg(
        F.sum("hits").alias("hit_count"),
        F.sum("misses").alias("miss_count"),
        _total_log_loss(F.col(probability_col)).alias("loss"),
        _total_log_loss(F.lit(base_rate)).alias("base_loss"),
    )
    window = Window.orderBy("level")
    ranked = bins.withColumn(
        "misses_below", F.sum("miss_count").over(window) - F.col("miss_count") / 2
    )
    return ranked.selectExpr(
        "coalesce(sum(hit_count + miss_count), 0) AS cases",
        "try_divide(try_divide(sum(hit_count * misses_below), sum(hit_count)), sum(miss_count)) AS auc",
        "sum(loss) / sum(hit_count + miss_count) AS log_loss",
        "sum(base_loss) / sum(hit_count + miss_count) AS base_log_loss",
    )
