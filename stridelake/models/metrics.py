"""Evaluate models on held-out examples and publish the metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.quality.results import publish_results
from stridelake.storage.lake import Lake, Table

MODEL_METRICS = Table("model_metrics", "models/metrics")

SCORE_LEVELS = 10_000


def root_mean_squared_error(labelled: DataFrame, prediction_col: str) -> DataFrame:
    """Compute the RMSE of the predicted distance over all examples represented by the labelled readings."""
    squared_error = F.col("examples") * (
        (F.col(prediction_col) - F.col("mean_distance")) ** 2
        + F.col("distance_variance")
    )
    return labelled.select(
        F.lit("rmse").alias("metric"),
        F.sqrt(F.sum(squared_error) / F.sum("examples")).alias("value"),
        F.zeroifnull(F.sum("examples")).alias("examples"),
    )


def area_under_roc(labelled: DataFrame, probability_col: str) -> DataFrame:
    """Compute the ROC AUC of the step probability. The value is null unless both classes are present.

    Probabilities are grouped into ``SCORE_LEVELS`` bins to bound the size of the ranking window.
    """
    metric = F.lit("auc").alias("metric")
    positives = F.col("positives")
    negatives = F.col("negatives")
    bins = labelled.groupBy(
        metric, F.floor(F.col(probability_col) * SCORE_LEVELS).alias("level")
    ).agg(
        F.sum(positives).alias("positives"),
        F.sum(F.col("examples") - positives).alias("negatives"),
    )
    # A positive outranks all negatives in lower bins. Ties within a bin count as half.
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("metric").orderBy("level"))
        - negatives / 2
    )
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return bins.withColumn("wins", positives * negatives_below).select(
        metric,
        F.try_divide(F.sum("wins"), total_pairs).alias("value"),
        F.zeroifnull(F.sum(positives + negatives)).alias("examples"),
    )


def report(lake: Lake, model_name: str, metrics: DataFrame) -> None:
    """Append a model's metrics to ``model_metrics``."""
    publish_results(
        lake, MODEL_METRICS, metrics.select(F.lit(model_name).alias("model"), "*")
    )
