"""Model evaluation metrics, returned as single-row DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, try_divide

from jamgauge.operators.quantiles import histogram, with_cumulative_counts


def mean_absolute_errors(
    predictions: DataFrame, actual: str, predicted: str, baseline: str
) -> DataFrame:
    """Compute the mean absolute error of a model and of a baseline."""
    return predictions.agg(
        count("*").alias("n_rows"),
        avg(F.abs(col(predicted) - col(actual))).alias("model_error"),
        avg(F.abs(col(baseline) - col(actual))).alias("baseline_error"),
    )


def classification_metrics(
    predictions: DataFrame, label: str, probability: str
) -> DataFrame:
    """Compute the exact ROC AUC, with ties counting as half, and the Brier score."""
    n = col("n")
    n_pos = col("yes")
    score = col("value")
    counts = histogram(
        predictions, [], col(probability), yes=count_if(label).cast("double")
    )
    positives = F.sum(n_pos)
    negatives = F.sum(n - n_pos)
    mann_whitney_u = F.sum(n_pos * (col("below") + n / 2)) - positives * positives / 2
    return with_cumulative_counts(counts, []).agg(
        coalesce(F.sum(n), lit(0)).alias("n_rows"),
        (positives / F.sum(n)).alias("positive_share"),
        try_divide(mann_whitney_u, positives * negatives).alias("roc_area"),
        (F.sum(n_pos * (1 - score) ** 2 + (n - n_pos) * score**2) / F.sum(n)).alias(
            "brier_score"
        ),
    )
