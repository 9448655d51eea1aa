"""Logistic regression on a bounded sample, with sampling and calibration helpers."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, xxhash64


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Return doc_id and label for up to `sample_size` documents, sampled by a hash of their id.

    Labels other than 0 and 1 are ignored, as are documents labelled both 0 and 1.
    """
    typed_labels = labels.select(col("doc_id").cast("long"), col("label").cast("int"))
    return (
        typed_labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter(col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"))
        .limit(sample_size)
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


class LogisticModel(NamedTuple):
    weights: np.ndarray
    intercept: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.intercept

    def probability(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.log_odds(features))


def fit(
    features: np.ndarray, targets: np.ndarray, ridge: float, weights=1.0
) -> LogisticModel:
    """Fit an L2-regularised logistic regression using Newton's method with step halving.

    With no training rows, the model always predicts a probability of 0.5.
    """
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.append(np.full(features.shape[1], ridge), 1e-3)

    def loss(beta: np.ndarray) -> float:
        z = design @ beta
        return (
            np.sum(weights * (np.logaddexp(0, z) - targets * z)) + penalty @ beta**2 / 2
        )

    beta = np.zeros(design.shape[1])
    while True:
        p = sigmoid(design @ beta)
        gradient = design.T @ (weights * (p - targets)) + penalty * beta
        hessian = (design.T * (weights * p * (1 - p))) @ design + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        prev_loss = loss(beta)
        while loss(beta - step) > prev_loss:
            step /= 2
        beta -= step
        if not prev_loss - loss(beta) > 1e-6:
            return LogisticModel(beta[:-1], float(beta[-1]))


def calibrate(scores: np.ndarray, labels: np.ndarray) -> LogisticModel:
    """Fit Platt scaling to one or more score columns, using Platt's smoothed targets."""
    n_pos = labels.sum()
    targets = np.where(
        labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2)
    )
    return fit(scores, targets, ridge=1e-2)
