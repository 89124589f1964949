"""Bounded training samples and a small logistic regression for classifiers
that are fitted on the driver and applied to whole corpora in tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks that read the texts of a training sample.
SAMPLE_TASKS = 8


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, most: int,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts and 0/1 labels (text, label) of at most ``most`` labelled rows,
    picked by a hash of the id so that every run takes the same ones."""
    chosen = (labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).cast("long").alias("id")).agg(F.max(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(most))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), "id").repartition(SAMPLE_TASKS, "id").select("text", "label")


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -35, 35)))


def steepest(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, count: int, width: int) -> float:
    """Largest eigenvalue of the rows' mean outer product, by power iteration,
    with a margin; it bounds the step that descent may take."""
    direction, size = np.ones(width), 1.0
    for _ in range(30):
        direction = np.bincount(columns, values * np.bincount(rows, values * direction[columns], count)[rows], width) / count
        size = np.linalg.norm(direction)
        if not size:
            break
        direction /= size
    return 1.1 * size


def logistic_regression(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, target: np.ndarray, width: int,
                        ridge: float = 1e-4, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights (width, classes) and biases of a softmax regression on sparse
    rows, by accelerated gradient descent. ``target`` is one-hot."""
    count, classes = target.shape
    weights, bias = np.zeros((width, classes)), np.log(target.mean(0) + 1e-6)
    rate = 1 / (0.5 * (steepest(rows, columns, values, count, width) + 1) + ridge)
    ahead, ahead_bias, momentum = weights, bias, 1.0
    for _ in range(steps):
        scores = np.stack([np.bincount(rows, values * ahead[columns, c], count) for c in range(classes)], 1) + ahead_bias
        scores = np.exp(scores - scores.max(1, keepdims=True))
        error = (scores / scores.sum(1, keepdims=True) - target) / count
        slope = np.stack([np.bincount(columns, values * error[rows, c], width) for c in range(classes)], 1) + ridge * ahead
        after, after_bias = ahead - rate * slope, ahead_bias - rate * error.sum(0)
        grown = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        pull = (momentum - 1) / grown
        ahead, ahead_bias = after + pull * (after - weights), after_bias + pull * (after_bias - bias)
        weights, bias, momentum = after, after_bias, grown
    return weights, bias
