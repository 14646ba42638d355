"""Shared training utilities: bounded stratified sampling of labelled documents and optimisation helpers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64


def sample_per_class(
    docs: DataFrame, labels: DataFrame, label_col: str, per_class: int
) -> DataFrame:
    """Sample up to ``per_class`` documents per class, returning ``text``, ``label``, ``weight`` and ``draw``.

    ``labels`` must contain ``doc_id`` and the column named by ``label_col``. Values other than 0 and 1
    are ignored, and conflicting labels for an ID resolve to the maximum. ``weight`` is the number of
    labelled documents a row represents, and ``draw`` is a hash of its ID, used as a pseudorandom sort
    key. Sampling is deterministic given the IDs, and only the sampled texts are shuffled.
    """
    labelled_df = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", xxhash64("doc_id"))
    )
    class_counts = dict(labelled_df.groupBy("label").count().collect())

    def sample_class(label: int) -> DataFrame:
        class_size = class_counts.get(label, 1)
        # Hashes are uniform, so a loose prefilter avoids sending every partition's top rows to the final task.
        is_candidate = col("draw") / 2.0**64 + 0.5 <= (2 * per_class + 100) / class_size
        sample_df = (
            labelled_df.filter((col("label") == label) & is_candidate)
            .orderBy("draw")
            .limit(per_class)
        )
        return sample_df.withColumn("weight", lit(max(class_size / per_class, 1.0)))

    return (
        docs.select("doc_id", "text")
        .join(broadcast(sample_class(0).union(sample_class(1))), "doc_id")
        .groupBy("draw", "label", "weight")
        .agg(F.max(col("text").cast("string")).alias("text"))
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflowing on extreme values."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def smooth_labels(labels: np.ndarray) -> np.ndarray:
    """Smooth binary labels with the rule of succession, as in Platt scaling, so calibration cannot diverge."""
    positives = np.count_nonzero(labels)
    return np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )


class Adagrad:
    """Adagrad optimiser that updates one array in place, with a decaying learning rate per parameter."""

    def __init__(self, values: np.ndarray, rate: float, damping: float = 1e-3):
        self._values, self._rate = values, rate
        self._squares = np.full_like(values, damping)

    def step(self, gradient: np.ndarray) -> None:
        """Apply one gradient descent update."""
        self._squares += gradient**2
        self._values -= self._rate * gradient / np.sqrt(self._squares)
