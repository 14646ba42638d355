"""Text quality classifier: a two-layer MLP over random-indexing word vectors pooled per document.

Random indexing (Kanerva et al., 2000) assigns each word a sparse random *index* vector, derived from
its hash, and represents a word as the sum of its neighbours' index vectors. Partial sums can be merged,
so the vectors are learned in one aggregation over the corpus. Each frequent word has its own embedding
row, so the table grows with the vocabulary. Rare and unseen words share hash buckets. To offset those
collisions, each word vector also includes a *shape* embedding: capitalisation, digits, length and ending.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from forgepulse.llm.arrays import (
    SortedKeyIndex,
    combine_hashes,
    reduce_lists,
    to_list_array,
)
from forgepulse.llm.text import (
    OTHER,
    Columns,
    Spans,
    TextBlock,
    collect_arrays,
    map_batches,
    summarize_texts,
    with_text_columns,
)
from forgepulse.llm.training import Adagrad, sample_per_class, sigmoid, smooth_labels
from forgepulse.session import cut_lineage, temporary_steps

# Embedding table layout: rare-word hash buckets, then shape buckets, then one row per frequent word.
RARE_ROWS = 1 << 14
SHAPE_ROWS = 1 << 10
DIMENSIONS = 48
SHARED_ROWS = RARE_ROWS + SHAPE_ROWS
FEATURES = DIMENSIONS + 3

# Minimum count and relative corpus frequency for a word to enter the vocabulary.
MIN_WORD_COUNT, MIN_WORD_SHARE = 5, 1e-6
BLOCKS_PER_COUNT = 64

TRAINING_DOCUMENTS_PER_CLASS = 10_000
HIDDEN_UNITS = 48
STEPS = 1_500
BATCH_ROWS = 128
WEIGHT_DECAY = 1e-4

# Every Nth training document is held out for temperature calibration.
CALIBRATION_INTERVAL = 5
TEMPERATURES = np.geomspace(0.25, 8, 61)


@dataclass(frozen=True)
class WordVectors:
    """Vocabulary of frequent word hashes and the embedding table, indexed by (dimension, row)."""

    vocabulary: SortedKeyIndex
    table: np.ndarray


def _count_words(blocks: Iterator[TextBlock]) -> Iterator[Columns]:
    """Yield partial counts per word hash for each group of ``BLOCKS_PER_COUNT`` blocks."""
    while hashes := [
        block.hashes(block.words()) for block in islice(blocks, BLOCKS_PER_COUNT)
    ]:
        word_hashes, counts = np.unique(np.concatenate(hashes), return_counts=True)
        yield {"word": word_hashes.view(np.int64), "uses": counts}


def build_vocabulary(
    docs: DataFrame, min_count: int, min_share: float
) -> SortedKeyIndex:
    """Index the hashes of words that meet both ``min_count`` and ``min_share``, in ascending order."""
    partial_counts = summarize_texts(docs, "word long, uses long", _count_words)
    with temporary_steps():
        counts = cut_lineage(
            partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
        )
        total = counts.agg(F.sum("uses")).first()[0] or 0
        (word_hashes,) = collect_arrays(
            counts.filter(col("uses") >= max(min_count, min_share * total)).select(
                "word"
            )
        )
    return SortedKeyIndex(np.sort(word_hashes.view(np.uint64)))


def _lookup_embedding_rows(
    vocabulary: SortedKeyIndex, block: TextBlock
) -> tuple[Spans, np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's word spans, word hashes, word embedding rows and shape embedding rows."""
    words, classes = block.words(), block.classes()
    hashes, last = block.hashes(words), words.end - 1
    ending = np.where(classes[last] == OTHER, block.points[last], classes[last])
    second = np.minimum(words.start + 1, last)
    shapes = combine_hashes(
        classes[words.start],
        classes[second],
        ending,
        np.minimum((last - words.start) // 4, 4),
    )
    rare_rows = hashes & (RARE_ROWS - 1)
    shape_rows = RARE_ROWS + (shapes & (SHAPE_ROWS - 1))
    vocab_ids = vocabulary.find(hashes)
    word_rows = np.where(
        vocab_ids < 0, rare_rows.view(np.int64), SHARED_ROWS + vocab_ids
    )
    return words, hashes, word_rows, shape_rows.view(np.int64)


def _sum_contexts(
    vocabulary: SortedKeyIndex, blocks: Iterator[TextBlock]
) -> Iterator[Columns]:
    """Yield the neighbour count and summed neighbour index vectors for each embedding row used in a partition."""
    sums = np.zeros((SHARED_ROWS + len(vocabulary)) * DIMENSIONS, np.int64)
    neighbour_counts = np.zeros(SHARED_ROWS + len(vocabulary), np.int64)
    for block in blocks:
        words, hashes, *embedding_rows = _lookup_embedding_rows(vocabulary, block)
        right = np.flatnonzero(words.follows())
        # Each index vector has one +1 and one -1, with separate positions for left and right neighbours.
        dims = (hashes.view(np.uint16) % DIMENSIONS).reshape(-1, 4).T
        for word, neighbour, (plus_dims, minus_dims) in (
            (right, right - 1, dims[:2]),
            (right - 1, right, dims[2:]),
        ):
            plus_dims = plus_dims[neighbour]
            minus_dims = minus_dims[neighbour]
            for rows in embedding_rows:
                rows = rows[word]
                np.add.at(neighbour_counts, rows, 1)
                np.add.at(sums, rows * DIMENSIONS + plus_dims, 1)
                np.add.at(sums, rows * DIMENSIONS + minus_dims, -1)
    used_rows = np.flatnonzero(neighbour_counts)
    totals = {
        f"d{dimension}": sums[used_rows * DIMENSIONS + dimension]
        for dimension in range(DIMENSIONS)
    }
    yield {"row": used_rows, "neighbours": neighbour_counts[used_rows], **totals}


def _normalize_vectors(
    overall: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Centre and L2-normalise each row's context sum. ``overall`` is the sum over all rows."""
    for batch in batches:
        rows, neighbour_counts, *sums = (column.to_numpy() for column in batch.columns)
        # Subtract the mean context scaled by neighbour count, so common words do not dominate every vector.
        vectors = np.array(sums, float) - np.outer(
            overall[1:], neighbour_counts / max(overall[0], 1)
        )
        vectors /= np.maximum(np.linalg.norm(vectors, axis=0), 1e-9)
        offsets = DIMENSIONS * np.arange(len(rows) + 1)
        yield {
            "row": rows,
            "vector": to_list_array(vectors.T.astype(np.float32).ravel(), offsets),
        }


def learn_word_vectors(
    docs: DataFrame, min_count: int = MIN_WORD_COUNT, min_share: float = MIN_WORD_SHARE
) -> WordVectors:
    """Learn unit-length context vectors from the corpus. Unused embedding rows are zero.

    Centring and normalisation run on the executors, so only the final table is collected to the driver.
    """
    vocabulary = build_vocabulary(docs, min_count, min_share)
    sum_cols = ["neighbours", *(f"d{dimension}" for dimension in range(DIMENSIONS))]
    schema = ", ".join(f"{name} long" for name in ["row", *sum_cols])
    partial_sums = summarize_texts(docs, schema, partial(_sum_contexts, vocabulary))
    table = np.zeros((DIMENSIONS, SHARED_ROWS + len(vocabulary)), np.float32)
    with temporary_steps():
        sums_df = cut_lineage(
            partial_sums.groupBy("row").sum(*sum_cols).toDF("row", *sum_cols)
        )
        overall = np.array(
            [total or 0 for total in sums_df.groupBy().sum(*sum_cols).first()], float
        )
        vectors_df = map_batches(
            sums_df,
            "row long, vector array<float>",
            partial(_normalize_vectors, overall),
        )
        for batch in vectors_df.toArrow().to_batches():
            table[:, batch["row"].to_numpy()] = (
                batch["vector"].flatten().to_numpy().reshape(-1, DIMENSIONS).T
            )
    return WordVectors(vocabulary, table)


def pool_features(vectors: WordVectors, block: TextBlock) -> np.ndarray:
    """Return each text's mean word vector, its norm, the mean adjacent-word distance and the log word count."""
    words, _, word_rows, shape_rows = _lookup_embedding_rows(vectors.vocabulary, block)
    lengths = np.diff(words.bounds)
    has_previous = words.follows()
    means = np.empty((len(block), DIMENSIONS))
    sq_distances = np.zeros(len(words), np.float32)
    for dimension, values in enumerate(vectors.table):
        coordinates = values.take(word_rows) + values.take(shape_rows)
        means[:, dimension] = reduce_lists(coordinates, words.bounds)
        sq_distances[1:] += np.diff(coordinates) ** 2
    means /= np.maximum(lengths, 1)[:, None]
    # Unrelated words are about 2 apart. Smooth with one such distance so a one-word text does not look repetitive.
    mean_distance = (
        reduce_lists(np.sqrt(sq_distances) * has_previous, words.bounds) + 2
    ) / np.maximum(lengths, 1)
    return np.column_stack(
        [means, np.linalg.norm(means, axis=1), mean_distance, np.log1p(lengths)]
    )


@dataclass(frozen=True)
class MLPClassifier:
    """Binary classifier with standardised inputs, one ReLU hidden layer and a single output."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass and return the standardised inputs, hidden activations and logits."""
        inputs = (features - self.centre) / self.spread
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias


def fit_mlp(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> MLPClassifier:
    """Train the MLP by backpropagation on weighted cross-entropy. With no training rows, all logits are 0."""
    rng = np.random.default_rng(0)
    parameters = (
        rng.normal(0, FEATURES**-0.5, (FEATURES, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS),
        np.zeros(1),
    )
    if not len(labels):
        return MLPClassifier(np.zeros(FEATURES), np.ones(FEATURES), *parameters)
    network = MLPClassifier(features.mean(0), features.std(0) + 1e-3, *parameters)
    optimisers = [Adagrad(parameter, rate=0.1) for parameter in parameters]
    for batch_idx in rng.integers(len(labels), size=(STEPS, BATCH_ROWS)):
        inputs, hidden, logits = network.layers(features[batch_idx])
        error = (
            (sigmoid(logits) - labels[batch_idx])
            * weights[batch_idx]
            / weights[batch_idx].sum()
        )
        hidden_error = np.outer(error, network.output_weights) * (hidden > 0)
        gradients = (
            inputs.T @ hidden_error,
            hidden_error.sum(0),
            error @ hidden,
            error.sum(),
        )
        for optimiser, parameter, gradient in zip(
            optimisers, parameters, gradients, strict=True
        ):
            optimiser.step(gradient + WEIGHT_DECAY * parameter)
    return network


def fit_temperature(
    logits: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> float:
    """Return the temperature that minimises cross-entropy on held-out rows, or 1 if there are none."""
    if not len(labels):
        return 1.0
    scaled = logits / TEMPERATURES[:, None]
    return float(
        TEMPERATURES[
            np.argmin(
                (np.logaddexp(0, scaled) - smooth_labels(labels) * scaled) @ weights
            )
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """The word vectors, classifier and calibration temperature needed to score a text."""

    vectors: WordVectors
    network: MLPClassifier
    temperature: float

    def score(self, block: TextBlock) -> np.ndarray:
        """Return the probability that each text is high quality."""
        return sigmoid(
            self.network.layers(pool_features(self.vectors, block))[-1]
            / self.temperature
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    documents_per_class: int = TRAINING_DOCUMENTS_PER_CLASS,
    min_word_count: int = MIN_WORD_COUNT,
    min_word_share: float = MIN_WORD_SHARE,
) -> QualityModel:
    """Learn word vectors from all ``docs`` and train the classifier on ``labels`` (``doc_id``, ``quality``).

    Training samples at most ``documents_per_class`` documents per class, weighted to the original class
    distribution. Only their pooled features are collected. Without labels, every score is 0.5.
    Words meeting ``min_word_count`` and ``min_word_share`` get their own vector; use 1 and 0 to include all words.
    """
    vectors = learn_word_vectors(docs, min_word_count, min_word_share)

    def extract_features(block: TextBlock) -> Columns:
        return {
            "features": to_list_array(
                pool_features(vectors, block).ravel(),
                FEATURES * np.arange(len(block) + 1),
            )
        }

    sample_df = sample_per_class(docs, labels, "quality", documents_per_class)
    features_df = with_text_columns(
        sample_df, "features array<double>", extract_features
    )
    sort_keys, targets, weights, features = collect_arrays(
        features_df.select("draw", "label", "weight", "features")
    )
    order = np.argsort(sort_keys, kind="stable")
    targets = targets[order]
    weights = weights[order]
    features = features.reshape(-1, FEATURES)[order]
    held_out = np.arange(1, len(order) + 1) % CALIBRATION_INTERVAL == 0
    network = fit_mlp(features[~held_out], targets[~held_out], weights[~held_out])
    temperature = fit_temperature(
        network.layers(features[held_out])[-1], targets[held_out], weights[held_out]
    )
    return QualityModel(vectors, network, temperature)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability that each text is high quality, without a shuffle.

    The score depends only on the full text, so identical texts get identical scores. Null and empty texts
    are scored as having no words. Empty input gives empty output, and an existing ``score`` is replaced.
    """
    return with_text_columns(
        docs, "score double", lambda block: {"score": model.score(block).round(12)}
    )


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    scored_df = score_quality(docs.select("text", struct("*").alias("row")), model)
    return scored_df.filter(col("score") >= min_score).select("row.*")
