"""Token-level toxicity detection with a linear-chain conditional random field (Lafferty et al., 2001).

Each token is clean or toxic. A tag sequence's log potential is the sum of its toxic tokens' feature
weights, plus one transition weight per toxic-to-toxic transition; with two states, this fully
parameterises the transition matrix. Forward-backward gives each token's marginal probability. Runs of
likely toxic tokens form the toxic spans, and the most toxic passage determines the document's score,
regardless of document length.

The CRF is trained on token labels derived from document labels: in a toxic document, a token is
labelled toxic if its word or stem is significantly overrepresented in toxic documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    log,
)

from forgepulse.llm.arrays import (
    SortedKeyIndex,
    counts_to_offsets,
    combine_hashes,
    concat_ranges,
    reduce_lists,
    to_struct_list_array,
)
from forgepulse.llm.text import (
    Columns,
    Spans,
    TextBlock,
    summarize_texts,
    iter_text_blocks,
    with_text_columns,
)
from forgepulse.llm.training import Adagrad, sample_per_class, sigmoid, smooth_labels
from forgepulse.session import cut_lineage, temporary_steps

TRAINING_DOCUMENTS_PER_CLASS = 2_000
TRAINING_CHARS_PER_CLASS = 8_000_000

STEM_LENGTHS, ENDING_LENGTH = (4, 5, 6, 8), 4
WORDLIKE_FEATURES = 1 + len(STEM_LENGTHS)

# Minimum odds ratio and log-likelihood ratio for a word or stem to count as a toxic term.
MIN_ODDS_RATIO, MIN_EVIDENCE = 10.0, 9.0

STEPS = 300
DOCUMENTS_PER_STEP = 24
WEIGHT_DECAY = 0.01
PASSAGE_TOKENS = 200
MAX_LOG_ODDS = 30.0

SCORES = "score double, toxic_tokens double, spans array<struct<start: int, end: int>>"


def _extract_features(block: TextBlock, tokens: Spans) -> np.ndarray:
    """Hash each token's word, stems, suffix and previous word into a (features, tokens) array."""
    hasher = block.hasher()
    start = tokens.start
    end = tokens.end
    word = hasher(start, end)
    stems = [hasher(start, np.minimum(start + length, end)) for length in STEM_LENGTHS]
    suffix = hasher(np.maximum(end - ENDING_LENGTH, start), end)
    hashes = (word, *stems, suffix, np.roll(word, 1) * tokens.follows())
    return np.stack([combine_hashes(value, seed=i) for i, value in enumerate(hashes)])


def _multiply_matrices(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply 2x2 matrices stacked along the last axis, normalising each product by its top-left entry."""
    product = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
    return product / product[0, 0]


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute all prefix products with a parallel scan, in O(log n) vectorised steps."""
    count = matrices.shape[-1]
    if count < 2:
        return matrices
    products = matrices.copy()
    products[..., 1::2] = _prefix_products(
        _multiply_matrices(matrices[..., : count - 1 : 2], matrices[..., 1::2])
    )
    products[..., 2::2] = _multiply_matrices(
        products[..., 1 : count - 1 : 2], matrices[..., 2::2]
    )
    return products


def _forward(unary: np.ndarray, pairwise: np.ndarray) -> np.ndarray:
    """Return each token's forward odds of being toxic. A pairwise potential of 1 starts a new sequence."""
    matrices = np.ones((2, 2, len(unary)))
    matrices[0, 1], matrices[1, 1] = unary, unary * pairwise
    return _prefix_products(matrices)[0, 1]


def forward_backward(
    scores: np.ndarray, has_previous: np.ndarray, transition: float
) -> tuple[np.ndarray, float]:
    """Return each token's probability of being toxic and the expected number of toxic-to-toxic transitions."""
    unary = np.exp(scores.clip(-MAX_LOG_ODDS, MAX_LOG_ODDS))
    pairwise = np.where(has_previous, np.exp(transition), 1.0)
    forward = _forward(unary, pairwise)
    backward = _forward(unary[::-1], np.roll(pairwise, -1)[::-1])[::-1]
    odds = forward * backward / unary
    pair_odds = forward[:-1] * backward[1:] * pairwise[1:]
    pair_marginals = pair_odds / (1 + forward[:-1] + backward[1:] + pair_odds)
    return odds / (1 + odds), float(pair_marginals[has_previous[1:]].sum())


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF parameters: feature index, weights (with a trailing 0 for unknown features), bias and transition."""

    features: SortedKeyIndex
    weights: np.ndarray
    bias: float
    transition: float

    def marginals(self, block: TextBlock, tokens: Spans) -> np.ndarray:
        """Return the probability that each token is toxic."""
        scores = (
            self.weights[self.features.find(_extract_features(block, tokens))].sum(0)
            + self.bias
        )
        return forward_backward(scores, tokens.follows(), self.transition)[0]


def fit_crf(blocks: list[TextBlock], tags: list[np.ndarray]) -> LinearChainCRF:
    """Fit a CRF by maximising the conditional likelihood of ``tags``, one boolean per token of each block.

    Only the features of toxic tokens get a weight, which keeps the model small.
    """
    toxic_features = [
        _extract_features(block, block.tokens())[:, is_toxic]
        for block, is_toxic in zip(blocks, tags)
    ]
    features = SortedKeyIndex(np.unique(np.concatenate(toxic_features, axis=None)))
    feature_ids = np.hstack(
        [features.find(_extract_features(block, block.tokens())) for block in blocks]
    )
    lengths = np.concatenate([np.diff(block.tokens().bounds) for block in blocks])
    offsets = counts_to_offsets(lengths)[:-1]
    token_labels = np.concatenate(tags)

    weights = np.zeros(len(features) + 1)
    shared_params = np.array([-5.0, 0.0])
    weight_opt = Adagrad(weights[:-1], rate=0.7, damping=1.0)
    shared_opt = Adagrad(shared_params, rate=0.3)
    for batch in np.random.default_rng(0).integers(
        len(lengths), size=(STEPS, DOCUMENTS_PER_STEP)
    ):
        positions = concat_ranges(offsets[batch], lengths[batch])
        has_previous = positions != np.repeat(offsets[batch], lengths[batch])
        active_ids, is_toxic = feature_ids[:, positions], token_labels[positions]
        marginals, transitions = forward_backward(
            weights[active_ids].sum(0) + shared_params[0],
            has_previous,
            shared_params[1],
        )
        error = marginals - is_toxic
        is_known = active_ids >= 0
        gradient = np.bincount(
            active_ids[is_known],
            np.broadcast_to(error, active_ids.shape)[is_known],
            len(features),
        )
        weight_opt.step(gradient + WEIGHT_DECAY * weights[:-1])
        shared_opt.step(
            np.array(
                [
                    error.sum(),
                    transitions
                    - (is_toxic[:-1] & is_toxic[1:] & has_previous[1:]).sum(),
                ]
            )
        )
    return LinearChainCRF(features, weights, *shared_params)


def _extract_contexts(blocks: Iterator[TextBlock]) -> Iterator[Columns]:
    """Yield each token's word and stem hashes, plus a context hash of the previous and next words."""
    for block in blocks:
        tokens = block.tokens()
        features = _extract_features(block, tokens)
        next_word = np.roll(features[0], -1) * (tokens.room() > 1)
        keys = {f"key{i}": features[i].view(np.int64) for i in range(WORDLIKE_FEATURES)}
        yield {
            "context": combine_hashes(features[-1], next_word).view(np.int64),
            **keys,
        }


def find_discriminative_terms(sample_df: DataFrame) -> np.ndarray:
    """Return the hashes of words and stems overrepresented in texts with ``label`` 1 relative to ``label`` 0.

    A word is counted once per distinct pair of neighbours, so duplicated text does not inflate its count.
    """
    keys = [f"key{i}" for i in range(WORDLIKE_FEATURES)]
    schema = ", ".join(f"{name} long" for name in ["context", *keys])
    clean_df, toxic_df = (
        summarize_texts(
            sample_df.filter(f"label = {label}"), schema, _extract_contexts
        ).withColumn("label", lit(label))
        for label in (0, 1)
    )
    count_exprs = (
        F.sum("label").alias("toxic"),
        F.sum(1 - col("label")).alias("clean"),
    )
    word_counts = cut_lineage(
        clean_df.union(toxic_df).distinct().groupBy(*keys).agg(*count_exprs)
    )
    total_toxic, total_clean = (
        max(total or 0, 1)
        for total in word_counts.groupBy().sum("toxic", "clean").first()
    )

    def log_likelihood_term(column: str, prior: float) -> Column:
        return col(column) * log(
            greatest(column, lit(1)) / (prior * (col("toxic") + col("clean")))
        )

    prior = total_toxic / (total_toxic + total_clean)
    toxic_terms = (
        word_counts.select(explode(array(*keys)).alias("key"), "toxic", "clean")
        .groupBy("key")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(
            col("toxic") / total_toxic >= MIN_ODDS_RATIO * col("clean") / total_clean
        )
        .filter(
            log_likelihood_term("toxic", prior)
            + log_likelihood_term("clean", 1 - prior)
            >= MIN_EVIDENCE
        )
    )
    return toxic_terms.select("key").toArrow()["key"].to_numpy().view(np.uint64)


def _document_features(marginals: np.ndarray, tokens: Spans) -> np.ndarray:
    """Return per-document features: intercept, log1p of max expected toxic tokens per passage, max marginal."""
    prefix_sums = np.append(0, np.cumsum(marginals))
    positions = np.arange(len(tokens))
    passage_sums = (
        prefix_sums[positions + np.minimum(tokens.room(), PASSAGE_TOKENS)]
        - prefix_sums[:-1]
    )
    max_sum, max_marginal = (
        reduce_lists(values, tokens.bounds, np.maximum)
        for values in (passage_sums, marginals)
    )
    return np.column_stack([np.ones(len(max_sum)), np.log1p(max_sum), max_marginal])


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression with weak L2 regularisation using Newton's method."""
    coefficients = np.zeros(features.shape[1])
    ridge = 0.05 * np.eye(features.shape[1])
    for _ in range(25):
        probs = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (probs - smooth_labels(labels)))
            + ridge @ coefficients
        )
        hessian = (features.T * (weights * probs * (1 - probs))) @ features + ridge
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients


@dataclass(frozen=True)
class ToxicityModel:
    """A token-level CRF and the logistic coefficients that map its marginals to a document probability."""

    field: LinearChainCRF
    coefficients: np.ndarray

    def score(self, block: TextBlock) -> Columns:
        """Compute the ``score_toxicity`` output columns for one block."""
        tokens = block.tokens()
        marginals = self.field.marginals(block, tokens)
        is_toxic = marginals >= 0.5
        extends_span = is_toxic & np.roll(is_toxic, 1) & tokens.follows()
        spans = block.spans(
            tokens.start[is_toxic & ~extends_span],
            tokens.end[is_toxic & ~np.roll(extends_span, -1)],
        )
        start, end = block.offsets(spans)
        return {
            "score": sigmoid(
                _document_features(marginals, tokens) @ self.coefficients
            ).round(9),
            "toxic_tokens": reduce_lists(marginals, tokens.bounds).round(9),
            "spans": to_struct_list_array(spans.bounds, start=start, end=end),
        }


@temporary_steps()
def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    documents_per_class: int = TRAINING_DOCUMENTS_PER_CLASS,
    chars_per_class: int = TRAINING_CHARS_PER_CLASS,
) -> ToxicityModel:
    """Train a toxicity model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    The sample collected to the driver holds untruncated texts, limited per class to ``documents_per_class``
    documents and ``chars_per_class`` total characters. Without labels, nothing is classified as toxic.
    """
    candidates_df = cut_lineage(
        sample_per_class(docs, labels, "toxic", documents_per_class)
    )
    char_count = coalesce(F.length("text"), lit(0))
    class_window = Window.partitionBy("label")
    within_budget = F.sum("chars").over(class_window.orderBy("draw")) <= chars_per_class
    selected_df = (
        candidates_df.select("draw", "label", "weight", char_count.alias("chars"))
        .filter(col("chars") <= chars_per_class)
        .select(
            "draw",
            "label",
            within_budget.alias("fits"),
            F.sum("weight").over(class_window).alias("class_size"),
        )
        .filter("fits")
        .select(
            "draw",
            (col("class_size") / F.count("*").over(class_window)).alias("weight"),
        )
    )
    sample_df = candidates_df.drop("weight").join(broadcast(selected_df), "draw")
    toxic_terms = SortedKeyIndex(find_discriminative_terms(sample_df))
    table = sample_df.toArrow().sort_by("draw")

    # Append an empty text as a known negative, which also guarantees one training row when there are no labels.
    blocks = [*iter_text_blocks(table["text"].combine_chunks()), TextBlock([""])]
    is_toxic = np.append(table["label"].to_numpy(), 0) == 1
    weights = np.append(table["weight"].to_numpy(), 1)
    tags = []
    for block, offset in zip(
        blocks, counts_to_offsets([len(block) for block in blocks])
    ):
        tokens = block.tokens()
        is_toxic_term = (
            toxic_terms.find(_extract_features(block, tokens)[:WORDLIKE_FEATURES]) >= 0
        ).any(0)
        tags.append(
            is_toxic_term
            & np.repeat(is_toxic[offset : offset + len(block)], np.diff(tokens.bounds))
        )
    crf = fit_crf(blocks, tags)
    doc_features = [
        _document_features(crf.marginals(block, block.tokens()), block.tokens())
        for block in blocks
    ]
    return ToxicityModel(
        crf, _fit_logistic(np.vstack(doc_features), is_toxic, weights / weights.mean())
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the expected number of ``toxic_tokens`` and the toxic ``spans``, without a shuffle.

    ``score`` is the probability that a text is toxic; it depends only on that row's full text. Spans are
    end-exclusive code point offsets. Null and empty texts have no spans and score the same as a text
    without toxic tokens. Identical texts get identical scores, empty input returns no rows, and existing
    columns with the same names are overwritten.
    """
    return with_text_columns(docs, SCORES, model.score)
