"""The quality and toxicity classifiers. The insults are made up for the tests."""

import random
import tracemalloc
import zlib
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, when

from forgepulse.llm import quality_model, queries, toxicity
from forgepulse.llm.text import TextBlock
from forgepulse.llm.training import sample_per_class, sigmoid
from tests.building import records, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    collect_in_order,
    prose,
    with_conflicting_columns,
    words,
)

CLASSIFIERS = {
    "quality": (queries.quality_scores, queries.QUALITY_HELD_OUT, (4, 2), 0.7),
    "toxic": (queries.toxicity_scores, queries.TOXICITY_HELD_OUT, (5, 0), 0.5),
}
INSULTS = ("grumblewort", "snark", "vile toad")


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_held_out_recall_is_high_for_both_classes(spark, snapshots, label):
    query, _, (num_folds, held_out_fold), threshold = CLASSIFIERS[label]
    predictions = {
        row["doc_id"]: row for row in records(query(spark, str(snapshots / "sf0.1")))
    }
    assert (
        len(predictions)
        == pq.read_metadata(snapshots / "sf0.1" / "documents.parquet").num_rows
    )
    for doc_id, row in predictions.items():
        assert row["held_out"] == (
            zlib.crc32(str(doc_id).encode()) % num_folds == held_out_fold
        )
        assert 0 <= row["score"] <= 1 and row["predicted"] == (
            row["score"] >= threshold
        )
    labels = pq.read_table(snapshots / "sf0.1" / "labels.parquet").to_pylist()
    held_out = [
        (example[label], predictions[example["doc_id"]])
        for example in labels
        if predictions[example["doc_id"]]["held_out"]
    ]
    for class_id in (0, 1):
        assert (
            np.mean(
                [
                    row["predicted"] == class_id
                    for true_label, row in held_out
                    if true_label == class_id
                ]
            )
            > 0.9
        )
    assert (
        np.mean([(row["score"] - true_label) ** 2 for true_label, row in held_out])
        < 0.015
    )


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_scores_are_independent_of_held_out_labels_and_extra_columns(
    spark, snapshots, tmp_path, label
):
    query, held_out_expr, *_ = CLASSIFIERS[label]
    folder = str(snapshots / "sf0.001")
    flipped_label = when(expr(held_out_expr), 1 - col(label)).otherwise(col(label))
    queries.read_table(spark, folder, "labels").withColumn(
        label, flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = queries.read_table(spark, folder, "documents").select("doc_id", "text")
    docs_df.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    expected = collect_in_order(query(spark, folder), "score")
    assert collect_in_order(query(spark, str(tmp_path)), "score") == pytest.approx(
        expected, abs=1e-8
    )


def test_stratified_sample_is_capped_and_weighted_by_class_frequency(spark):
    label_rows = [
        *((n, int(n < 3)) for n in range(23)),
        (23, None),
        (24, 7),
        (0, 1),
        (999, 1),
        (None, 1),
    ]
    docs_df = documents(spark, ["text"] * 30)
    labels_df = create_df(spark, label_rows, "doc_id long, toxic int")
    sample_df = sample_per_class(
        docs_df.union(docs_df), labels_df, "toxic", per_class=5
    )
    assert (
        collect_sorted_tuples(sample_df, "label", "weight")
        == [(0, 4)] * 5 + [(1, 1)] * 3
    )


def test_frequent_words_have_distinct_vectors_in_large_vocabulary(spark):
    rng = random.Random(4)
    vocabulary = [f"w{word_id:05}" for word_id in range(20_000)]
    texts = [" ".join(rng.sample(vocabulary, len(vocabulary))) for _ in range(6)]
    vectors = quality_model.learn_word_vectors(documents(spark, texts))
    assert len(
        np.unique(quality_model.pool_features(vectors, TextBlock(vocabulary)), axis=0)
    ) == len(vocabulary)


def test_word_vector_training_has_bounded_peak_memory(spark):
    docs_df = documents(spark, [" ".join(f"w{word_id}" for word_id in range(60_000))])
    tracemalloc.start()
    try:
        vectors = quality_model.learn_word_vectors(docs_df, min_count=1)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(vectors.vocabulary) == 60_000
    assert np.allclose(
        np.linalg.norm(vectors.table[:, quality_model.SHARED_ROWS :], axis=0), 1
    )
    assert peak_bytes < 4 * vectors.table.nbytes


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    log_odds = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < sigmoid(log_odds)
    assert quality_model.fit_temperature(
        3 * log_odds, labels, np.ones(20_000)
    ) == pytest.approx(3, rel=0.07)


def test_mlp_learns_nonlinear_decision_boundary():
    features = np.zeros((2_000, quality_model.FEATURES))
    features[:, :2] = np.random.default_rng(0).normal(size=(2_000, 2))
    labels = features[:, 0] * features[:, 1] > 0
    mlp = quality_model.fit_mlp(features[:1_500], labels[:1_500], np.ones(1_500))
    assert np.mean((mlp.layers(features[1_500:])[-1] > 0) == labels[1_500:]) > 0.95


def test_quality_model_handles_edge_cases_and_long_low_quality_suffix(spark):
    def make_low_quality_text(count, seed):
        return "!! ".join(words(count, seed)).upper()

    texts = [
        (prose if n % 2 else make_low_quality_text)(10 + 7 * n, n) for n in range(120)
    ]
    labels_df = create_df(
        spark, [(n, n % 2) for n in range(120)], "doc_id long, quality int"
    )
    model = quality_model.train_quality_model(
        with_conflicting_columns(documents(spark, texts + EDGE_CASE_TEXTS)), labels_df
    )
    clean_text = prose(80, "new")
    mixed_text = f"{prose(2_000, 1)} {make_low_quality_text(60_000, 2)}"
    docs_df = with_conflicting_columns(
        documents(spark, [clean_text, clean_text, mixed_text, *EDGE_CASE_TEXTS])
    )
    scores = collect_in_order(quality_model.score_quality(docs_df, model), "score")
    assert scores[0] == scores[1] > 0.9 and scores[2] < 0.3 and scores[3] == scores[4]
    assert all(0 <= score <= 1 for score in scores)
    filtered_df = quality_model.filter_by_quality_score(docs_df, model, 0.7)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(filtered_df, "doc_id", "score") == [
        (n, "theirs") for n, score in enumerate(scores) if score >= 0.7
    ]


def test_forward_backward_matches_brute_force_enumeration():
    scores = np.random.default_rng(1).normal(0, 2, 9)
    transition_weight = 1.3
    has_predecessor = np.array([0, 1, 1, 1, 0, 0, 1, 1, 1], bool)
    tag_sequences = np.array(list(product([0, 1], repeat=9)))
    transition_counts = (
        tag_sequences[:, :-1] * tag_sequences[:, 1:]
    ) @ has_predecessor[1:]
    weights = np.exp(tag_sequences @ scores + transition_weight * transition_counts)
    marginals, transitions = toxicity.forward_backward(
        scores, has_predecessor, transition_weight
    )
    assert marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert transitions == pytest.approx(weights @ transition_counts / weights.sum())


def test_finds_toxic_spans_at_end_of_long_text(spark):
    rng, texts = random.Random(3), []
    for doc_id in range(300):
        tokens = words(60, doc_id) + rng.choices(INSULTS, k=3 * (doc_id % 4 == 0))
        texts.append(" ".join(rng.sample(tokens, len(tokens))))
    labels_df = create_df(
        spark, [(n, int(n % 4 == 0)) for n in range(302)], "doc_id long, toxic int"
    )
    model = toxicity.train_toxicity_model(
        with_conflicting_columns(documents(spark, texts + EDGE_CASE_TEXTS)), labels_df
    )

    long_text = f"😀 {prose(100_000, 'long')} Snark! {prose(5, 1)} vile toad, {prose(5, 2)} grumblewort"
    docs_df = with_conflicting_columns(
        documents(
            spark, [long_text, long_text, prose(100_000, "long"), *EDGE_CASE_TEXTS]
        )
    )
    scored_df = toxicity.score_toxicity(docs_df, model)
    scores = collect_in_order(scored_df, "score")
    spans = collect_in_order(scored_df, "spans")
    assert [long_text[span["start"] : span["end"]] for span in spans[0]] == [
        "Snark",
        "vile toad",
        "grumblewort",
    ]
    assert scores[0] == scores[1] > 0.9 and max(scores[2:]) < 0.1 and not any(spans[2:])


@pytest.mark.parametrize(
    "texts", [[], [None, "some words"]], ids=["no documents", "no labels"]
)
def test_training_without_examples(spark, texts):
    docs_df = documents(spark, texts)
    labels_df = create_df(spark, [], "doc_id long, quality int, toxic int")
    quality_df = quality_model.score_quality(
        docs_df, quality_model.train_quality_model(docs_df, labels_df)
    )
    assert collect_in_order(quality_df, "score") == [0.5] * len(texts)
    toxicity_df = toxicity.score_toxicity(
        docs_df, toxicity.train_toxicity_model(docs_df, labels_df)
    )
    assert [score < 0.5 for score in collect_in_order(toxicity_df, "score")] == [
        True
    ] * len(texts)
