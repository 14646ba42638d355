import math
import os
import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from forgepulse.llm import queries, token_counts
from forgepulse.llm.pieces import PieceModel
from forgepulse.llm.tokenization import (
    DEFAULT_MODEL,
    count_tokens,
    decode_documents,
    encode_documents,
    load_model,
)
from tests.building import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    collect_in_order,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def sentencepiece():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


def encode(model, texts):
    ids, offsets = model.encode(texts)
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text() | st.text("aet  =-;\r▁", max_size=60), min_size=1, max_size=8)
)
def test_encode_matches_sentencepiece_for_arbitrary_text(sentencepiece, texts):
    assert encode(load_model(), texts) == sentencepiece.encode(texts)


def test_encode_matches_sentencepiece_for_random_piece_sequences(sentencepiece):
    rng = random.Random(1)
    texts = sentencepiece.decode(
        [rng.choices(range(259, 32_000), k=5) for _ in range(20_000)]
    )
    assert encode(load_model(), texts) == sentencepiece.encode(texts)


@pytest.mark.parametrize("unit", ["a", " ", "=", "ab", "ACGTTGCAT"])
def test_encode_matches_sentencepiece_for_very_long_words(sentencepiece, unit):
    assert encode(load_model(), [unit * 20_001]) == sentencepiece.encode(
        [unit * 20_001]
    )


def test_decode_matches_sentencepiece_for_special_ids(sentencepiece):
    sequences = [[1, 22557, 2], [], [1], [0, 22557], [35, 22557], [258, 22557], [2, 2]]
    offsets = np.cumsum([0, *map(len, sequences)])
    assert load_model().decode(np.array(sum(sequences, [])), offsets) == [
        sentencepiece.decode(ids) for ids in sequences
    ]
    with pytest.raises(ValueError, match="outside the vocabulary"):
        load_model().decode(np.array([32_000]), np.array([0, 1]))


def test_unigram_model_selects_highest_scoring_segmentation():
    rng = random.Random(2)
    pieces = ["▁", "a", "b", "▁a", "ab", "ba", "aa", "aba", "bab", "abab"]
    scores = [-rng.uniform(1, 6) for _ in pieces]
    surfaces = [piece.encode() for piece in pieces] + [
        bytes([value]) for value in range(256)
    ]
    vocab = {piece: token_id for token_id, piece in enumerate(pieces)}
    model = PieceModel(
        vocab, scores + [0] * 256, surfaces, range(10, 266), is_bpe=False
    )

    def get_best_score(text):
        candidates = (
            scores[vocab[piece]] + get_best_score(text[len(piece) :])
            for piece in pieces
            if text.startswith(piece)
        )
        return max(candidates) if text else 0

    texts = ["".join(rng.choices("aab ", k=rng.randint(1, 11))) for _ in range(200)]
    for text, token_ids in zip(texts, encode(model, texts), strict=True):
        normalized = f" {text}".replace(" ", "▁")
        assert "".join(pieces[token_id] for token_id in token_ids) == normalized
        assert sum(scores[token_id] for token_id in token_ids) == pytest.approx(
            get_best_score(normalized)
        )
    assert encode(model, ["é"]) == [[0, 10 + 0xC3, 10 + 0xA9]]


def test_documents_round_trip_without_truncation(spark, sentencepiece):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", prose(200_000, 1)]
    encoded_df = encode_documents(
        with_conflicting_columns(documents(spark, texts)), load_model()
    ).cache()
    expected_texts = [text or "" for text in texts]
    assert collect_in_order(encoded_df, "token_ids") == sentencepiece.encode(
        expected_texts
    )
    assert encoded_df.filter("NOT round_trip OR n_tokens != size(token_ids)").isEmpty()
    assert (
        collect_in_order(
            decode_documents(encoded_df.drop("text"), load_model()), "text"
        )
        == expected_texts
    )
    encoded_df.unpersist()


def test_handles_whitespace_marker_null_ids_and_empty_input(spark):
    assert collect_in_order(
        encode_documents(documents(spark, ["a▁b"]), load_model()), "round_trip"
    ) == [False]
    token_ids_df = spark.sql(
        "SELECT * FROM VALUES (0, NULL), (1, array(NULL, 22557)) AS t(doc_id, token_ids)"
    )
    assert collect_in_order(decode_documents(token_ids_df, load_model()), "text") == [
        "",
        "Hello",
    ]
    assert encode_documents(documents(spark, []), load_model()).isEmpty()


def test_histogram_statistics_match_raw_lengths(spark):
    rng = random.Random(4)
    input_lengths = [
        None,
        0,
        7,
        7,
        7,
        1_023,
        1_024,
        10**9,
        *(rng.randrange(5_000) for _ in range(92)),
    ]
    lengths = sorted(length or 0 for length in input_lengths)
    lengths_df = create_df(
        spark,
        [(length, "theirs") for length in input_lengths],
        "n_tokens long, docs string",
    )
    histogram_df = token_counts.length_histogram(lengths_df)

    def sum_truncated(limit):
        return sum(min(length, limit) for length in lengths)

    assert collect_sorted_tuples(
        histogram_df,
        "n_tokens",
        "n_docs",
        "truncated_tokens",
        "quantile",
        "total_tokens",
    ) == [
        (
            n,
            lengths.count(n),
            sum_truncated(n),
            sum(length <= n for length in lengths) / 100,
            sum(lengths),
        )
        for n in sorted(set(lengths))
    ]
    limits = [0, 1, 7, 2_048, 10**9, 10**10]
    quantiles = [0.0, 0.07, 0.5, 0.999, 1.0]
    assert collect_sorted_tuples(
        token_counts.truncated_totals(histogram_df, limits)
    ) == [
        (
            n,
            sum(length > n for length in lengths),
            sum_truncated(n),
            sum(lengths) - sum_truncated(n),
        )
        for n in limits
    ]
    assert collect_sorted_tuples(
        token_counts.length_quantiles(histogram_df, quantiles)
    ) == [
        (quantile, lengths[max(math.ceil(round(quantile * 100, 6)) - 1, 0)])
        for quantile in quantiles
    ]


def test_histogram_totals_cover_entire_corpus(spark, snapshots, sentencepiece):
    texts = pq.read_table(snapshots / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    histogram_df = queries.token_length_histogram(spark, str(snapshots / "sf0.001"))
    total_tokens = sum(map(len, sentencepiece.encode(texts)))
    assert set(collect_sorted_tuples(histogram_df, "total_docs", "total_tokens")) == {
        (len(texts), total_tokens)
    }


def test_token_counts_handle_edge_cases_and_empty_input(spark):
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, [None, "", "a", "a"])), load_model()
    )
    assert collect_sorted_tuples(
        token_counts.length_histogram(counts_df), "n_tokens", "n_docs"
    ) == [(0, 2), (1, 2)]
    assert token_counts.length_histogram(counts_df.limit(0)).isEmpty()
