"""Predefined jobs over a directory containing ``documents``, ``labels``, ``benchmark`` and ``conversations``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from forgepulse.llm import pii
from forgepulse.llm.decontamination import flag_contaminated
from forgepulse.llm.licenses import (
    find_licenses,
    load_license_templates,
    label_licenses,
)
from forgepulse.llm.quality_model import (
    QualityModel,
    score_quality,
    train_quality_model,
)
from forgepulse.llm.quality_rules import apply_quality_rules
from forgepulse.llm.similarity import jaccard_join
from forgepulse.llm.token_counts import length_histogram
from forgepulse.llm.tokenization import count_tokens, encode_documents, load_model
from forgepulse.llm.toxicity import score_toxicity, train_toxicity_model

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}

# Predicates selecting the documents whose labels are held out from training to evaluate accuracy.
QUALITY_HELD_OUT = "crc32(CAST(doc_id AS string)) % 4 = 2"
TOXICITY_HELD_OUT = "crc32(CAST(doc_id AS string)) % 5 = 0"

MIN_QUALITY, MIN_TOXICITY = 0.7, 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table using its schema from ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


TEXT_MEASURES_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM places
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(8) AS steps(step) GROUP BY doc_id
), lined AS (
    SELECT *, list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM texts
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""


def evaluate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, whether it fails the base rules, and whether it passes all rules."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated_df = apply_quality_rules(
        read_table(spark, data_dir, "documents"), report=metrics
    )
    base_failed = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed"
    return evaluated_df.selectExpr("doc_id", *metrics, base_failed, "kept")


def detect_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token IDs and whether they decode back to the original text."""
    encoded_df = encode_documents(
        read_table(spark, data_dir, "documents"), load_model()
    )
    return encoded_df.select("doc_id", "token_ids", "n_tokens", "round_trip")


def _prediction_columns(held_out_expr: str, min_score: float) -> list[Column | str]:
    predicted = (col("score") >= min_score).cast("int")
    return [
        "doc_id",
        expr(held_out_expr).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its toxic spans as ``start:end`` pairs."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(f"NOT {TOXICITY_HELD_OUT}")
    )
    spans = expr(
        "array_join(transform(spans, span -> span.start || ':' || span.end), ',') AS spans"
    )
    return score_toxicity(docs, model).select(
        *_prediction_columns(TOXICITY_HELD_OUT, MIN_TOXICITY), spans
    )


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the documents and labels in ``data_dir``, excluding held-out labels."""
    labels = read_table(spark, data_dir, "labels").filter(f"NOT {QUALITY_HELD_OUT}")
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    scored_df = score_quality(
        read_table(spark, data_dir, "documents"),
        fit_quality_classifier(spark, data_dir),
    )
    return scored_df.select(*_prediction_columns(QUALITY_HELD_OUT, MIN_QUALITY))


def find_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster ID and its number of linked documents."""
    return jaccard_join(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def detect_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses whose notices it contains."""
    docs = read_table(spark, data_dir, "documents")
    return label_licenses(docs, find_licenses(docs, load_license_templates(spark)))


def summarize_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a SHA-256 of each document's pattern matches, plus all PII spans as ``kind:start:end``."""

    def format_spans(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    pii_df = pii.detect_pii(
        read_table(spark, data_dir, "documents"), pii.default_tagger()
    )
    counts = (
        f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in pii.PATTERN_KINDS
    )
    return pii_df.withColumn(
        "base", expr("filter(pii_spans, span -> span.by_pattern)")
    ).selectExpr(
        "doc_id",
        *counts,
        f"sha2({format_spans('base')}, 256) AS base_sha256",
        f"{format_spans('pii_spans')} AS spans",
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each token length, return the document count, quantile and tokens retained at that context length."""
    return length_histogram(
        count_tokens(read_table(spark, data_dir, "documents"), load_model())
    )
