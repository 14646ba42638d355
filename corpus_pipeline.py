"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, redaction, tokenization.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns, regardless of
their names. Every stage processes the full text, treats null text as empty, and returns an empty
DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgepulse.llm.decontamination import drop_contaminated
from forgepulse.llm.pii import default_tagger, redact_pii
from forgepulse.llm.quality_model import filter_by_quality_score
from forgepulse.llm.queries import MIN_QUALITY, fit_quality_classifier, read_table
from forgepulse.llm.similarity import drop_near_duplicates
from forgepulse.llm.tokenization import encode_documents, load_model
from forgepulse.session import cut_lineage, release_checkpoints, temporary_steps


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``labels``. Identical texts get the same result."""
    return filter_by_quality_score(
        docs, fit_quality_classifier(spark, sf_dir), MIN_QUALITY
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row in each near-duplicate cluster. Rows with blank text or a null id are retained."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark.

    Rows with the same id, including null, are kept or dropped as a group.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders in every row and update ``n_chars`` where the text changed."""
    return redact_pii(docs, default_tagger(), length_column="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document, adding or replacing ``token_ids``, ``n_tokens`` and ``round_trip``."""
    return encode_documents(docs, load_model())


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("pii_redaction", redact),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing to shared Parquet storage between stages."""
    source_df = docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        with temporary_steps():
            checkpointed_df = cut_lineage(stage(spark, docs, sf_dir), keep=True)
        if docs is not source_df:
            release_checkpoints(docs)
        docs = checkpointed_df
    return STAGES[-1][1](spark, docs, sf_dir)
