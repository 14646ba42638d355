"""Exact token statistics from a histogram of document lengths.

Documents with ``n`` distinct lengths contain at least ``n * (n - 1) / 2`` tokens, so even for 10^13
tokens the histogram has under five million rows. Every statistic here is derived from its suffix sums
without rescanning the corpus. Persist the histogram if you run more than one query on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, explode, expr, lit, when

from forgepulse.session import cut_lineage

# Suffix sums are partitioned into bands of this many lengths, so only band totals go to a single partition.
BAND_LENGTHS = 1_024


def _with_running_sums(counts: DataFrame, window: Window, prefix: str) -> DataFrame:
    return counts.withColumns(
        {f"{prefix}_{name}": F.sum(name).over(window) for name in ("docs", "tokens")}
    )


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Build a histogram with one row per distinct ``n_tokens``, the column added by ``count_tokens``.

    ``n_docs`` counts the documents of that length. ``docs_at_least`` counts those of that length or
    longer, and ``tokens_at_least`` sums their tokens. ``truncated_tokens`` is the number of tokens kept
    when truncating to that length, and ``quantile`` is the fraction of documents that fit within it.
    ``total_docs`` and ``total_tokens`` are corpus totals.

    A null length counts as 0, like an empty text. Duplicate rows are all counted, empty input gives
    empty output, and other columns are ignored.
    """
    counts = cut_lineage(
        lengths.groupBy(coalesce("n_tokens", lit(0)).cast("long").alias("n_tokens"))
        .agg(count("*").alias("docs"))
        .selectExpr(
            "*", "docs * n_tokens AS tokens", f"n_tokens div {BAND_LENGTHS} AS band"
        )
    )
    desc_window = Window.orderBy(desc("band"))
    bands = counts.groupBy("band").agg(
        F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")
    )
    bands = _with_running_sums(
        bands, desc_window.rowsBetween(Window.unboundedPreceding, -1), "higher"
    )
    bands = _with_running_sums(bands, Window.partitionBy(), "total").drop(
        "docs", "tokens"
    )
    return (
        _with_running_sums(
            counts, Window.partitionBy("band").orderBy(desc("n_tokens")), "band"
        )
        .join(bands, "band")
        .selectExpr(
            "n_tokens",
            "docs AS n_docs",
            "band_docs + coalesce(higher_docs, 0) AS docs_at_least",
            "band_tokens + coalesce(higher_tokens, 0) AS tokens_at_least",
            "total_tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
            "(total_docs - docs_at_least + docs) / total_docs AS quantile",
            "total_docs",
            "total_tokens",
        )
    )


def _explode_literals(values: Sequence[float], element_type: str) -> Column:
    return explode(lit(sorted(set(values))).cast(f"array<{element_type}>"))


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each ``share`` in [0, 1], return the smallest ``n_tokens`` covering at least that fraction of documents."""
    return (
        histogram.withColumn(
            "share", _explode_literals(probabilities, "decimal(10, 9)")
        )
        .filter("total_docs - docs_at_least + n_docs >= share * total_docs")
        .groupBy(col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncated_totals(histogram: DataFrame, context_limits: Sequence[int]) -> DataFrame:
    """Return ``truncated_docs``, ``kept_tokens`` and ``lost_tokens`` when truncating to each ``context_limit``."""
    # Suffix sums decrease with length, so the maximum belongs to the first length above the limit.
    exceeds_limit = col("n_tokens") > col("context_limit")
    return (
        histogram.withColumn("context_limit", _explode_literals(context_limits, "long"))
        .groupBy("context_limit", "total_tokens")
        .agg(
            F.max(when(exceeds_limit, col("docs_at_least")).otherwise(0)).alias(
                "truncated_docs"
            ),
            F.max(when(exceeds_limit, col("tokens_at_least")).otherwise(0)).alias(
                "their_tokens"
            ),
        )
        .withColumn(
            "lost_tokens", expr("their_tokens - context_limit * truncated_docs")
        )
        .selectExpr(
            "context_limit",
            "truncated_docs",
            "total_tokens - lost_tokens AS kept_tokens",
            "lost_tokens",
        )
    )
