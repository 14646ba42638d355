"""Deterministic event sampling for quick experiments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

from forgepulse.schemas import REQUIRED_COLUMNS
from forgepulse.session import cut_lineage

_COPIES_PER_BLOCK = 10_000


def _sampled_copy_count(copy_count: Column, rate: float) -> Column:
    """Round ``copy_count * rate`` stochastically, using the row's fingerprint, so the result is unbiased."""
    uniform = shiftrightunsigned("fingerprint", 11) / float(1 << 53)
    return floor(copy_count * rate + uniform)


def _repeat_rows(events: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, exploding in blocks to spread large counts across tasks."""
    block_starts = sequence(lit(1), col(count_col), lit(_COPIES_PER_BLOCK))
    copy_numbers = sequence(
        "block_start", least(col("block_start") + (_COPIES_PER_BLOCK - 1), count_col)
    )
    return (
        events.filter(col(count_col) > 0)
        .withColumn("block_start", explode(block_starts))
        .repartition(*REQUIRED_COLUMNS, "block_start")
        .withColumn("copy_no", explode(copy_numbers))
        .drop(count_col, "block_start", "copy_no")
    )


def sample_events(events: DataFrame, rate: float = 0.1, seed: int = 0) -> DataFrame:
    """Sample each row with probability ``rate``, based only on row content and the seed.

    ``DataFrame.sample`` depends on the file layout, and a plain hash filter keeps either all
    duplicates of a row or none. Here duplicates are counted by fingerprint and sampled
    proportionally. Unsampled rows are shuffled only if there are too many duplicated rows for
    Spark to broadcast.
    """
    if not 0 <= rate <= 1:
        raise ValueError("The sampling rate must lie between 0 and 1.")
    fingerprint = xxhash64(lit(seed), *REQUIRED_COLUMNS).alias("fingerprint")
    sampled_if_unique = _sampled_copy_count(lit(1), rate) > 0
    num_sampled = _sampled_copy_count(col("count"), rate)
    sampled_duplicates = cut_lineage(
        events.groupBy(fingerprint)
        .count()
        .filter(~sampled_if_unique & (num_sampled > 0))
    )
    # Omit the join key from the grouping keys so that AQE can still split a skewed join.
    sampled = (
        events.select("*", fingerprint)
        .join(sampled_duplicates, "fingerprint", "left")
        .filter(sampled_if_unique | col("count").isNotNull())
        .groupBy(events.columns)
        .agg(count("*").alias("count"), fingerprint)
    )
    return _repeat_rows(
        sampled.select(*events.columns, num_sampled.alias("drawn")), "drawn"
    )


def estimate_ai_share(events: DataFrame, staged_sample: DataFrame) -> DataFrame:
    """Return each date's AI share estimated from the sample, along with its exact event count."""
    total_counts = events.groupBy("event_date").agg(count("*").alias("total_events"))
    sample_counts = staged_sample.groupBy("event_date").agg(
        count("*").alias("sampled_events"),
        count_if("is_ai_agent").alias("sampled_ai_events"),
    )
    return (
        total_counts.join(sample_counts, "event_date", "left")
        .fillna(0)
        .withColumn(
            "approx_ai_share", try_divide("sampled_ai_events", "sampled_events")
        )
    )
