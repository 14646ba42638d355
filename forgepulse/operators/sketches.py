"""Approximate aggregations using fixed-size sketches, for when exact counts would shuffle too much data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
    xxhash64,
)

from forgepulse.functions.names import repo_full_name
from forgepulse.operators.windows import trailing_days_window

# 2^14 HyperLogLog registers give a standard error of 0.8% and use at most 16 KB.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

HEAVY_HITTER_DIMENSIONS = {"actor": "actor_login", "repo": "repo_name"}


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch of a string column, hashing it first because the sketch ignores empty strings."""
    return hll_sketch_agg(xxhash64(column), SKETCH_BITS)


def approx_daily_uniques(cleaned: DataFrame) -> DataFrame:
    """Estimate the distinct actors, repositories and owners per date and event type."""
    metric_columns = {
        "actors": "actor_login",
        "repos": "repo_name",
        "owners": "repo_owner_parsed",
    }
    return cleaned.groupBy(col("event_date").alias("stats_date"), "event_type").agg(
        count("*").alias("total_events"),
        *[
            hll_sketch_estimate(_distinct_sketch(column)).alias(f"approx_{name}")
            for name, column in metric_columns.items()
        ],
    )


def reach_summaries(staged: DataFrame) -> DataFrame:
    """Return the event count and a mergeable repository sketch per date and actor type."""
    return staged.groupBy(col("event_date").alias("stats_date"), "actor_type").agg(
        count("*").alias("total_events"),
        _distinct_sketch("repo_name").alias("repo_sketch"),
    )


def rolling_reach(
    summaries: DataFrame, windows: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """Estimate distinct repositories over trailing windows, using only :func:`reach_summaries` output."""
    estimates = [
        hll_sketch_estimate(
            hll_union_agg("repo_sketch").over(
                trailing_days_window(["actor_type"], "stats_date", days)
            )
        ).alias(f"approx_repos_{days}d")
        for days in windows
    ]
    return summaries.select("stats_date", "actor_type", "total_events", *estimates)


def repo_activity_quantiles(cleaned: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of events per repository for each date."""
    repo = col("repo_name")
    quantiles = percentile_approx("count", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        cleaned.filter(repo.contains("/"))
        .groupBy(col("event_date").alias("snapshot_date"), repo_full_name(repo))
        .count()
        .groupBy("snapshot_date")
        .agg(
            count("*").alias("repos"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ],
            F.max("count").alias("max_events"),
        )
    )


def heavy_hitters(cleaned: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the actors and repositories that account for at least ``min_share`` of all events.

    The first pass finds candidates with ``2 / min_share`` counters per dimension and has no false
    negatives. The second pass counts those candidates, grouping all other names into one bucket.
    """
    columns = list(HEAVY_HITTER_DIMENSIONS.values())
    candidates = cleaned.stat.freqItems(columns, min_share / 2).first()
    candidate_names = [
        when(col(column).isin(candidates[f"{column}_freqItems"]), col(column)).alias(
            dimension
        )
        for dimension, column in HEAVY_HITTER_DIMENSIONS.items()
    ]
    share = col("approx_events") / col("total_events")
    return (
        cleaned.select(candidate_names)
        .unpivot([], None, "dimension", "name")
        .groupBy("dimension", "name")
        .agg(count("*").alias("approx_events"))
        .withColumn(
            "total_events", F.sum("approx_events").over(Window.partitionBy("dimension"))
        )
        .filter(col("name").isNotNull() & (share >= min_share))
    )
