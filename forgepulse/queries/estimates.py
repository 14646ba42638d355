"""Approximate queries based on sketches and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgepulse.operators import sketches
from forgepulse.plans import estimates
from forgepulse.queries.inputs import Sandbox, Snapshot


def approx_daily_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily mart's distinct counts without shuffling the underlying names."""
    return sketches.approx_daily_uniques(Snapshot(spark, data_dir).cleaned())


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 7- and 30-day distinct repositories per actor type from stored daily sketches."""
    sandbox = Sandbox(spark, data_dir)
    return estimates.update_rolling_reach(sandbox.warehouse, sandbox.staged())


def approx_repo_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of events per repository to evaluate the activity score thresholds."""
    return sketches.repo_activity_quantiles(Snapshot(spark, data_dir).cleaned())


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the most frequent accounts and repositories in the history without counting every key."""
    return sketches.heavy_hitters(Snapshot(spark, data_dir).cleaned(), min_share)


def sample_events(
    spark: SparkSession, data_dir: str, rate: float = 0.1, seed: int = 0
) -> DataFrame:
    """Write an unbiased, reproducible event sample and use it to estimate the daily AI share."""
    sandbox = Sandbox(spark, data_dir)
    return estimates.refresh_event_sample(
        sandbox.warehouse, sandbox.events(), sandbox.rules(), rate, seed
    )
