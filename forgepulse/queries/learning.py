"""Queries that fit prediction, clustering, forecasting and effect estimation models on a snapshot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forgepulse.learning import effect, forecast
from forgepulse.operators import marts
from forgepulse.plans import scoring
from forgepulse.queries.inputs import AS_OF, HISTORY_START, Sandbox, Snapshot


def predict_automated_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts for automated behavior and return evaluation metrics on the test set."""
    sandbox = Sandbox(spark, data_dir)
    return scoring.score_automation(
        sandbox.warehouse, sandbox.cleaned(), sandbox.rules()
    )


def predict_ai_adoption(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 3, 11)
) -> DataFrame:
    """Score repositories by probability of a first AI event within 30 days; return evaluation metrics."""
    sandbox = Sandbox(spark, data_dir)
    return scoring.score_adoption(sandbox.warehouse, sandbox.staged(), cutoff)


def segment_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster repositories into six segments and store each segment's centroid and size."""
    sandbox = Sandbox(spark, data_dir)
    return scoring.segment_repos(sandbox.warehouse, sandbox.staged())


def forecast_ai_share(
    spark: SparkSession, data_dir: str, first: date = HISTORY_START, last: date = AS_OF
) -> DataFrame:
    """Fit a trend to the daily AI share and forecast the 30 days after ``last``."""
    timeline_df = marts.ai_ratio_timeline(Snapshot(spark, data_dir).staged())
    return forecast.forecast_ai_share(timeline_df, first, last)


def ai_adoption_effect(
    spark: SparkSession, data_dir: str, first: date = HISTORY_START, last: date = AS_OF
) -> DataFrame:
    """Estimate AI adoption's effect on human activity and health against comparable control repositories."""
    staged_df = Snapshot(spark, data_dir).staged()
    return effect.ai_adoption_effect(effect.build_weekly_panel(staged_df), first, last)
