"""Jobs that fit a model, return its scores and publish an evaluation report."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame

from forgepulse.learning import predictions, segments
from forgepulse.learning.classifier import compute_auc
from forgepulse.operators.actors import ActorRules
from forgepulse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _report_model_quality(
    warehouse: Warehouse, name: str, holdout_df: DataFrame, label_col: str
) -> None:
    metrics = warehouse.publish_report(
        f"{name}_quality", compute_auc(holdout_df, label_col)
    )
    log.info("Held-out quality of the %s model: %s", name, metrics.first().asDict())


def score_automation(
    warehouse: Warehouse, cleaned: DataFrame, rules: ActorRules
) -> DataFrame:
    """Score accounts for automated behaviour and write test set metrics to ``automation_quality``."""
    scored = predictions.predict_automated_actors(cleaned, rules)
    _report_model_quality(
        warehouse, "automation", scored.filter("is_test"), "is_automated"
    )
    return scored


def score_adoption(warehouse: Warehouse, staged: DataFrame, cutoff: date) -> DataFrame:
    """Score repositories by the probability of a first AI event soon after ``cutoff``.

    ``adoption_quality`` evaluates the scores against the outcomes observed so far since the cutoff.
    """
    scored = predictions.predict_ai_adoption(staged, cutoff)
    _report_model_quality(warehouse, "adoption", scored, "adopted")
    return scored


def segment_repos(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Cluster repositories into segments and write each segment's centroid and size to ``repo_segments``."""
    segmented = segments.segment_repos(segments.build_repo_profiles(staged))
    warehouse.publish_report("repo_segments", segments.describe_segments(segmented))
    return segmented
