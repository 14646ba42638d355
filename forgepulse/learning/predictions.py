"""Predict which accounts are automated and which repositories will adopt AI agents."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    count_distinct,
    count_if,
    datediff,
    hypot,
    lit,
    log,
    log1p,
    pmod,
    sin,
    unix_seconds,
)

from forgepulse.functions.calendar import epoch_hour, is_weekend
from forgepulse.learning.classifier import (
    event_type_shares,
    fit_logistic_scorer,
    share_where,
)
from forgepulse.operators.actors import HUMAN, ActorRules
from forgepulse.session import cut_lineage


def _behaviour_features() -> dict[str, Column]:
    """Build account features from event types, timing and repositories.

    Bots tend to produce a single event type, in bursts and at all hours of the day.
    """
    event_count = count("*")
    shares = event_type_shares()
    other_share = 1 - sum(shares.values())
    hour_angle = col("event_hour") * (math.tau / 24)
    return {
        **shares,
        "specialisation": sum(
            share * share for share in (*shares.values(), other_share)
        ),
        "log_events": log(event_count),
        "log_repos": log(count_distinct("repo_name")),
        "repos_per_event": count_distinct("repo_name") / event_count,
        "hours_per_event": count_distinct(epoch_hour(col("created_at"))) / event_count,
        "daily_rhythm": hypot(avg(sin(hour_angle)), avg(cos(hour_angle))),
        "weekend_share": share_where(is_weekend(col("day_of_week"))),
    }


def predict_automated_actors(
    cleaned_df: DataFrame, rules: ActorRules, min_events: int = 5
) -> DataFrame:
    """Score accounts by how automated their behaviour looks, to find bots that the rules miss.

    The rules supply only the label. About a quarter of the accounts, selected by the timestamp of
    their first event, are marked ``is_test`` and held out from training.
    """
    features = _behaviour_features()
    accounts_df = (
        cleaned_df.filter("is_valid_actor")
        .groupBy("actor_login")
        .agg(
            count("*").alias("events"),
            (pmod(unix_seconds(F.min("created_at")), 4) == 0).alias("is_test"),
            *[feature.alias(name) for name, feature in features.items()],
        )
        .filter(col("events") >= min_events)
    )
    labelled_df = cut_lineage(
        rules.classify(accounts_df).withColumn(
            "is_automated", col("actor_type") != HUMAN
        )
    )
    score = fit_logistic_scorer(
        labelled_df.filter("NOT is_test"), list(features), "is_automated", prior_rows=10
    )
    return labelled_df.select(
        "actor_login", "events", "is_automated", "is_test", score.alias("score")
    )


def _repo_history_features(cutoff: date) -> dict[str, Column]:
    """Build features for a repository's size, activity and automation before the cutoff."""
    age_days = datediff(lit(cutoff), "event_date")
    return {
        **event_type_shares(),
        "log_events": log(count("*")),
        "log_recent_events": log1p(count_if(age_days <= 30)),
        "log_actors": log(count_distinct("actor_login")),
        "log_active_days": log(count_distinct("event_date")),
        "log_idle_days": log(F.min(age_days)),
        "bot_share": share_where(col("actor_type") != HUMAN),
    }


def adoption_candidates(
    staged_df: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Return features and labels for repositories with activity but no AI events before ``cutoff``.

    Only the label uses later data: ``adopted`` is true if an AI event occurs within the horizon.
    """
    events_df = staged_df.filter("is_valid_repo")
    event_date = col("event_date")
    features = [
        feature.alias(name) for name, feature in _repo_history_features(cutoff).items()
    ]
    candidates_df = (
        events_df.filter(event_date < cutoff)
        .groupBy("repo_name")
        .agg(
            count("*").alias("prior_events"),
            F.max("is_ai_agent").alias("had_ai"),
            *features,
        )
        .filter("NOT had_ai")
        .drop("had_ai")
    )
    adopters_df = (
        events_df.filter(
            col("is_ai_agent")
            & (event_date >= cutoff)
            & (event_date < cutoff + timedelta(horizon_days))
        )
        .selectExpr("repo_name", "true AS adopted")
        .distinct()
    )
    return cut_lineage(
        candidates_df.join(adopters_df, "repo_name", "left").fillna(False, "adopted")
    )


def predict_ai_adoption(
    staged_df: DataFrame, cutoff: date, horizon_days: int = 30
) -> DataFrame:
    """Score each repository with no AI events before ``cutoff`` by its probability of adoption.

    The model is trained on candidates from one horizon earlier, whose labels were all known by the
    cutoff. This prevents later events from leaking into the scores.
    """
    training_df = adoption_candidates(
        staged_df, cutoff - timedelta(horizon_days), horizon_days
    )
    score = fit_logistic_scorer(
        training_df, list(_repo_history_features(cutoff)), "adopted", prior_rows=200
    )
    candidates_df = adoption_candidates(staged_df, cutoff, horizon_days)
    return candidates_df.select(
        "repo_name", "prior_events", "adopted", score.alias("score")
    )
