"""Audit the actor classification rules: matches, near misses and the impact of rule changes.

Events are pre-aggregated by account, so each login is classified once regardless of its event volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lower,
    regexp_replace,
    struct,
)

from forgepulse.operators.actors import ActorRules
from forgepulse.operators.staging import filter_identified_events

# Bot suffixes and separators, which are stripped from lowercased logins before comparison.
LOGIN_NORMALIZATION_PATTERN = r"(\[bot\]|-bot) *\z|[-_. ]"


def classify_actors(events: DataFrame, rules: ActorRules) -> DataFrame:
    """Return each account with its event count, classification and matching rule."""
    accounts = (
        filter_identified_events(events)
        .groupBy("actor_login")
        .agg(count("*").alias("events"))
    )
    classified = rules.explain(accounts)
    return classified.select(
        "actor_login", "rule_id", "actor_type", "is_ai_agent", "events"
    )


def count_reclassified_events(
    events: DataFrame, current_rules: ActorRules, draft_rules: ActorRules
) -> DataFrame:
    """Return the ``count`` of events per account and date that ``draft_rules`` would reclassify."""
    daily_counts = (
        filter_identified_events(events).groupBy("actor_login", "event_date").count()
    )
    for rules, prefix in ((current_rules, "old"), (draft_rules, "new")):
        daily_counts = rules.classify(daily_counts).withColumnsRenamed(
            {"actor_type": f"{prefix}_type", "is_ai_agent": f"{prefix}_is_ai"}
        )
    return daily_counts.filter("old_type != new_type OR old_is_ai != new_is_ai")


def rule_change_impact(
    events: DataFrame, current_rules: ActorRules, draft_rules: ActorRules
) -> DataFrame:
    """Count the accounts, events and dates affected by ``draft_rules``, by old and new classification."""
    return (
        count_reclassified_events(events, current_rules, draft_rules)
        .groupBy("old_type", "old_is_ai", "new_type", "new_is_ai")
        .agg(
            count_distinct("actor_login").alias("logins"),
            F.sum("count").alias("events"),
            count_distinct("event_date").alias("dates"),
        )
    )


def _normalize_login(login_col: str) -> Column:
    return regexp_replace(lower(login_col), LOGIN_NORMALIZATION_PATTERN, "").alias(
        "stem"
    )


def lookalike_logins(events: DataFrame, rules: ActorRules) -> DataFrame:
    """Find accounts whose normalized login matches a known account but whose actor type differs.

    Each indicates either a gap in the rules or impersonation of a known agent. Known accounts come
    from exact and prefix rules; suffix rules do not identify a specific account.
    """
    first_rule = F.min(struct("rule_id", "match_text", "actor_type"))
    known_logins = (
        rules.as_table(events.sparkSession)
        .filter(
            (col("match_kind") != "suffix") & (_normalize_login("match_text") != "")
        )
        .groupBy(_normalize_login("match_text"))
        .agg(
            first_rule.match_text.alias("resembles"),
            first_rule.actor_type.alias("resembled_type"),
        )
    )
    return (
        classify_actors(events, rules)
        .select("actor_login", "actor_type", "events", _normalize_login("actor_login"))
        .join(known_logins, "stem")
        .filter("actor_type != resembled_type")
        .drop("stem")
    )
