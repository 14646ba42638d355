"""Metrics for AI agent adoption across repositories and its relationship to repository health."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    create_map,
    datediff,
    explode,
    expr,
    lead,
    lit,
    sort_array,
    try_divide,
    when,
)

from forgepulse.functions.calendar import month_start
from forgepulse.functions.names import repo_full_name
from forgepulse.operators.staging import filter_ai_events


def _count_by_period(staged_df: DataFrame, name: str) -> DataFrame:
    """Count total and AI events at weekly and monthly grain, grouped by the column ``name``."""
    periods = create_map(lit("week"), "event_week", lit("month"), "event_month")
    return (
        staged_df.select(
            explode(periods).alias("grain", "period_start"), name, "is_ai_agent"
        )
        .groupBy("grain", "period_start", name)
        .agg(count("*").alias("events"), count_if("is_ai_agent").alias("ai_events"))
    )


def period_adoption(staged_df: DataFrame) -> DataFrame:
    """Compute weekly and monthly AI adoption, with distinct account and repository counts per period."""
    period_keys = ["grain", "period_start"]
    actor_counts = (
        _count_by_period(staged_df, "actor_login")
        .groupBy(period_keys)
        .agg(count("*").alias("active_actors"))
    )
    repo_counts = (
        _count_by_period(staged_df, "repo_name")
        .groupBy(period_keys)
        .agg(
            F.sum("events").alias("total_events"),
            F.sum("ai_events").alias("ai_events"),
            count("*").alias("active_repos"),
            count_if(col("ai_events") > 0).alias("ai_repos"),
        )
    )
    return repo_counts.join(actor_counts, period_keys).selectExpr(
        *period_keys,
        "total_events",
        "ai_events",
        "active_actors",
        "active_repos",
        "ai_repos",
        "ai_events / total_events AS ai_event_share",
        "ai_repos / active_repos AS ai_repo_share",
    )


def owner_adoption(staged_df: DataFrame, since: date | None = None) -> DataFrame:
    """Compute AI adoption metrics and the first AI event date for each repository owner.

    Events before ``since`` are excluded from the counts but still considered for ``first_ai_date``.
    """
    is_ai = col("is_ai_agent")
    in_range = lit(True) if since is None else col("event_date") >= since
    repo_count = count_if(col("events") > 0)
    ai_repo_count = count_if(col("ai_events") > 0)
    event_count = F.sum("events")
    ai_event_count = F.sum("ai_events")
    return (
        staged_df.filter(col("repo_name").contains("/") & (in_range | is_ai))
        .groupBy("repo_owner_parsed", "repo_name_parsed")
        .agg(
            count_if(in_range).alias("events"),
            count_if(in_range & is_ai).alias("ai_events"),
            F.min(when(is_ai, col("event_date"))).alias("first_ai_date"),
        )
        .groupBy(col("repo_owner_parsed").alias("repo_owner"))
        .agg(
            repo_count.alias("repos"),
            ai_repo_count.alias("ai_repos"),
            event_count.alias("total_events"),
            ai_event_count.alias("ai_events"),
            F.min("first_ai_date").alias("first_ai_date"),
            try_divide(ai_repo_count, repo_count).alias("ai_repo_share"),
            try_divide(ai_event_count, event_count).alias("ai_event_share"),
        )
        .filter("total_events > 0")
    )


def ai_adoption_cohorts(staged_df: DataFrame) -> DataFrame:
    """Compute weekly AI retention for repository cohorts, defined by the week of their first AI event.

    Events are deduplicated to one row per repository and week before partitioning by repository.
    """
    cohort_week = F.min("event_week").over(Window.partitionBy("repo_name"))
    weeks_since = (datediff("event_week", "cohort_week") / 7).cast("int")
    # Every repository in a cohort is active in week 0, so the maximum equals the cohort size.
    cohort_size = F.max("active_repos").over(Window.partitionBy("cohort_week"))
    return (
        filter_ai_events(staged_df)
        .filter("is_valid_repo")
        .select("repo_name", "event_week")
        .distinct()
        .withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_repos"))
        .select(
            "cohort_week",
            "weeks_since",
            cohort_size.alias("cohort_repos"),
            "active_repos",
        )
        .withColumn("retention", col("active_repos") / col("cohort_repos"))
    )


def agent_overlap(staged_df: DataFrame) -> DataFrame:
    """Return the shared repository count and Jaccard index for each pair of overlapping agents.

    Repositories are pre-aggregated by their set of agents. Only those few distinct sets are
    exploded, which avoids generating pairs per repository.
    """
    agent_set_counts = (
        filter_ai_events(staged_df)
        .filter("is_valid_repo")
        .groupBy("repo_name")
        .agg(sort_array(collect_set("actor_type")).alias("agents"))
        .groupBy("agents")
        .count()
    )
    pair_counts = (
        agent_set_counts.withColumn("agent_a", explode("agents"))
        .withColumn("agent_b", explode("agents"))
        .filter("agent_a <= agent_b")
        .groupBy("agent_a", "agent_b")
        .agg(F.sum("count").alias("shared_repos"))
    )
    # Self-pairs are included, so an agent's maximum overlap equals its total repository count.
    repos_a, repos_b = (
        F.max("shared_repos").over(Window.partitionBy(f"agent_{side}")) for side in "ab"
    )
    return (
        pair_counts.select(
            "agent_a",
            "agent_b",
            repos_a.alias("repos_a"),
            repos_b.alias("repos_b"),
            "shared_repos",
        )
        .filter("agent_a < agent_b")
        .withColumn(
            "jaccard", expr("shared_repos / (repos_a + repos_b - shared_repos)")
        )
    )


def flag_ai_days(repo_health: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Add ``is_ai_agent`` to a stored health mart: whether the repository had an AI event that day."""
    ai_days = (
        filter_ai_events(staged_df)
        .select(
            col("event_date").alias("snapshot_date"),
            repo_full_name(col("repo_name")).alias("repo_full_name"),
            "is_ai_agent",
        )
        .distinct()
    )
    return repo_health.join(
        ai_days, ["snapshot_date", "repo_full_name"], "left"
    ).fillna({"is_ai_agent": False})


def health_by_ai_use(repo_health: DataFrame) -> DataFrame:
    """Aggregate repository-days by month, health status and the ``is_ai_agent`` flag."""
    return repo_health.groupBy(
        month_start(col("snapshot_date")).alias("event_month"),
        col("is_ai_agent").alias("ai_touched"),
        "health_status",
    ).agg(
        count("*").alias("repo_days"),
        count("overall_health_score").alias("scored_days"),
        F.sum("total_events").alias("total_events"),
        avg("overall_health_score").alias("avg_health_score"),
    )


def health_status_transitions(repo_health: DataFrame) -> DataFrame:
    """Summarise repository health status transitions from one active day to the next.

    The mart has one row per repository and date, so each window partition is bounded by the number of dates.
    """
    repo_window = Window.partitionBy("repo_full_name").orderBy("snapshot_date")
    transitions_df = repo_health.select(
        "repo_full_name",
        col("health_status").alias("from_status"),
        lead("health_status").over(repo_window).alias("to_status"),
        datediff(lead("snapshot_date").over(repo_window), "snapshot_date").alias(
            "gap_days"
        ),
    )
    from_status_total = F.sum("transitions").over(Window.partitionBy("from_status"))
    return (
        transitions_df.filter(col("to_status").isNotNull())
        .groupBy("from_status", "to_status")
        .agg(
            count("*").alias("transitions"),
            count_distinct("repo_full_name").alias("repos"),
            avg("gap_days").alias("avg_gap_days"),
        )
        .withColumn("share", col("transitions") / from_status_total)
    )
