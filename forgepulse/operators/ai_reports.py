"""The tables behind the AI agent dashboard.

Each takes a mart or the staged events, already narrowed with the operators in ``controls``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    try_divide,
    when,
)

from forgepulse.functions.numbers import percentage, total
from forgepulse.operators.staging import filter_ai_events
from forgepulse.operators.windows import (
    hour_heatmap,
    moving_average,
    percent_of_total,
    top_k,
)

# The segments of the stacked event-mix bar; each is the mart column ``<kind>_events``.
EVENT_KINDS = ("push", "pr", "comment", "star")


def union_marts(agent_stats: DataFrame, daily_stats: DataFrame) -> DataFrame:
    """Both marts' rows in one frame. Their grains differ, so a join would multiply the counts."""
    agents = agent_stats.select(
        "stats_date",
        "actor_type",
        "repos_touched",
        col("total_events").alias("ai_events"),
    )
    everyone = daily_stats.select("stats_date", "total_events")
    return agents.unionByName(everyone, allowMissingColumns=True)


def events_to_mart_rows(staged: DataFrame) -> DataFrame:
    """Rows that add up as those of :func:`stack_marts` do, from one scan where no marts are stored."""
    agent, repo = (
        when(col("is_ai_agent"), col(name)).alias(name)
        for name in ("actor_type", "repo_name")
    )
    return staged.groupBy(col("event_date").alias("stats_date"), agent, repo).agg(
        count("*").alias("total_events"),
        count_if("is_ai_agent").alias("ai_events"),
        F.max("is_ai_agent").cast("int").alias("repos_touched"),
    )


def blend_ai_with_totals(stacked: DataFrame) -> DataFrame:
    """Each date's AI events against all its events, dates without AI events included."""
    return (
        stacked.groupBy("stats_date")
        .agg(
            total("total_events").alias("total_events"),
            total("ai_events").alias("ai_events"),
        )
        .withColumn("ai_ratio", try_divide("ai_events", "total_events"))
    )


def ai_scorecards(stacked: DataFrame) -> DataFrame:
    """The four headline figures. A repository counts again for each date and agent type."""
    return stacked.agg(
        total("ai_events").alias("ai_events"),
        count_distinct("actor_type").alias("agent_types"),
        total("repos_touched").alias("repos_touched"),
        try_divide(total("ai_events"), total("total_events")).alias("ai_ratio"),
    )


def agent_summary(agent_stats: DataFrame) -> DataFrame:
    """Each agent's summed daily events, accounts and repositories, busiest first."""
    sums = [
        F.sum(name).alias(name)
        for name in ("total_events", "unique_agents", "repos_touched")
    ]
    return (
        agent_stats.groupBy("actor_type")
        .agg(*sums)
        .orderBy(desc("total_events"), "actor_type")
    )


def agent_distribution(agent_stats: DataFrame) -> DataFrame:
    """Each agent's events, busiest first."""
    return agent_summary(agent_stats).select("actor_type", "total_events")


def agent_timeline(agent_stats: DataFrame) -> DataFrame:
    """Each agent's daily events with their seven-day moving average."""
    smoothed = moving_average("total_events", ["actor_type"], "stats_date", days=7)
    return agent_stats.select(
        "stats_date", "actor_type", "total_events", smoothed.alias("moving_avg_7d")
    )


def agent_event_mix(agent_stats: DataFrame) -> DataFrame:
    """Each agent's pushes, pull requests, comments and stars, as shares of these four."""
    sums = [F.sum(f"{kind}_events").alias(kind) for kind in EVENT_KINDS]
    return (
        agent_stats.groupBy("actor_type")
        .agg(*sums)
        .withColumn("full_bar", sum(map(col, EVENT_KINDS)))
        .unpivot(["actor_type", "full_bar"], list(EVENT_KINDS), "event_kind", "events")
        .withColumn("share", try_divide("events", "full_bar"))
        .drop("full_bar")
    )


def top_ai_repos(staged: DataFrame, k: int = 20) -> DataFrame:
    """The repositories with the most AI events, and how many agent accounts worked in each."""
    per_repo = (
        filter_ai_events(staged)
        .groupBy("repo_name")
        .agg(
            count("*").alias("ai_events"),
            count_distinct("actor_login").alias("unique_agents"),
        )
    )
    return top_k(per_repo, "repo_name", "ai_events", k)


def agent_hour_heatmap(staged: DataFrame) -> DataFrame:
    """Each agent's events by UTC hour of the day."""
    return hour_heatmap(filter_ai_events(staged), "actor_type")


def actor_type_share(staged: DataFrame) -> DataFrame:
    """How the events divide among all actor types, largest first."""
    return (
        staged.groupBy("actor_type")
        .agg(count("*").alias("events"))
        .withColumn("percentage", percent_of_total("events"))
        .orderBy(desc("events"), "actor_type")
    )


def ai_adoption(timeline: DataFrame, baseline: float = 20.0) -> DataFrame:
    """The daily AI percentage beside a constant line to compare it with."""
    line = lit(float(baseline)).alias("baseline")
    return timeline.select("event_date", "ai_percentage", line).orderBy("event_date")


def adoption_detail(timeline: DataFrame) -> DataFrame:
    """The daily AI percentage with the counts of the main agents and the build bots."""
    counts = (
        "ai_events",
        "human_events",
        "copilot_events",
        "claude_events",
        "cicd_events",
    )
    return timeline.select("event_date", "ai_percentage", *counts).orderBy("event_date")


def ai_ratio_gauge(timeline: DataFrame) -> DataFrame:
    """The period's AI percentage: a ratio of sums, not a mean of daily ratios."""
    return timeline.agg(
        F.sum("ai_events").alias("ai_events"),
        F.sum("human_events").alias("human_events"),
        percentage(F.sum("ai_events"), F.sum("total_events")).alias("ai_ratio"),
    )
