"""The four marts: daily statistics, repository health, AI agent statistics and the AI timeline.

Every step is an aggregation with a map-side combine, so a hot key (account, repository or date)
contributes only a few rows per task to each shuffle. No mart reads the payload.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    count_if,
    expr,
    greatest,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from forgepulse import schemas
from forgepulse.functions import health, names
from forgepulse.functions.calendar import is_weekend
from forgepulse.functions.numbers import total
from forgepulse.operators.staging import filter_ai_events

# Inclusive range of UTC business hours, on any day of the week.
BUSINESS_HOURS = (9, 17)

# Each mart's count columns, mapped to the event type or actor type they count.
HEALTH_COUNTS = {
    "push_events": schemas.PUSH,
    "pr_events": schemas.PULL_REQUEST,
    "comment_events": schemas.COMMENT,
    "watch_events": schemas.WATCH,
    "fork_events": schemas.FORK,
}
AGENT_COUNTS = {
    "push_events": schemas.PUSH,
    "pr_events": schemas.PULL_REQUEST,
    "comment_events": schemas.COMMENT,
    "star_events": schemas.WATCH,
    "fork_events": schemas.FORK,
}
AGENT_DISTINCT_COUNTS = {"unique_agents": "actor_login", "repos_touched": "repo_name"}
TIMELINE_COUNTS = {
    "copilot_events": "Copilot",
    "claude_events": "Claude",
    "cursor_events": "Cursor",
    "coderabbit_events": "CodeRabbit",
    "lovable_events": "Lovable",
    "dependabot_events": "Dependabot",
    "cicd_events": "CI/CD Bot",
    "other_bot_events": "Other Bot",
    "human_only_events": "Human",
}

# The timeline metrics are defined in SQL so the DataFrame and the catalog view share one definition.
# The percentage is rounded with integer arithmetic, which is exact.
_TIMELINE_AGGREGATES = (
    "count(*) AS total_events",
    "count_if(is_ai_agent) AS ai_events",
    "count(*) - count_if(is_ai_agent) AS human_events",
    "((20000 * count_if(is_ai_agent) + count(*)) div (2 * count(*))) / 100 AS ai_percentage",
    *(
        f"count_if(actor_type = '{label}') AS {name}"
        for name, label in TIMELINE_COUNTS.items()
    ),
)


def _event_counts() -> dict[str, Column]:
    in_business_hours = col("event_hour").between(*BUSINESS_HOURS)
    on_weekend = is_weekend(col("day_of_week"))
    return {
        "total_events": lit(True),
        "business_hours_events": in_business_hours,
        "off_hours_events": ~in_business_hours,
        "weekend_events": on_weekend,
        "weekday_events": ~on_weekend,
        "public_events": col("public"),
        "private_events": ~col("public"),
    }


def daily_by_type(cleaned: DataFrame) -> DataFrame:
    """Compute the additive counts of :func:`daily_stats`, for reports that need no distinct counts."""
    counts = [
        count_if(condition).alias(name) for name, condition in _event_counts().items()
    ]
    return cleaned.groupBy(col("event_date").alias("stats_date"), "event_type").agg(
        *counts
    )


def _build_daily_rollup(cleaned: DataFrame) -> DataFrame:
    """Aggregate by date and event type, plus an ``is_whole_date`` row per date, in a single scan.

    Each event is exploded into five rows, one per distinct count. The other measures are aggregated
    only on the owner rows, which have the lowest cardinality.
    """
    per_type = {
        "unique_actors": "actor_login",
        "unique_repos": "repo_name",
        "unique_owners": "repo_owner_parsed",
    }
    per_date = {"total_unique_actors": "actor_login", "total_unique_repos": "repo_name"}
    set_ids = {name: set_id for set_id, name in enumerate([*per_type, *per_date])}
    is_whole_date = col("set_no") >= len(per_type)
    is_owner_row = col("set_no") == set_ids["unique_owners"]
    count_conditions = _event_counts()
    event_time = when(is_owner_row, col("created_at"))
    return (
        cleaned.withColumns(count_conditions)
        .select(
            "*",
            posexplode(array(*per_type.values(), *per_date.values())).alias(
                "set_no", "member"
            ),
        )
        .groupBy(
            "event_date",
            when(~is_whole_date, col("event_type")).alias("event_type"),
            "set_no",
            "member",
        )
        .agg(
            *[
                count_if(is_owner_row & col(name)).alias(name)
                for name in count_conditions
            ],
            F.min(event_time).alias("first_event_at"),
            F.max(event_time).alias("last_event_at"),
        )
        .groupBy(
            col("event_date").alias("stats_date"),
            "event_type",
            is_whole_date.alias("is_whole_date"),
        )
        .agg(
            *[F.sum(name).alias(name) for name in count_conditions],
            *[
                count_if(col("set_no") == set_id).alias(name)
                for name, set_id in set_ids.items()
            ],
            F.min("first_event_at").alias("first_event_at"),
            F.max("last_event_at").alias("last_event_at"),
        )
    )


def attach_daily_totals(rollup: DataFrame) -> DataFrame:
    """Add daily totals and ratios to each event type's row. Each window partition has only a few rows."""
    date_window = Window.partitionBy("stats_date")
    daily_totals = {
        "total_daily_events": F.sum("total_events").over(date_window),
        "total_unique_actors": F.sum("total_unique_actors").over(date_window),
        "total_unique_repos": F.sum("total_unique_repos").over(date_window),
        "event_type_diversity": F.count("event_type").over(date_window),
    }
    ratios = {
        "event_type_share": try_divide("total_events", "total_daily_events"),
        "actor_concentration": try_divide("unique_actors", "total_unique_actors"),
        "business_hours_ratio": try_divide("business_hours_events", "total_events"),
        "weekend_ratio": try_divide("weekend_events", "total_events"),
    }
    return (
        rollup.withColumns(daily_totals)
        .filter("NOT is_whole_date")
        .withColumns(ratios)
        .selectExpr(*schemas.column_names(schemas.DAILY_STATS))
    )


def daily_stats(cleaned: DataFrame) -> DataFrame:
    """Build the daily statistics mart: one row per date and event type, with daily totals."""
    return attach_daily_totals(_build_daily_rollup(cleaned))


def _aggregate_flags(flags: Sequence[str]) -> list[Column]:
    return [bool_or(flag).alias(flag) for flag in flags]


def repo_type_activity(cleaned: DataFrame, flags: Sequence[str] = ()) -> DataFrame:
    """Count events and distinct contributors per date, repository and event type.

    Repositories are keyed by the first two segments of their name; names without a slash are excluded.
    """
    repo = col("repo_name")
    return (
        cleaned.filter(repo.contains("/"))
        .groupBy(
            col("event_date").alias("snapshot_date"),
            names.repo_full_name(repo).alias("repo_full_name"),
            "event_type",
        )
        .agg(
            F.count("*").alias("daily_events"),
            count_distinct("actor_login").alias("daily_contributors"),
            *_aggregate_flags(flags),
        )
    )


def _sample_stddev(count: Column) -> Column:
    """Return the sample standard deviation of counts, or null for a single value.

    Integer sums are independent of row order, unlike the running mean used by ``stddev``,
    so a rebuild cannot push a score across a rounding boundary.
    """
    n = F.count("*")
    sum_x = F.sum(count).cast("double")
    sum_squares = F.sum(count.cast("double") * count)
    return sqrt(
        try_divide(greatest(n * sum_squares - sum_x * sum_x, lit(0.0)), n * (n - 1))
    )


def repo_day_activity(type_activity: DataFrame, flags: Sequence[str] = ()) -> DataFrame:
    """Aggregate :func:`repo_type_activity` to one row per date and repository.

    Mean, volatility and peak are computed across the event types present on that day. An account
    is counted as a contributor once per event type.
    """
    event_count = col("daily_events")
    event_type = col("event_type")
    return type_activity.groupBy("snapshot_date", "repo_full_name").agg(
        F.sum(event_count).alias("total_events"),
        *[
            total(when(event_type == t, event_count)).alias(name)
            for name, t in HEALTH_COUNTS.items()
        ],
        F.sum("daily_contributors").alias("total_contributor_activity"),
        count_if(event_type == schemas.PUSH).alias("days_with_pushes"),
        (F.sum(event_count) / F.count("*")).alias("avg_daily_events"),
        _sample_stddev(event_count).alias("event_volatility"),
        F.max(event_count).alias("peak_daily_events"),
        *_aggregate_flags(flags),
    )


def score_health(daily_activity: DataFrame) -> DataFrame:
    """Add the three component scores, the overall score and the status to daily repository activity."""
    components = {
        "activity_score": health.activity_score(col("total_events")),
        "diversity_score": health.diversity_score(*map(col, HEALTH_COUNTS)),
        "consistency_score": health.consistency_score(
            col("event_volatility"), col("avg_daily_events")
        ),
    }
    return (
        daily_activity.withColumns(components)
        .withColumn(
            "overall_health_score", health.overall_health_score(*map(col, components))
        )
        .withColumn("health_status", health.health_status(col("overall_health_score")))
    )


def repo_health(cleaned: DataFrame, flags: Sequence[str] = ()) -> DataFrame:
    """Build the repository health mart, where ``repo_name`` is the short name without the owner.

    Each boolean column in ``flags`` is included, and is true if it is true for any event in the group.
    """
    full_name = col("repo_full_name")
    return (
        score_health(repo_day_activity(repo_type_activity(cleaned, flags), flags))
        .withColumns(
            {
                "repo_owner": names.owner_segment(full_name),
                "repo_name": names.name_segment(full_name),
            }
        )
        .select(*schemas.column_names(schemas.REPO_HEALTH), *flags)
    )


def agent_measures() -> dict[str, Column]:
    """Return the per-event expressions that are summed to build the AI agent mart."""
    type_indicators = {
        name: expr(f"int(event_type <=> '{value}')")
        for name, value in AGENT_COUNTS.items()
    }
    return {
        "total_events": lit(1),
        "summed_hours": col("event_hour"),
        **type_indicators,
    }


def finalize_agent_stats(totals: DataFrame) -> DataFrame:
    """Build the AI agent mart from the summed :func:`agent_measures` and the two distinct counts."""
    numerators = {
        "avg_activity_hour": "summed_hours",
        "push_ratio": "push_events",
        "pr_ratio": "pr_events",
    }
    averages = {
        name: col(sum_col) / col("total_events") for name, sum_col in numerators.items()
    }
    return totals.withColumns(averages).selectExpr(
        *schemas.column_names(schemas.AI_AGENT_STATS)
    )


def ai_agent_stats(staged: DataFrame) -> DataFrame:
    """Build the AI agent mart: volume, reach and event mix per date and AI actor type."""
    sums = [F.sum(measure).alias(name) for name, measure in agent_measures().items()]
    distinct_counts = [
        count_distinct(column).alias(name)
        for name, column in AGENT_DISTINCT_COUNTS.items()
    ]
    grouped = filter_ai_events(staged).groupBy(
        col("event_date").alias("stats_date"), "actor_type"
    )
    return finalize_agent_stats(grouped.agg(*sums, *distinct_counts))


def ai_ratio_timeline(staged: DataFrame) -> DataFrame:
    """Compute the daily share of events from AI coding agents, ordered by date.

    ``human_events`` counts all non-AI events, including other bots. Only nine actor types have
    their own column, so those columns may not sum to the total.
    """
    return (
        staged.groupBy("event_date")
        .agg(*map(expr, _TIMELINE_AGGREGATES))
        .orderBy("event_date")
    )


def timeline_query(staged: str) -> str:
    """Return the SQL equivalent of :func:`ai_ratio_timeline` for the view named by ``staged``."""
    aggregates = ", ".join(_TIMELINE_AGGREGATES)
    return f"SELECT event_date, {aggregates} FROM {staged} GROUP BY event_date ORDER BY event_date"
