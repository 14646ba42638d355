"""Report tables for the activity overview dashboard.

Each report takes a mart or the cleaned events, already filtered with the operators in ``controls``.
Reports that take ``daily_stats`` also accept the cheaper ``marts.daily_by_type``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, row_number, try_divide, when

from forgepulse.functions.numbers import total
from forgepulse.operators.windows import hour_heatmap, period_average, top_k
from forgepulse.schemas import HEALTH_STATUSES


def event_type_distribution(daily_stats: DataFrame) -> DataFrame:
    """Return total events per event type, in descending order."""
    return (
        daily_stats.groupBy("event_type")
        .agg(F.sum("total_events").alias("total_events"))
        .orderBy(desc("total_events"), "event_type")
    )


def daily_trend(daily_stats: DataFrame) -> DataFrame:
    """Return event counts per date and type, with the daily total and its average over the period."""
    daily_total = F.sum("total_events").over(Window.partitionBy("stats_date"))
    return (
        daily_stats.select(
            "stats_date",
            "event_type",
            "total_events",
            daily_total.alias("total_daily_events"),
        )
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("stats_date").orderBy("event_type")),
        )
        .withColumn(
            "period_average",
            period_average(when(col("place") == 1, col("total_daily_events"))),
        )
        .drop("place")
    )


def weekday_vs_weekend(daily_stats: DataFrame) -> DataFrame:
    """Return weekday and weekend event totals and their percentage difference relative to weekends."""
    weekday = total("weekday_events")
    weekend = total("weekend_events")
    return daily_stats.agg(
        weekday.alias("weekday_events"),
        weekend.alias("weekend_events"),
        (try_divide(weekday - weekend, weekend) * 100).alias("pct_difference"),
    )


def top_contributors(cleaned_df: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` accounts by event count, including bots."""
    login_counts = cleaned_df.groupBy("actor_login").agg(
        count("*").alias("total_events")
    )
    return top_k(login_counts, "actor_login", "total_events", k)


def weekday_hour_heatmap(cleaned_df: DataFrame) -> DataFrame:
    """Count events by UTC day of the week (1 is Sunday) and hour."""
    return hour_heatmap(cleaned_df, "day_of_week")


def top_repos(repo_health: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` repositories by event count, broken down by daily health status."""
    event_count = col("total_events")
    status_totals = [
        total(when(col("health_status") == status, event_count)).alias(
            f"{status.lower().replace(' ', '_')}_events"
        )
        for status in HEALTH_STATUSES
    ]
    repo_counts = repo_health.groupBy("repo_full_name").agg(
        F.sum(event_count).alias("total_events"), *status_totals
    )
    return top_k(repo_counts, "repo_full_name", "total_events", k)


def health_trend(repo_health: DataFrame) -> DataFrame:
    """Return the repository count and mean health score per date and status. The mean ignores null scores."""
    return repo_health.groupBy("snapshot_date", "health_status").agg(
        count("*").alias("repos"), avg("overall_health_score").alias("avg_health_score")
    )
