"""Queries for individual AI agent dashboard tiles and for a full dashboard refresh."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forgepulse import schemas
from forgepulse.operators import ai_reports, marts
from forgepulse.operators.controls import FilterValues
from forgepulse.plans import dashboards
from forgepulse.queries.inputs import AS_OF, Sandbox, Snapshot
from forgepulse.queries.models import (
    AI_AGENT_STATS_SQL,
    AI_RATIO_TIMELINE_SQL,
    STAGE_EVENTS_SQL,
)

RECENT_EVENTS_SQL = (
    f"SELECT * FROM ({STAGE_EVENTS_SQL}) WHERE event_date >= DATE '{AS_OF}' - 30"
)
RECENT_AI_EVENTS_SQL = f"{RECENT_EVENTS_SQL} AND is_ai_agent"
LAST_WEEK_EVENTS_SQL = (
    f"SELECT * FROM ({STAGE_EVENTS_SQL}) WHERE event_date >= DATE '{AS_OF}' - 7"
)
HOUR_COUNTS_SQL = ", ".join(
    f"count(*) FILTER (event_hour = {h}) AS hour_{h}" for h in range(24)
)


def _agent_stats(
    spark: SparkSession, data_dir: str, as_of: date, days: int
) -> DataFrame:
    return marts.ai_agent_stats(Snapshot(spark, data_dir, as_of, days).staged())


def blend_ai_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily AI and total event counts and their ratio over the full history."""
    staged_df = Snapshot(spark, data_dir).staged()
    return ai_reports.blend_ai_with_totals(ai_reports.events_to_mart_rows(staged_df))


BLEND_AI_WITH_TOTALS_SQL = f"""
SELECT event_date AS stats_date, total_events, ai_events, ai_events / total_events AS ai_ratio
FROM ({AI_RATIO_TIMELINE_SQL})"""


def ai_scorecards(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 30
) -> DataFrame:
    """Return the scorecard metrics: AI events, agent types, repositories touched and AI ratio."""
    staged_df = Snapshot(spark, data_dir, as_of, days).staged()
    return ai_reports.ai_scorecards(ai_reports.events_to_mart_rows(staged_df))


AI_SCORECARDS_SQL = f"""
SELECT count(*) FILTER (is_ai_agent) AS ai_events,
       count(DISTINCT actor_type) FILTER (is_ai_agent) AS agent_types,
       count(DISTINCT (event_date, actor_type, repo_name)) FILTER (is_ai_agent) AS repos_touched,
       ai_events / nullif(count(*), 0) AS ai_ratio
FROM ({RECENT_EVENTS_SQL})"""


def agent_distribution(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 30
) -> DataFrame:
    """Return the total event count for each AI coding agent."""
    return ai_reports.agent_distribution(_agent_stats(spark, data_dir, as_of, days))


AGENT_DISTRIBUTION_SQL = f"""
SELECT actor_type, count(*) AS total_events FROM ({RECENT_AI_EVENTS_SQL}) GROUP BY 1"""


def agent_timeline(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 30
) -> DataFrame:
    """Return daily event counts per agent with a seven-day moving average."""
    return ai_reports.agent_timeline(_agent_stats(spark, data_dir, as_of, days))


AGENT_TIMELINE_SQL = f"""
SELECT event_date AS stats_date, actor_type, count(*) AS total_events,
       avg(count(*)) OVER (PARTITION BY actor_type ORDER BY event_date
                           RANGE INTERVAL 6 DAYS PRECEDING) AS moving_avg_7d
FROM ({RECENT_AI_EVENTS_SQL}) GROUP BY 1, 2"""


def top_ai_repos(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 30, k: int = 20
) -> DataFrame:
    """Return the top ``k`` repositories by AI events, with distinct agent account counts."""
    return ai_reports.top_ai_repos(Snapshot(spark, data_dir, as_of, days).staged(), k)


TOP_AI_REPOS_SQL = f"""
SELECT repo_name, row_number() OVER (ORDER BY count(*) DESC, repo_name)::INT AS rank_no,
       count(*) AS ai_events, count(DISTINCT actor_login) AS unique_agents
FROM ({RECENT_AI_EVENTS_SQL}) GROUP BY 1 QUALIFY rank_no <= 20"""


def ai_adoption(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 30
) -> DataFrame:
    """Return the daily AI event percentage alongside the 20 percent baseline."""
    staged_df = Snapshot(spark, data_dir, as_of, days).staged()
    return ai_reports.ai_adoption(marts.ai_ratio_timeline(staged_df))


AI_ADOPTION_SQL = f"""
SELECT event_date, ai_percentage, 20e0 AS baseline
FROM ({AI_RATIO_TIMELINE_SQL}) WHERE event_date >= DATE '{AS_OF}' - 30"""


def adoption_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full adoption history with event counts for the main agents and CI/CD bots."""
    return ai_reports.adoption_detail(
        marts.ai_ratio_timeline(Snapshot(spark, data_dir).staged())
    )


ADOPTION_DETAIL_SQL = f"""
SELECT event_date, ai_percentage, ai_events, human_events, copilot_events, claude_events, cicd_events
FROM ({AI_RATIO_TIMELINE_SQL})"""


def ai_ratio_gauge(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 7
) -> DataFrame:
    """Return the percentage of events generated by AI agents in the lookback window."""
    staged_df = Snapshot(spark, data_dir, as_of, days).staged()
    return ai_reports.ai_ratio_gauge(marts.ai_ratio_timeline(staged_df))


AI_RATIO_GAUGE_SQL = f"""
SELECT sum(is_ai_agent::INT)::BIGINT AS ai_events, count(*) - ai_events AS human_events,
       round(10000 * ai_events / count(*)) / 100 AS ai_ratio
FROM ({LAST_WEEK_EVENTS_SQL})"""


def agent_event_mix(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 30
) -> DataFrame:
    """Return each agent's push, pull request, comment and star shares for a 100% stacked bar chart."""
    return ai_reports.agent_event_mix(_agent_stats(spark, data_dir, as_of, days))


AGENT_EVENT_MIX_SQL = f"""
WITH segments AS (
    SELECT actor_type, unnest(['push', 'pr', 'comment', 'star']) AS event_kind,
           unnest([sum(push_events), sum(pr_events), sum(comment_events), sum(star_events)])::BIGINT
               AS events
    FROM ({AI_AGENT_STATS_SQL}) WHERE stats_date >= DATE '{AS_OF}' - 30 GROUP BY actor_type)
SELECT *, events / nullif(sum(events) OVER (PARTITION BY actor_type), 0) AS share FROM segments"""


def agent_hour_heatmap(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 30
) -> DataFrame:
    """Return event counts per agent, pivoted by UTC hour."""
    return ai_reports.agent_hour_heatmap(
        Snapshot(spark, data_dir, as_of, days).staged()
    )


AGENT_HOUR_HEATMAP_SQL = f"""
SELECT actor_type, {HOUR_COUNTS_SQL} FROM ({RECENT_AI_EVENTS_SQL}) GROUP BY 1"""


def agent_summary(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 30
) -> DataFrame:
    """Sum the daily event, account and repository counts for each agent."""
    return ai_reports.agent_summary(_agent_stats(spark, data_dir, as_of, days))


AGENT_SUMMARY_SQL = f"""
SELECT actor_type, count(*) AS total_events,
       count(DISTINCT (event_date, actor_login)) AS unique_agents,
       count(DISTINCT (event_date, repo_name)) AS repos_touched
FROM ({RECENT_AI_EVENTS_SQL}) GROUP BY 1"""


def actor_type_share(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 7
) -> DataFrame:
    """Return event shares by actor type (AI agents, other bots and humans) in the lookback window."""
    return ai_reports.actor_type_share(Snapshot(spark, data_dir, as_of, days).staged())


ACTOR_TYPE_SHARE_SQL = f"""
SELECT actor_type, count(*) AS events,
       round(10000 * count(*) / sum(count(*)) OVER ()) / 100 AS percentage
FROM ({LAST_WEEK_EVENTS_SQL}) GROUP BY 1"""

# Default dashboard filters: the agents and bots with their own timeline columns, and development events.
SHOWN_ACTOR_TYPES = tuple(
    label for label in marts.TIMELINE_COUNTS.values() if label != "Human"
)
SHOWN_EVENT_TYPES = (schemas.PUSH, schemas.PULL_REQUEST, "IssuesEvent")


def refresh_ai_dashboard(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 4, 3),
    last: date = AS_OF,
    actor_types: FilterValues = SHOWN_ACTOR_TYPES,
    repos: FilterValues = None,
    event_types: FilterValues = SHOWN_EVENT_TYPES,
) -> DataFrame:
    """Write all eight tiles using the same filters and return row and event counts per tile."""
    sandbox = Sandbox(spark, data_dir)
    tiles = dashboards.refresh_ai_dashboard(
        sandbox.warehouse,
        sandbox.staged(),
        first,
        last,
        actor_types=actor_types,
        repos=repos,
        event_types=event_types,
    )
    return dashboards.describe_tiles(tiles)


REFRESH_AI_DASHBOARD_SQL = f"""
WITH shown AS (
    SELECT * FROM ({STAGE_EVENTS_SQL})
    WHERE event_date BETWEEN DATE '2024-04-03' AND DATE '{AS_OF}'
      AND actor_type IN {SHOWN_ACTOR_TYPES} AND event_type IN {SHOWN_EVENT_TYPES}),
ai AS (SELECT * FROM shown WHERE is_ai_agent),
leaders AS (SELECT count(*) AS events FROM ai GROUP BY repo_name ORDER BY 1 DESC LIMIT 20)
SELECT 'ai_scorecards' AS tile, 1::BIGINT AS row_count, count(*) AS event_count FROM ai
UNION ALL SELECT 'agent_distribution', count(DISTINCT actor_type), count(*) FROM ai
UNION ALL SELECT 'agent_timeline', count(DISTINCT (event_date, actor_type)), count(*) FROM ai
UNION ALL SELECT 'top_ai_repos', count(*), coalesce(sum(events), 0)::BIGINT FROM leaders
UNION ALL SELECT 'ai_adoption', count(DISTINCT event_date), NULL FROM shown
UNION ALL SELECT 'ai_ratio_gauge', 1, count(*) FROM ai
UNION ALL SELECT 'agent_event_mix', 4 * count(DISTINCT actor_type),
                 count(*) FILTER (event_type <> 'IssuesEvent') FROM ai
UNION ALL SELECT 'agent_hour_heatmap', count(DISTINCT actor_type), count(*) FROM ai"""
