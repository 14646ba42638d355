"""Activity dashboard queries: charts with their own lookback windows, filters and a full refresh."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse import schemas
from forgepulse.operators import activity_reports, controls, marts
from forgepulse.operators.controls import FilterValues
from forgepulse.plans import dashboards
from forgepulse.queries.ai_dashboard import HOUR_COUNTS_SQL
from forgepulse.queries.inputs import AS_OF, Sandbox, Snapshot
from forgepulse.queries.models import CLEANED_EVENTS_SQL, REPO_HEALTH_SQL

RECENT_EVENTS_SQL = (
    f"SELECT * FROM ({CLEANED_EVENTS_SQL}) WHERE event_date >= DATE '{AS_OF}' - 30"
)

# Default dashboard filters, and two filter presets for drilling down into the health mart.
SHOWN_FROM = date(2024, 3, 11)
SHOWN_EVENT_TYPES = (schemas.PUSH, schemas.PULL_REQUEST, schemas.COMMENT)
SHOWN_STATUSES = ("Healthy", "Moderate", "At Risk")
SAVED_SETTINGS = {
    "by_owner": {
        "repo_owner": ("orvanta", "kelmworks"),
        "health_status": SHOWN_STATUSES,
    },
    "by_repo": {"repo_full_name": ("orvanta/core", "Tovrin/WebKnit")},
}


def event_type_distribution(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 30
) -> DataFrame:
    """Count events by event type."""
    cleaned = Snapshot(spark, data_dir, as_of, days).cleaned()
    return activity_reports.event_type_distribution(marts.daily_by_type(cleaned))


EVENT_TYPE_DISTRIBUTION_SQL = f"""
SELECT event_type, count(*) AS total_events FROM ({RECENT_EVENTS_SQL}) GROUP BY 1"""


def top_repos(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 30, k: int = 10
) -> DataFrame:
    """Return the ``k`` most active repositories, with event counts by health status."""
    cleaned = Snapshot(spark, data_dir, as_of, days).cleaned()
    return activity_reports.top_repos(marts.repo_health(cleaned), k)


TOP_REPOS_SQL = f"""
SELECT repo_full_name, row_number() OVER (ORDER BY sum(n) DESC, repo_full_name)::INT AS rank_no,
       sum(n)::BIGINT AS total_events,
       sum(if(health_status = 'Healthy', n, 0))::BIGINT AS healthy_events,
       sum(if(health_status = 'Moderate', n, 0))::BIGINT AS moderate_events,
       sum(if(health_status = 'At Risk', n, 0))::BIGINT AS at_risk_events,
       sum(if(health_status = 'Critical', n, 0))::BIGINT AS critical_events
FROM (SELECT *, total_events AS n FROM ({REPO_HEALTH_SQL}))
WHERE snapshot_date >= DATE '{AS_OF}' - 30 GROUP BY 1 QUALIFY rank_no <= 10"""


def top_contributors(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 30, k: int = 20
) -> DataFrame:
    """Return the ``k`` most active accounts, including bots."""
    return activity_reports.top_contributors(
        Snapshot(spark, data_dir, as_of, days).cleaned(), k
    )


TOP_CONTRIBUTORS_SQL = f"""
SELECT actor_login, row_number() OVER (ORDER BY count(*) DESC, actor_login)::INT AS rank_no,
       count(*) AS total_events
FROM ({RECENT_EVENTS_SQL}) GROUP BY 1 QUALIFY rank_no <= 20"""


def daily_trend(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 90
) -> DataFrame:
    """Count daily events by type, with the period's daily average as a reference line."""
    cleaned = Snapshot(spark, data_dir, as_of, days).cleaned()
    return activity_reports.daily_trend(marts.daily_by_type(cleaned))


DAILY_TREND_SQL = f"""
SELECT event_date AS stats_date, event_type, count(*) AS total_events,
       (sum(count(*)) OVER (PARTITION BY event_date))::BIGINT AS total_daily_events,
       sum(count(*)) OVER () / count(DISTINCT event_date) OVER () AS period_average
FROM ({CLEANED_EVENTS_SQL}) WHERE event_date >= DATE '{AS_OF}' - 90 GROUP BY 1, 2"""


def weekday_hour_heatmap(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 30
) -> DataFrame:
    """Count events by UTC day of week and hour."""
    return activity_reports.weekday_hour_heatmap(
        Snapshot(spark, data_dir, as_of, days).cleaned()
    )


WEEKDAY_HOUR_HEATMAP_SQL = f"""
SELECT day_of_week, {HOUR_COUNTS_SQL} FROM ({RECENT_EVENTS_SQL}) GROUP BY 1"""


def weekday_vs_weekend(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 30
) -> DataFrame:
    """Compare weekday and weekend event counts."""
    cleaned = Snapshot(spark, data_dir, as_of, days).cleaned()
    return activity_reports.weekday_vs_weekend(marts.daily_by_type(cleaned))


WEEKDAY_VS_WEEKEND_SQL = f"""
SELECT count(*) FILTER (day_of_week BETWEEN 2 AND 6) AS weekday_events,
       count(*) - weekday_events AS weekend_events,
       (weekday_events - weekend_events) / nullif(weekend_events, 0) * 100 AS pct_difference
FROM ({RECENT_EVENTS_SQL})"""


def health_trend(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 90
) -> DataFrame:
    """Return the mean repository health score by date and status."""
    cleaned = Snapshot(spark, data_dir, as_of, days).cleaned()
    return activity_reports.health_trend(marts.repo_health(cleaned))


HEALTH_TREND_SQL = f"""
SELECT snapshot_date, health_status, count(*) AS repos, avg(overall_health_score) AS avg_health_score
FROM ({REPO_HEALTH_SQL}) WHERE snapshot_date >= DATE '{AS_OF}' - 90 GROUP BY 1, 2"""


def filter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values for the event type, owner and repository filters."""
    return controls.filter_values(Snapshot(spark, data_dir).cleaned())


FILTER_VALUES_SQL = f"""
WITH cleaned AS ({CLEANED_EVENTS_SQL})
SELECT 'event_type' AS control, event_type AS filter_value FROM cleaned
UNION SELECT 'repo_name', repo_name FROM cleaned
UNION SELECT 'repo_owner', repo_owner_parsed FROM cleaned WHERE contains(repo_name, '/')"""


def filter_repo_health(
    spark: SparkSession,
    data_dir: str,
    first: date = SHOWN_FROM,
    last: date = AS_OF,
    settings: Mapping[str, Mapping[str, FilterValues]] = SAVED_SETTINGS,
) -> DataFrame:
    """Return the health mart rows in the date range that match each named filter preset."""
    mart = marts.repo_health(Snapshot(spark, data_dir).cleaned())
    period_df = controls.filter_date_range(mart, "snapshot_date", first, last)
    output_cols = (
        "snapshot_date",
        "repo_full_name",
        "total_events",
        "overall_health_score",
        "health_status",
    )
    return controls.apply_filter_presets(
        period_df, settings, keys=("repo_owner", "repo_full_name")
    ).select("setting", *output_cols)


FILTER_REPO_HEALTH_SQL = f"""
WITH period AS (
    SELECT * FROM ({REPO_HEALTH_SQL})
    WHERE snapshot_date BETWEEN DATE '{SHOWN_FROM}' AND DATE '{AS_OF}')
SELECT setting, snapshot_date, repo_full_name, total_events, overall_health_score, health_status
FROM (SELECT 'by_owner' AS setting, * FROM period
      WHERE repo_owner IN ('orvanta', 'kelmworks') AND health_status <> 'Critical'
      UNION ALL
      SELECT 'by_repo', * FROM period WHERE repo_full_name IN ('orvanta/core', 'Tovrin/WebKnit'))"""


def refresh_activity_dashboard(
    spark: SparkSession,
    data_dir: str,
    first: date = SHOWN_FROM,
    last: date = AS_OF,
    event_types: FilterValues = SHOWN_EVENT_TYPES,
    owners: FilterValues = None,
    statuses: FilterValues = SHOWN_STATUSES,
) -> DataFrame:
    """Write all seven dashboard tiles with the given filters and return each tile's totals."""
    sandbox = Sandbox(spark, data_dir)
    cleaned = sandbox.cleaned()
    tiles = dashboards.refresh_activity_dashboard(
        sandbox.warehouse,
        cleaned,
        marts.repo_health(cleaned),
        first,
        last,
        event_types=event_types,
        owners=owners,
        statuses=statuses,
    )
    return dashboards.describe_tiles(tiles)


REFRESH_ACTIVITY_DASHBOARD_SQL = f"""
WITH shown AS (
    SELECT * FROM ({CLEANED_EVENTS_SQL})
    WHERE event_date BETWEEN DATE '{SHOWN_FROM}' AND DATE '{AS_OF}'
      AND event_type IN {SHOWN_EVENT_TYPES}),
health AS (
    SELECT * FROM ({REPO_HEALTH_SQL})
    WHERE snapshot_date BETWEEN DATE '{SHOWN_FROM}' AND DATE '{AS_OF}'
      AND health_status IN {SHOWN_STATUSES}),
repos AS (SELECT sum(total_events) AS n FROM health GROUP BY repo_full_name ORDER BY 1 DESC LIMIT 10),
logins AS (SELECT count(*) AS n FROM shown GROUP BY actor_login ORDER BY 1 DESC LIMIT 20)
SELECT 'event_type_distribution' AS tile, count(DISTINCT event_type) AS row_count,
       count(*) AS event_count FROM shown
UNION ALL SELECT 'top_repos', count(*), coalesce(sum(n), 0)::BIGINT FROM repos
UNION ALL SELECT 'top_contributors', count(*), coalesce(sum(n), 0)::BIGINT FROM logins
UNION ALL SELECT 'daily_trend', count(DISTINCT (event_date, event_type)), count(*) FROM shown
UNION ALL SELECT 'weekday_hour_heatmap', count(DISTINCT day_of_week), count(*) FROM shown
UNION ALL SELECT 'weekday_vs_weekend', 1, count(*) FROM shown
UNION ALL SELECT 'health_trend', count(DISTINCT (snapshot_date, health_status)), NULL FROM health"""
