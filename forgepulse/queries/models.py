"""The staging view, the four marts, and the jobs that build, refresh and test them."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from forgepulse.operators import marts
from forgepulse.operators.actors import ACTOR_TYPES
from forgepulse.operators.staging import filter_identified_events
from forgepulse.plans import models, tables
from forgepulse.queries.inputs import Sandbox, Snapshot
from forgepulse.schemas import HEALTH_STATUSES
from forgepulse.sources.warehouse import TableSpec


def _write_and_read_back(sandbox: Sandbox, spec: TableSpec, df: DataFrame) -> DataFrame:
    table = sandbox.warehouse.table(spec)
    table.replace_all(df)
    return table.read()


IDENTIFIED_EVENTS_SQL = "SELECT * FROM fact_events WHERE event_id <> ''"

# Select the first matching rule in {rules} for each ``login`` in the relation {logins}.
FIRST_MATCH_SQL = """
SELECT login, min(rule_id) AS rule_id,
       coalesce(arg_min(actor_type, rule_id), 'Human') AS actor_type,
       coalesce(arg_min(is_ai, rule_id), false) AS is_ai_agent
FROM ({logins}) LEFT JOIN {rules} ON CASE match_kind
    WHEN 'exact' THEN login = match_text
    WHEN 'prefix' THEN starts_with(login, match_text)
    WHEN 'suffix' THEN ends_with(login, match_text) END
GROUP BY login"""

LOGINS_SQL = "SELECT DISTINCT actor_login AS login FROM fact_events"

ACTOR_CLASSES_SQL = FIRST_MATCH_SQL.format(logins=LOGINS_SQL, rules="actor_rules")

# Unicode lowercasing preserves the dot of a capital dotted I; DuckDB's lower() alone does not.
CLEANED_EVENTS_SQL = f"""
SELECT event_id, event_type, actor_login,
       lower(replace(actor_login, 'İ', 'i' || chr(775))) AS actor_login_lower,
       repo_name, repo_owner, segments[1] AS repo_owner_parsed, segments[2] AS repo_name_parsed,
       created_at, event_date, event_date - dayofweek(event_date)::INT AS event_week,
       date_trunc('month', event_date)::DATE AS event_month,
       hour(utc) AS event_hour, dayofweek(utc) + 1 AS day_of_week, payload, public, loaded_at,
       true AS is_valid_event, actor_login <> '' AS is_valid_actor, repo_name <> '' AS is_valid_repo
FROM (SELECT *, string_split(repo_name, '/') AS segments, timezone('UTC', created_at) AS utc
      FROM ({IDENTIFIED_EVENTS_SQL}))"""


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ``stage_events`` view: valid events with parsed names, calendar fields and actor type."""
    Snapshot(spark, data_dir).staged().createOrReplaceTempView("stage_events")
    return spark.table("stage_events")


STAGE_EVENTS_SQL = f"""
SELECT cleaned.*, is_ai_agent, actor_type
FROM ({CLEANED_EVENTS_SQL}) cleaned JOIN ({ACTOR_CLASSES_SQL}) ON login = actor_login"""


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the mart of event volume and distinct counts per date and event type."""
    sandbox = Sandbox(spark, data_dir)
    return _write_and_read_back(
        sandbox, tables.DAILY_STATS, marts.daily_stats(sandbox.cleaned())
    )


DAILY_STATS_SQL = f"""
WITH with_day_figures AS (
    SELECT *, count(*) OVER whole_day AS day_events,
           count(DISTINCT actor_login) OVER whole_day AS day_actors,
           count(DISTINCT repo_name) OVER whole_day AS day_repos,
           count(DISTINCT event_type) OVER whole_day AS day_types
    FROM ({CLEANED_EVENTS_SQL}) WINDOW whole_day AS (PARTITION BY event_date))
SELECT event_date AS stats_date, event_type, count(*) AS total_events,
       count(DISTINCT actor_login) AS unique_actors, count(DISTINCT repo_name) AS unique_repos,
       count(DISTINCT repo_owner_parsed) AS unique_owners,
       min(created_at) AS first_event_at, max(created_at) AS last_event_at,
       count(*) FILTER (event_hour BETWEEN 9 AND 17) AS business_hours_events,
       total_events - business_hours_events AS off_hours_events,
       count(*) FILTER (day_of_week IN (1, 7)) AS weekend_events,
       total_events - weekend_events AS weekday_events,
       count(*) FILTER (public) AS public_events, total_events - public_events AS private_events,
       max(day_events) AS total_daily_events, max(day_actors) AS total_unique_actors,
       max(day_repos) AS total_unique_repos, max(day_types) AS event_type_diversity,
       total_events / total_daily_events AS event_type_share,
       unique_actors / total_unique_actors AS actor_concentration,
       business_hours_events / total_events AS business_hours_ratio,
       weekend_events / total_events AS weekend_ratio
FROM with_day_figures GROUP BY event_date, event_type"""


def repo_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the mart of daily activity, health scores and status per repository."""
    sandbox = Sandbox(spark, data_dir)
    return _write_and_read_back(
        sandbox, tables.REPO_HEALTH, marts.repo_health(sandbox.cleaned())
    )


REPO_HEALTH_SQL = f"""
WITH repo_days AS (
    SELECT event_date, repo_owner_parsed AS owner, repo_name_parsed AS short_name,
           histogram(event_type) AS by_type, map_values(by_type)::BIGINT[] AS counts,
           count(DISTINCT (event_type, actor_login)) AS contributors
    FROM ({CLEANED_EVENTS_SQL}) WHERE contains(repo_name, '/') GROUP BY 1, 2, 3)
SELECT event_date AS snapshot_date, owner AS repo_owner, short_name AS repo_name,
       owner || '/' || short_name AS repo_full_name, list_sum(counts)::BIGINT AS total_events,
       coalesce(by_type['PushEvent'], 0)::BIGINT AS push_events,
       coalesce(by_type['PullRequestEvent'], 0)::BIGINT AS pr_events,
       coalesce(by_type['IssueCommentEvent'], 0)::BIGINT AS comment_events,
       coalesce(by_type['WatchEvent'], 0)::BIGINT AS watch_events,
       coalesce(by_type['ForkEvent'], 0)::BIGINT AS fork_events,
       contributors AS total_contributor_activity, sign(push_events)::BIGINT AS days_with_pushes,
       list_avg(counts) AS avg_daily_events, list_stddev_samp(counts) AS event_volatility,
       list_max(counts) AS peak_daily_events,
       20 * len(list_filter([1, 10, 50, 100, 500], lambda band: band <= list_sum(counts)))
           AS activity_score,
       20e0 * sign(push_events + pr_events + comment_events) * (sign(push_events) + sign(pr_events)
           + sign(comment_events) + sign(watch_events) + sign(fork_events)) AS diversity_score,
       if(len(counts) > 1, greatest(0, 100 - 100 * event_volatility / avg_daily_events), NULL)
           AS consistency_score,
       round((0.4e0 * activity_score + 0.3e0 * diversity_score + 0.3e0 * consistency_score)
           ::DECIMAL(18, 10), 2)::DOUBLE AS overall_health_score,
       CASE WHEN overall_health_score >= 80 THEN 'Healthy'
            WHEN overall_health_score >= 50 THEN 'Moderate'
            WHEN overall_health_score >= 20 THEN 'At Risk' ELSE 'Critical' END AS health_status
FROM repo_days"""


def ai_agent_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the mart of daily volume, repository count and event mix per AI coding agent."""
    sandbox = Sandbox(spark, data_dir)
    return _write_and_read_back(
        sandbox, tables.AI_AGENT_STATS, marts.ai_agent_stats(sandbox.staged())
    )


AI_AGENT_STATS_SQL = f"""
SELECT event_date AS stats_date, actor_type, count(*) AS total_events,
       count(DISTINCT actor_login) AS unique_agents, count(DISTINCT repo_name) AS repos_touched,
       count(*) FILTER (event_type = 'PushEvent') AS push_events,
       count(*) FILTER (event_type = 'PullRequestEvent') AS pr_events,
       count(*) FILTER (event_type = 'IssueCommentEvent') AS comment_events,
       count(*) FILTER (event_type = 'WatchEvent') AS star_events,
       count(*) FILTER (event_type = 'ForkEvent') AS fork_events,
       avg(event_hour) AS avg_activity_hour,
       push_events / total_events AS push_ratio, pr_events / total_events AS pr_ratio
FROM ({STAGE_EVENTS_SQL}) WHERE is_ai_agent GROUP BY 1, 2"""


def preview_mart(spark: SparkSession, data_dir: str, num_rows: int = 10) -> DataFrame:
    """Return the latest rows of the AI agent mart to spot-check a build."""
    mart_df = marts.ai_agent_stats(Snapshot(spark, data_dir).staged())
    return mart_df.orderBy(desc("stats_date"), "actor_type").limit(num_rows)


PREVIEW_MART_SQL = f"{AI_AGENT_STATS_SQL} ORDER BY stats_date DESC, actor_type LIMIT 10"


def ai_ratio_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ``ai_ratio_timeline`` view: the daily share of events from AI coding agents."""
    timeline_df = marts.ai_ratio_timeline(stage_events(spark, data_dir))
    timeline_df.createOrReplaceTempView("ai_ratio_timeline")
    return spark.table("ai_ratio_timeline")


AI_RATIO_TIMELINE_SQL = f"""
SELECT event_date, count(*) AS total_events, count(*) FILTER (is_ai_agent) AS ai_events,
       total_events - ai_events AS human_events,
       round(10000 * ai_events / total_events) / 100 AS ai_percentage,
       count(*) FILTER (actor_type = 'Copilot') AS copilot_events,
       count(*) FILTER (actor_type = 'Claude') AS claude_events,
       count(*) FILTER (actor_type = 'Cursor') AS cursor_events,
       count(*) FILTER (actor_type = 'CodeRabbit') AS coderabbit_events,
       count(*) FILTER (actor_type = 'Lovable') AS lovable_events,
       count(*) FILTER (actor_type = 'Dependabot') AS dependabot_events,
       count(*) FILTER (actor_type = 'CI/CD Bot') AS cicd_events,
       count(*) FILTER (actor_type = 'Other Bot') AS other_bot_events,
       count(*) FILTER (actor_type = 'Human') AS human_only_events
FROM ({STAGE_EVENTS_SQL}) GROUP BY 1 ORDER BY 1"""


def model_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on the fact table and the five models, returning one row per check."""
    sandbox = Sandbox(spark, data_dir)
    model_definitions = models.define_models(sandbox.events(), sandbox.rules())
    return models.check_models(sandbox.warehouse, model_definitions).results


MODELS_SQL = f"""
stage_events AS ({STAGE_EVENTS_SQL}), daily_stats AS ({DAILY_STATS_SQL}),
repo_health AS ({REPO_HEALTH_SQL}), ai_agent_stats AS ({AI_AGENT_STATS_SQL}),
ai_ratio_timeline AS ({AI_RATIO_TIMELINE_SQL})"""

# (model, check name, failure predicate, columns)
_ASSERTIONS = (
    ("fact_events", "not_null", "IS NULL", "event_id created_at"),
    (
        "stage_events",
        "not_null",
        "IS NULL",
        "event_id event_type actor_login repo_name",
    ),
    ("stage_events", "not_null", "IS NULL", "created_at event_date"),
    (
        "daily_stats",
        "not_null",
        "IS NULL",
        "stats_date event_type total_events unique_actors",
    ),
    (
        "daily_stats",
        "accepted_range",
        "NOT BETWEEN 0 AND 1",
        "business_hours_ratio weekend_ratio",
    ),
    (
        "repo_health",
        "not_null",
        "IS NULL",
        "snapshot_date repo_owner repo_name repo_full_name",
    ),
    ("repo_health", "accepted_range", "NOT BETWEEN 0 AND 100", "overall_health_score"),
    ("repo_health", "accepted_values", f"NOT IN {HEALTH_STATUSES}", "health_status"),
    (
        "ai_agent_stats",
        "not_null",
        "IS NULL",
        "stats_date actor_type total_events unique_agents",
    ),
    ("ai_agent_stats", "accepted_range", "NOT BETWEEN 0 AND 1", "push_ratio pr_ratio"),
    ("ai_agent_stats", "accepted_values", f"NOT IN {ACTOR_TYPES}", "actor_type"),
    (
        "ai_ratio_timeline",
        "not_null",
        "IS NULL",
        "event_date total_events ai_events human_events",
    ),
    ("ai_ratio_timeline", "accepted_range", "NOT BETWEEN 0 AND 100", "ai_percentage"),
)

MODEL_CHECKS_SQL = f"WITH {MODELS_SQL}" + "\nUNION ALL".join(
    f"""
    SELECT '{model}' AS model, '{column}' AS column_name, '{check}' AS check_name,
           count(*) AS checked_rows, count(*) FILTER ({column} {failure_predicate}) AS failing_rows,
           failing_rows = 0 AS passed
    FROM {model}"""
    for model, check, failure_predicate, columns in _ASSERTIONS
    for column in columns.split()
)


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and test all five models, and return a summary of each published model."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore_events()
    return models.describe_models(
        models.build_models(sandbox.warehouse, sandbox.rules()).models
    )


BUILD_MODELS_SQL = f"WITH {MODELS_SQL}" + "\nUNION ALL".join(
    f"""
    SELECT '{model}' AS model, '{materialization}' AS materialized, count(*) AS row_count,
           count(DISTINCT {date_col}) AS date_count, min({date_col}) AS first_date, max({date_col}) AS last_date,
           coalesce(sum({event_count_expr}), 0)::BIGINT AS event_count
    FROM {model}"""
    for model, materialization, date_col, event_count_expr in (
        ("stage_events", "view", "event_date", "1"),
        ("daily_stats", "table", "stats_date", "total_events"),
        ("repo_health", "table", "snapshot_date", "total_events"),
        ("ai_agent_stats", "table", "stats_date", "total_events"),
        ("ai_ratio_timeline", "view", "event_date", "total_events"),
    )
)


def incremental_mart_refresh(
    spark: SparkSession,
    data_dir: str,
    first_build_at: datetime = datetime(2024, 3, 31, tzinfo=timezone.utc),
) -> DataFrame:
    """Build the marts as of ``first_build_at``, refresh incrementally, and flag the rebuilt dates."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse
    events_df = filter_identified_events(sandbox.events())
    rules = sandbox.rules()
    models.refresh_marts(warehouse, events_df, rules, loaded_before=first_build_at)
    is_refreshed = col("mart_date").isin(
        models.refresh_marts(warehouse, events_df, rules)
    )
    return models.describe_mart_dates(warehouse).select(
        "mart",
        "mart_date",
        is_refreshed.alias("refreshed"),
        "row_count",
        "event_count",
        "distinct_sum",
    )


INCREMENTAL_MART_REFRESH_SQL = f"""
WITH {MODELS_SQL}, mart_rows(mart, mart_date, events, distincts) AS (
    SELECT 'daily_stats', stats_date, total_events, unique_actors FROM daily_stats
    UNION ALL
    SELECT 'repo_health', snapshot_date, total_events, total_contributor_activity FROM repo_health
    UNION ALL
    SELECT 'ai_agent_stats', stats_date, total_events, repos_touched FROM ai_agent_stats)
SELECT mart, mart_date,
       mart_date IN (SELECT event_date FROM stage_events
                     WHERE loaded_at >= TIMESTAMPTZ '2024-03-31 00:00:00+00') AS refreshed,
       count(*) AS row_count, sum(events)::BIGINT AS event_count,
       sum(distincts)::BIGINT AS distinct_sum
FROM mart_rows GROUP BY mart, mart_date"""
