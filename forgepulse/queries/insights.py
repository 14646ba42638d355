"""Standalone analyses of AI adoption, repository health, pull requests and commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgepulse.operators import adoption, marts, payloads
from forgepulse.queries.inputs import Snapshot
from forgepulse.queries.models import (
    FIRST_MATCH_SQL,
    IDENTIFIED_EVENTS_SQL,
    REPO_HEALTH_SQL,
    STAGE_EVENTS_SQL,
)

AI_REPO_EVENTS_SQL = (
    f"SELECT * FROM ({STAGE_EVENTS_SQL}) WHERE is_ai_agent AND repo_name <> ''"
)

PAYLOAD_JSON_SQL = "if(json_valid(payload), payload, NULL)::JSON"


def period_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly and monthly AI adoption with exact distinct account and repository counts."""
    return adoption.period_adoption(Snapshot(spark, data_dir).staged())


PERIOD_ADOPTION_SQL = f"""
SELECT if(event_week IS NULL, 'month', 'week') AS grain,
       coalesce(event_week, event_month) AS period_start,
       count(*) AS total_events, count(*) FILTER (is_ai_agent) AS ai_events,
       count(DISTINCT actor_login) AS active_actors, count(DISTINCT repo_name) AS active_repos,
       count(DISTINCT repo_name) FILTER (is_ai_agent) AS ai_repos,
       ai_events / total_events AS ai_event_share, ai_repos / active_repos AS ai_repo_share
FROM ({STAGE_EVENTS_SQL}) GROUP BY GROUPING SETS (event_week, event_month)"""


def owner_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return AI adoption per owner, including repository counts and the first AI event date."""
    return adoption.owner_adoption(Snapshot(spark, data_dir).staged())


OWNER_ADOPTION_SQL = f"""
SELECT repo_owner_parsed AS repo_owner, count(DISTINCT repo_name_parsed) AS repos,
       count(DISTINCT repo_name_parsed) FILTER (is_ai_agent) AS ai_repos, count(*) AS total_events,
       count(*) FILTER (is_ai_agent) AS ai_events, min(event_date) FILTER (is_ai_agent) AS first_ai_date,
       ai_repos / repos AS ai_repo_share, ai_events / total_events AS ai_event_share
FROM ({STAGE_EVENTS_SQL}) WHERE repo_name_parsed IS NOT NULL GROUP BY 1"""


def ai_adoption_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly AI usage retention for repository cohorts defined by first AI event week."""
    return adoption.ai_adoption_cohorts(Snapshot(spark, data_dir).staged())


AI_ADOPTION_COHORTS_SQL = f"""
WITH ai AS ({AI_REPO_EVENTS_SQL}),
cohorts AS (
    SELECT repo_name, min(event_week) AS cohort_week,
           count(*) OVER (PARTITION BY min(event_week)) AS cohort_repos
    FROM ai GROUP BY 1)
SELECT cohort_week, ((event_week - cohort_week) // 7)::INT AS weeks_since, cohort_repos,
       count(DISTINCT repo_name) AS active_repos, active_repos / cohort_repos AS retention
FROM ai JOIN cohorts USING (repo_name) GROUP BY 1, 2, 3"""


def agent_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shared repository counts and Jaccard similarity for overlapping pairs of AI agents."""
    return adoption.agent_overlap(Snapshot(spark, data_dir).staged())


AGENT_OVERLAP_SQL = f"""
WITH agents AS (
    SELECT actor_type, list(DISTINCT repo_name) AS repos FROM ({AI_REPO_EVENTS_SQL}) GROUP BY 1)
SELECT a.actor_type AS agent_a, b.actor_type AS agent_b, len(a.repos) AS repos_a,
       len(b.repos) AS repos_b, len(list_intersect(a.repos, b.repos)) AS shared_repos,
       shared_repos / (repos_a + repos_b - shared_repos) AS jaccard
FROM agents a JOIN agents b ON a.actor_type < b.actor_type WHERE shared_repos > 0"""


def health_by_ai_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare repository health on days with and without AI agent activity."""
    staged_df = Snapshot(spark, data_dir).staged()
    return adoption.health_by_ai_use(
        marts.repo_health(staged_df, flags=["is_ai_agent"])
    )


HEALTH_BY_AI_USE_SQL = f"""
SELECT date_trunc('month', snapshot_date)::DATE AS event_month, ai_touched, health_status,
       count(*) AS repo_days, count(overall_health_score) AS scored_days,
       sum(total_events)::BIGINT AS total_events, avg(overall_health_score) AS avg_health_score
FROM (SELECT *, EXISTS (
          SELECT 1 FROM ({STAGE_EVENTS_SQL}) e
          WHERE is_ai_agent AND event_date = snapshot_date
            AND repo_owner_parsed || '/' || repo_name_parsed = repo_full_name) AS ai_touched
      FROM ({REPO_HEALTH_SQL}))
GROUP BY 1, 2, 3"""


def health_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize repository health status transitions between consecutive active days."""
    return adoption.health_status_transitions(
        marts.repo_health(Snapshot(spark, data_dir).cleaned())
    )


HEALTH_STATUS_TRANSITIONS_SQL = f"""
WITH health AS ({REPO_HEALTH_SQL})
SELECT a.health_status AS from_status, b.health_status AS to_status, count(*) AS transitions,
       count(DISTINCT a.repo_full_name) AS repos,
       avg(b.snapshot_date - a.snapshot_date) AS avg_gap_days,
       count(*) / sum(count(*)) OVER (PARTITION BY a.health_status) AS share
FROM health a ASOF JOIN health b
    ON a.repo_full_name = b.repo_full_name AND a.snapshot_date < b.snapshot_date
GROUP BY 1, 2"""


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys and their JSON types per event type, with first and last seen dates."""
    return payloads.payload_key_profile(Snapshot(spark, data_dir).events())


PAYLOAD_KEY_PROFILE_SQL = f"""
WITH documents AS (
    SELECT event_type, event_date, {PAYLOAD_JSON_SQL} AS doc,
           count(*) OVER (PARTITION BY event_type) AS of_type
    FROM ({IDENTIFIED_EVENTS_SQL})),
entries AS (
    SELECT *, unnest(json_keys(doc)) AS payload_key, unnest(json_type(doc, '$.*')) AS kind
    FROM documents WHERE json_type(doc) = 'OBJECT')
SELECT event_type, payload_key,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS value_type,
       count(*) AS events, min(event_date) AS first_date, max(event_date) AS last_date,
       events / max(of_type) AS coverage
FROM entries GROUP BY 1, 2, 3"""


def pull_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pull request counts, merge rate and median time to close by the author's actor type."""
    snapshot = Snapshot(spark, data_dir)
    return payloads.pull_request_outcomes(snapshot.events(), snapshot.rules())


PULL_REQUESTS_SQL = f"""
WITH actions AS (
    SELECT repo_name, doc ->> '$.number' AS number, doc ->> '$.action' AS action, created_at,
           actor_login, actor_type,
           coalesce((doc -> '$.pull_request.merged')::VARCHAR = 'true', false) AS merged
    FROM (SELECT *, {PAYLOAD_JSON_SQL} AS doc FROM ({STAGE_EVENTS_SQL}))
    WHERE event_type = 'PullRequestEvent' AND repo_name <> ''
      AND json_type(doc, '$.number') IN ('BIGINT', 'UBIGINT')),
openings AS (
    SELECT DISTINCT ON (repo_name, number) * FROM actions WHERE action = 'opened'
    ORDER BY created_at, actor_login),
closes AS (
    SELECT repo_name, number, created_at AS closed_at, bool_or(merged) AS was_merged
    FROM actions WHERE action = 'closed' GROUP BY ALL)
SELECT o.*, closed_at, was_merged FROM openings o ASOF LEFT JOIN closes c
    ON o.repo_name = c.repo_name AND o.number = c.number AND created_at <= closed_at"""

PULL_REQUEST_OUTCOMES_SQL = f"""
SELECT actor_type, count(*) AS opened_prs, count(closed_at) AS closed_prs,
       count(*) FILTER (was_merged) AS merged_prs, merged_prs / nullif(closed_prs, 0) AS merge_rate,
       median((epoch_us(closed_at) - epoch_us(created_at)) / 3.6e9) AS median_hours_to_close
FROM ({PULL_REQUESTS_SQL}) GROUP BY 1"""


def pull_request_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pull request review coverage and latency by author and reviewer type (human, AI or bot)."""
    snapshot = Snapshot(spark, data_dir)
    return payloads.pull_request_reviews(snapshot.events(), snapshot.rules())


PULL_REQUEST_REVIEWS_SQL = f"""
WITH reviews AS (
    SELECT *, CASE WHEN is_ai_agent THEN 'ai' WHEN actor_type = 'Human' THEN 'human' ELSE 'bot' END AS kind,
           CASE event_type WHEN 'PullRequestReviewEvent' THEN json_extract(doc, '$.pull_request.number')
                           WHEN 'IssueCommentEvent' THEN json_extract(doc, '$.issue.number') END AS item
    FROM (SELECT *, {PAYLOAD_JSON_SQL} AS doc FROM ({STAGE_EVENTS_SQL})) WHERE actor_login <> ''),
waits AS (
    SELECT p.actor_type, reviewer, was_merged, min(epoch_us(r.created_at) - epoch_us(p.created_at)) AS wait
    FROM (SELECT *, unnest(['human', 'ai', 'bot']) AS reviewer FROM ({PULL_REQUESTS_SQL})) p
    LEFT JOIN reviews r
        ON r.repo_name = p.repo_name AND item::VARCHAR = p.number AND kind = reviewer
        AND r.actor_login <> p.actor_login
        AND r.created_at >= p.created_at AND r.created_at <= coalesce(closed_at, 'infinity')
    GROUP BY p.repo_name, p.number, p.actor_type, reviewer, was_merged)
SELECT actor_type, reviewer, count(*) AS opened_prs, count(*) FILTER (was_merged) AS merged_prs,
       count(wait) AS reviewed_prs, count(*) FILTER (was_merged AND wait IS NULL) AS merged_unreviewed_prs,
       median(wait / 3.6e9) AS median_hours_to_review
FROM waits GROUP BY 1, 2"""


def ai_authored_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily AI-authored commits, including those pushed by other accounts."""
    snapshot = Snapshot(spark, data_dir)
    return payloads.ai_authored_commits(snapshot.events(), snapshot.rules())


AI_AUTHORED_COMMITS_SQL = f"""
WITH mentions AS (
    SELECT event_date, repo_name, item ->> '$.sha' AS sha, is_ai_agent AS via_ai,
           item ->> '$.author.name' AS author
    FROM (SELECT *, unnest(json_extract({PAYLOAD_JSON_SQL}, '$.commits[*]')) AS item
          FROM ({STAGE_EVENTS_SQL}) WHERE event_type = 'PushEvent')
    WHERE json_type(item, '$.sha') = 'VARCHAR' AND sha <> ''),
authors AS (
    {FIRST_MATCH_SQL.format(logins="SELECT DISTINCT author AS login FROM mentions", rules="actor_rules")})
SELECT event_date, count(*) AS commits, count(*) FILTER (by_ai) AS ai_authored,
       count(*) FILTER (via_ai) AS ai_pushed, count(*) FILTER (by_ai > via_ai) AS ai_authored_only,
       ai_authored / commits AS ai_authored_share
FROM (SELECT event_date, bool_or(coalesce(is_ai_agent, false)) AS by_ai, bool_or(via_ai) AS via_ai
      FROM mentions LEFT JOIN authors ON login = author GROUP BY event_date, repo_name, sha)
GROUP BY 1"""
