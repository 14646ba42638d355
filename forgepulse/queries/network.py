"""Repository graph queries: communities, influence and fork lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgepulse.operators import network
from forgepulse.queries.inputs import Snapshot
from forgepulse.queries.insights import PAYLOAD_JSON_SQL
from forgepulse.queries.models import IDENTIFIED_EVENTS_SQL, STAGE_EVENTS_SQL


def repo_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repositories linked by shared human contributors and report AI adoption per community."""
    return network.repo_communities(Snapshot(spark, data_dir).staged())


def repo_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank repositories by influence in the human activity graph and flag those with AI agent activity."""
    return network.repo_influence_rank(Snapshot(spark, data_dir).staged())


def fork_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each fork to its root repository for activity attribution."""
    return network.fork_lineage(Snapshot(spark, data_dir).events())


FORK_LINEAGE_SQL = f"""
WITH RECURSIVE forks AS (
    SELECT DISTINCT ON (fork_name) doc ->> '$.forkee.full_name' AS fork_name,
           repo_name AS parent_name, created_at AS forked_at
    FROM (SELECT *, {PAYLOAD_JSON_SQL} AS doc FROM ({IDENTIFIED_EVENTS_SQL}))
    WHERE event_type = 'ForkEvent' AND repo_name <> '' AND fork_name NOT IN ('', repo_name)
      AND json_type(doc, '$.forkee.full_name') = 'VARCHAR'
    ORDER BY created_at, repo_name),
descendants AS (
    SELECT fork_name, parent_name AS root_name, 1 AS depth
    FROM forks WHERE parent_name NOT IN (SELECT fork_name FROM forks)
    UNION ALL
    SELECT forks.fork_name, root_name, depth + 1
    FROM descendants JOIN forks ON parent_name = descendants.fork_name)
SELECT * FROM forks LEFT JOIN descendants USING (fork_name)"""


def fork_family_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up total and AI event counts from forks to their root repository."""
    return network.fork_family_activity(Snapshot(spark, data_dir).staged())


FORK_FAMILY_ACTIVITY_SQL = f"""
WITH activity AS (
    SELECT repo_name, count(*) AS events, count(*) FILTER (is_ai_agent) AS ai_events
    FROM ({STAGE_EVENTS_SQL}) GROUP BY 1)
SELECT root_name, count(*) AS forks, count(fork.events) AS active_forks,
       coalesce(max(own.events), 0) AS own_events, coalesce(max(own.ai_events), 0) AS own_ai_events,
       coalesce(sum(fork.events), 0)::BIGINT AS fork_events,
       coalesce(sum(fork.ai_events), 0)::BIGINT AS fork_ai_events
FROM ({FORK_LINEAGE_SQL})
LEFT JOIN activity own ON own.repo_name = root_name LEFT JOIN activity fork ON fork.repo_name = fork_name
WHERE root_name IS NOT NULL GROUP BY 1"""
