"""Graph analyses of repositories connected by shared contributors and forks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_if, explode, when

from forgepulse.functions.numbers import total
from forgepulse.operators import graph, payloads
from forgepulse.operators.actors import HUMAN
from forgepulse.operators.staging import filter_ai_events
from forgepulse.schemas import PULL_REQUEST, PUSH
from forgepulse.session import cut_lineage, release_checkpoints


def _filter_valid_names(staged: DataFrame) -> DataFrame:
    return staged.filter("is_valid_actor AND is_valid_repo")


def _get_human_repo_edges(staged: DataFrame) -> DataFrame:
    """Return the distinct (human account, repository) pairs."""
    human_events = _filter_valid_names(staged).filter(col("actor_type") == HUMAN)
    return cut_lineage(human_events.select("actor_login", "repo_name").distinct())


def _flag_ai_touched(repos: DataFrame, staged: DataFrame) -> DataFrame:
    ai_repos = (
        filter_ai_events(_filter_valid_names(staged))
        .selectExpr("repo_name", "true AS ai_touched")
        .distinct()
    )
    return repos.join(ai_repos, "repo_name", "left").fillna(False, "ai_touched")


def repo_communities(staged: DataFrame) -> DataFrame:
    """Group repositories into connected components by shared human contributors.

    Linking an account's repositories to a single anchor repository gives the same components as
    linking all pairs. Each community is labelled with its lexicographically smallest repository name.
    """
    actor_edges = _get_human_repo_edges(
        staged.filter(col("event_type").isin(PUSH, PULL_REQUEST))
    )
    anchors = cut_lineage(
        actor_edges.groupBy("actor_login").agg(F.min("repo_name").alias("b"))
    )
    repo_edges = actor_edges.join(anchors, "actor_login").selectExpr(
        "repo_name AS a", "b"
    )
    components = graph.connected_components(repo_edges).withColumnRenamed(
        "node", "repo_name"
    )
    members = cut_lineage(
        _flag_ai_touched(actor_edges.select("repo_name").distinct(), staged)
        .join(components, "repo_name", "left")
        .withColumn("leader", coalesce("leader", "repo_name"))
    )
    release_checkpoints(actor_edges, anchors)
    communities = cut_lineage(
        members.groupBy("leader").agg(
            F.min("repo_name").alias("community"),
            count("*").alias("community_repos"),
            count_if("ai_touched").alias("community_ai_repos"),
        )
    )
    return members.join(communities, "leader").drop("leader", "ai_touched")


def repo_influence_rank(staged: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each repository's PageRank in the bipartite graph of human accounts and repositories."""
    ranks = graph.bipartite_pagerank(
        _get_human_repo_edges(staged), "repo_name", "actor_login", iterations
    )
    return _flag_ai_touched(
        ranks.toDF("repo_name", "influence", "human_actors"), staged
    )


def fork_lineage(events: DataFrame) -> DataFrame:
    """Return each fork with its parent and root repository. The root is null if the ancestry has a cycle."""
    forks = cut_lineage(payloads.forks(events))
    roots = graph.find_roots(
        forks.selectExpr("fork_name AS node", "parent_name AS parent")
    )
    fork_roots = roots.selectExpr(
        "node AS fork_name", "root AS root_name", "int(depth) AS depth"
    )
    return forks.join(fork_roots, "fork_name", "left")


def fork_family_activity(
    staged: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Aggregate the activity in each forked root repository and across all of its forks.

    Agents that contribute through forks do not appear in the root's own metrics. If ``staged`` covers
    a limited date range, pass ``history`` up to the end of that range to include earlier forks.
    """
    forks = fork_lineage(staged if history is None else history).filter(
        "root_name IS NOT NULL"
    )
    members = forks.select(
        "root_name", explode(array("root_name", "fork_name")).alias("repo_name")
    )
    activity = staged.groupBy("repo_name").agg(
        count("*").alias("events"), count_if("is_ai_agent").alias("ai_events")
    )
    is_fork = col("repo_name") != col("root_name")
    sums = [
        total(when(condition, col(measure))).alias(f"{prefix}_{measure}")
        for prefix, condition in (("own", ~is_fork), ("fork", is_fork))
        for measure in ("events", "ai_events")
    ]
    active_forks = count_if(is_fork & col("events").isNotNull())
    return (
        members.distinct()
        .join(activity, "repo_name", "left")
        .groupBy("root_name")
        .agg(
            count_if(is_fork).alias("forks"), active_forks.alias("active_forks"), *sums
        )
    )
