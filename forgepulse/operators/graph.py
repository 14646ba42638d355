"""Iterative graph algorithms on edge DataFrames.

No step collects adjacency lists. Nodes are joined to edges using materialized DataFrames, so adaptive
query execution can split skewed joins on high-degree nodes. All other steps aggregate with a map-side combine.
"""

from __future__ import annotations

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from forgepulse.session import cached, cut_lineage, release_checkpoints

# PageRank shards the edges of high-degree nodes. Each shard is a fraction of the average edges per task.
SHARDS_PER_TASK = 8
MIN_EDGES_PER_SHARD = 1_000

CHECKPOINT_INTERVAL = 5


def _checkpoint_and_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and count the rows matching ``condition`` in the same job."""
    observation = Observation()
    checkpointed = cut_lineage(
        df.observe(observation, count_if(expr(condition)).alias("rows"))
    )
    return checkpointed, observation.get["rows"]


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their leaders, leaving unmatched nodes unchanged."""
    lookup = leaders.toDF(column, "replacement")
    new_label = coalesce("replacement", column)
    return (
        df.join(lookup, column, "left").withColumn(column, new_label).select(df.columns)
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's leader: the node with the lowest hash among itself and its neighbours."""
    a_if_lower = when(xxhash64(lit(seed), "a") < xxhash64(lit(seed), "b"), col("a"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), coalesce(a_if_lower, "b").alias("offer")
    )
    best_candidate = min_by("offer", xxhash64(lit(seed), "offer"))
    return candidates.groupBy("node").agg(best_candidate.alias("leader"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its component's ``leader``.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours.
    This removes a constant fraction of the nodes even from a long chain, so the iteration count is
    logarithmic and the graph keeps shrinking (randomised contraction; Boegeholz et al., 2020).
    Nodes with only self-loops are excluded. The result is checkpointed, so it is cheap to reuse.
    """
    levels = []
    edges, edge_count = _checkpoint_and_count(_simplify_edges(edges))
    while edge_count:
        leaders = cut_lineage(_choose_leaders(edges, seed=len(levels)))
        contracted, edge_count = _checkpoint_and_count(
            _simplify_edges(_relabel(_relabel(edges, "a", leaders), "b", leaders))
        )
        release_checkpoints(edges)
        edges = contracted
        levels.append(leaders)
    if not levels:
        return edges.toDF("node", "leader")
    release_checkpoints(edges)

    while len(levels) > 1:
        batch = levels[-CHECKPOINT_INTERVAL:]
        resolved = reduce(
            lambda acc, leaders: _relabel(leaders, "leader", acc), reversed(batch)
        )
        levels[-CHECKPOINT_INTERVAL:] = [cut_lineage(resolved)]
        release_checkpoints(*batch)
    return levels[0]


def find_roots(edges: DataFrame) -> DataFrame:
    """Find each node's ``root`` and ``depth`` by following ``(node, parent)`` edges.

    Pointer jumping doubles the distance covered in each iteration. Nodes that lead into a cycle have
    no root and are excluded; once an iteration resolves nothing, they are the only unresolved nodes.
    """
    paths = edges.selectExpr(
        "node", "parent AS root", "1L AS depth", "false AS resolved"
    )
    unresolved_count = None
    while True:
        next_hops = paths.toDF("root", "next_root", "next_depth", "next_resolved")
        extended = (
            paths.filter("NOT resolved")
            .join(next_hops, "root", "left")
            .selectExpr(
                "node",
                "coalesce(next_root, root) AS root",
                "depth + coalesce(next_depth, 0) AS depth",
                "coalesce(next_resolved, true) AS resolved",
            )
        )
        previous_paths = paths
        previous_count = unresolved_count
        paths, unresolved_count = _checkpoint_and_count(
            paths.filter("resolved").unionByName(extended), "NOT resolved"
        )
        if previous_count is not None:
            release_checkpoints(previous_paths)
        if unresolved_count in (0, previous_count):
            return paths.filter("resolved").drop("resolved")


def _index_nodes(edges: DataFrame, node_col: str, edges_per_shard: int) -> DataFrame:
    return (
        edges.groupBy(node_col)
        .agg(count("*").alias("degree"))
        .withColumn("shards", ceil(col("degree") / edges_per_shard).cast("int"))
        .withColumn("id", monotonically_increasing_id())
    )


def _partition_directed_edges(
    indexed_edges: DataFrame, source: str, target: str
) -> DataFrame:
    """Return directed edges, partitioned and sorted so iterations need not shuffle or sort them again."""
    directed_edges = indexed_edges.selectExpr(
        f"{source}.id",
        f"int(pmod(hash({target}.id), {source}.shards)) AS shard",
        f"{source}.degree",
        f"{target}.id AS target",
        f"{target}.shards AS target_shards",
    )
    return directed_edges.repartition("id", "shard").sortWithinPartitions("id", "shard")


def bipartite_pagerank(
    edges: DataFrame,
    ranked_col: str,
    other_col: str,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_shard: int | None = None,
) -> DataFrame:
    """Compute PageRank ``score`` and ``degree`` for the ``ranked_col`` nodes of distinct bipartite ``edges``.

    Each side's scores depend only on the other side's previous scores, so alternating sides and ending
    on the ranked side matches simultaneous updates at half the cost. To limit skew, a high-degree
    node's edges are sharded and its score is replicated to each shard.
    """
    if edges_per_shard is None:
        num_partitions = int(
            edges.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        edges_per_shard = max(
            edges.count() // (num_partitions * SHARDS_PER_TASK), MIN_EDGES_PER_SHARD
        )
    nodes, side_counts = {}, {}
    for side in (ranked_col, other_col):
        nodes[side], side_counts[side] = _checkpoint_and_count(
            _index_nodes(edges, side, edges_per_shard)
        )
    node_count = max(sum(side_counts.values()), 1)
    for side, indexed_nodes in nodes.items():
        endpoints = indexed_nodes.select(
            side, struct("id", "degree", "shards").alias("end")
        )
        edges = edges.join(endpoints, side).drop(side).withColumnRenamed("end", side)
    edges = cut_lineage(edges)

    source, target = (
        (ranked_col, other_col) if iterations % 2 == 0 else (other_col, ranked_col)
    )
    scores = nodes[source].select("id", "shards", lit(1 / node_count).alias("score"))
    previous_checkpoints = []
    with ExitStack() as stack:
        directed_edges = {
            src: stack.enter_context(cached(_partition_directed_edges(edges, src, dst)))
            for src, dst in ((ranked_col, other_col), (other_col, ranked_col))
        }
        for iteration in range(1, iterations + 1):
            contributions = F.sum(col("score") / col("degree"))
            scores = (
                scores.selectExpr(
                    "id", "explode(sequence(0, shards - 1)) AS shard", "score"
                )
                .join(directed_edges[source].hint("merge"), ["id", "shard"])
                .groupBy(
                    col("target").alias("id"), col("target_shards").alias("shards")
                )
                .agg(
                    ((1 - damping) / node_count + damping * contributions).alias(
                        "score"
                    )
                )
            )
            if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = cut_lineage(scores)
                release_checkpoints(*previous_checkpoints)
                previous_checkpoints = [scores]
            source, target = target, source
    release_checkpoints(edges, nodes[other_col])
    return (
        nodes[ranked_col]
        .join(scores.drop("shards"), "id")
        .select(ranked_col, "score", "degree")
    )
