"""Tests for graph algorithms and order statistics against brute-force reference implementations."""

import random
import statistics
from collections import Counter, defaultdict

import pytest

from forgepulse.operators import graph
from forgepulse.operators.ordering import exact_median, add_group_row_numbers
from forgepulse.queries import network
from forgepulse.queries.models import STAGE_EVENTS_SQL
from forgepulse.session import create_small_df
from tests.building import collect_sorted_tuples
from tests.comparing import run_sql


def create_pairs_df(spark, pairs, left_col, right_col):
    rows = [{left_col: left, right_col: right} for left, right in pairs]
    return create_small_df(spark, rows, f"{left_col} string, {right_col} string")


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for left, right in edges:
        adjacency[left].add(right)
        adjacency[right].add(left)
    return adjacency


def reference_connected_components(edges):
    adjacency, components = build_adjacency(edges), []
    unvisited = set(adjacency)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in adjacency[node]
            } - component
        unvisited -= component
        components.append(frozenset(component))
    return set(components)


def reference_pagerank(edges, iterations=20):
    adjacency = build_adjacency(
        (("login", login), ("repo", repo)) for login, repo in edges
    )
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(iterations):
        scores = {
            node: 0.15 / len(adjacency)
            + 0.85 * sum(scores[n] / len(adjacency[n]) for n in neighbours)
            for node, neighbours in adjacency.items()
        }
    return {
        name: score
        for (node_type, name), score in scores.items()
        if node_type == "repo"
    }


def named_events(snapshot, condition):
    sql = f"""SELECT DISTINCT actor_login, repo_name FROM ({STAGE_EVENTS_SQL})
              WHERE actor_login <> '' AND repo_name <> '' AND {condition}"""
    return [tuple(row.values()) for row in run_sql(sql, snapshot).to_pylist()]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(f"chain{n:03d}", f"chain{n + 1:03d}") for n in range(300)]
    edges += [("hub", f"spoke{n}") for n in range(300)] * 2 + [
        ("hub", "hub"),
        ("", "é"),
    ]
    edges += [tuple(f"n{n}" for n in rng.sample(range(200), 2)) for _ in range(120)]
    members = defaultdict(list)
    for node, component_id in collect_sorted_tuples(
        graph.connected_components(create_pairs_df(spark, edges, "a", "b"))
    ):
        members[component_id].append(node)
    assert set(map(frozenset, members.values())) == reference_connected_components(
        edges
    )
    assert sum(map(len, members.values())) == len(build_adjacency(edges))


def test_find_roots_resolves_deep_chains_and_excludes_cycles(spark):
    edges = [(f"fork{n + 1}", f"fork{n}") for n in range(70)] + [("twig", "fork3")]
    edges += [
        ("a", "b"),
        ("b", "c"),
        ("c", "a"),
        ("tail", "a"),
        ("tip", "tail"),
        ("x", "y"),
        ("y", "x"),
    ]
    expected = [(f"fork{n}", "fork0", n) for n in range(1, 71)] + [("twig", "fork0", 4)]
    assert collect_sorted_tuples(
        graph.find_roots(create_pairs_df(spark, edges, "node", "parent"))
    ) == sorted(expected)


def test_sharding_high_degree_nodes_preserves_pagerank(spark):
    edges = {(f"user{n}", "hub") for n in range(40)} | {
        ("hub", f"repo{n}") for n in range(25)
    }
    edges |= {(f"user{n}", f"repo{n * n % 25}") for n in range(40)}
    edges_df = create_pairs_df(spark, edges, "login", "repo")
    ranks_df = graph.bipartite_pagerank(
        edges_df, "repo", "login", iterations=3, edges_per_shard=4
    )
    assert dict(collect_sorted_tuples(ranks_df, "repo", "score")) == pytest.approx(
        reference_pagerank(edges, 3), rel=1e-12
    )


def test_repo_communities_match_reference_components(spark, snapshot):
    edges = named_events(
        snapshot,
        "actor_type = 'Human' AND event_type IN ('PushEvent', 'PullRequestEvent')",
    )
    ai_repos = {repo for _, repo in named_events(snapshot, "is_ai_agent")}
    expected = []
    for component in reference_connected_components(
        (("login", login), ("repo", repo)) for login, repo in edges
    ):
        repos = {name for node_type, name in component if node_type == "repo"}
        expected += [
            (repo, min(repos), len(repos), len(repos & ai_repos)) for repo in repos
        ]
    assert collect_sorted_tuples(network.repo_communities(spark, snapshot)) == sorted(
        expected
    )


def test_repo_influence_matches_reference_pagerank(spark, snapshot):
    edges = named_events(snapshot, "actor_type = 'Human'")
    ai_repos = {repo for _, repo in named_events(snapshot, "is_ai_agent")}
    degree = Counter(repo for _, repo in edges)
    expected = [
        (repo, pytest.approx(score, rel=1e-10), degree[repo], repo in ai_repos)
        for repo, score in sorted(reference_pagerank(edges).items())
    ]
    assert (
        collect_sorted_tuples(network.repo_influence_rank(spark, snapshot)) == expected
    )


@pytest.mark.parametrize(
    "query",
    [network.repo_communities, network.repo_influence_rank, network.fork_lineage],
)
def test_network_queries_return_no_rows_for_empty_snapshot(
    spark, empty_snapshot, query
):
    assert query(spark, empty_snapshot).isEmpty()


def test_row_numbers_and_medians_for_groups_spanning_partitions(spark):
    rng = random.Random(5)
    sizes = {"huge": 30_000, "odd": 7, "even": 4, "single": 1}
    values = {
        group: [rng.choice([5, rng.randrange(10**12)]) for _ in range(n)]
        for group, n in sizes.items()
    }
    rows = [
        {"group": group, "value": value, "name": rng.randbytes(24).hex()}
        for group, group_values in values.items()
        for value in group_values
    ]
    df = create_small_df(spark, rows, "group string, value bigint, name string")

    numbered_rows = collect_sorted_tuples(
        add_group_row_numbers(df, "group", ["value", "name"])
    )
    assert [row[3:] for row in numbered_rows] == [
        (row_number, size)
        for _, size in sorted(sizes.items())
        for row_number in range(1, size + 1)
    ]
    medians = dict(collect_sorted_tuples(exact_median(df, "group", "value", ["name"])))
    assert medians == {
        group: statistics.median(group_values) for group, group_values in values.items()
    }
