"""Tests that compare sketch and sample estimates with exact counts."""

import math
from collections import Counter, defaultdict

import pytest

from forgepulse.operators import sampling
from forgepulse.operators.actors import get_default_rules
from forgepulse.operators.staging import stage_events
from forgepulse.plans.estimates import update_rolling_reach
from forgepulse.queries import estimates
from forgepulse.queries.models import (
    AI_RATIO_TIMELINE_SQL,
    DAILY_STATS_SQL,
    REPO_HEALTH_SQL,
    STAGE_EVENTS_SQL,
)
from tests.building import event, create_events_df, records, collect_sorted_tuples
from tests.comparing import run_sql


@pytest.fixture(scope="module", params=["sf0.1", "messy"])
def snapshot(request, snapshots, messy_snapshot):
    """Return the large or messy snapshot. The large one is needed because sketches are exact at low cardinality."""
    return (
        messy_snapshot if request.param == "messy" else str(snapshots / request.param)
    )


def index_by_key(rows, *key):
    rows_by_key = {tuple(row[column] for column in key): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def pair_with_exact_rows(result_df, sql, snapshot, *key):
    """Pair each result row with the row from the exact SQL query that has the same key."""
    actual = index_by_key(records(result_df), *key)
    exact = index_by_key(run_sql(sql, snapshot).to_pylist(), *key)
    assert actual.keys() == exact.keys()
    return [(actual[row_key], exact[row_key]) for row_key in exact]


def approx_count(count):
    return pytest.approx(count, rel=0.04, abs=1)


def test_daily_uniques(spark, snapshot):
    result_df = estimates.approx_daily_uniques(spark, snapshot)
    for actual, exact in pair_with_exact_rows(
        result_df, DAILY_STATS_SQL, snapshot, "stats_date", "event_type"
    ):
        assert actual["total_events"] == exact["total_events"]
        for name in ("actors", "repos", "owners"):
            assert actual[f"approx_{name}"] == approx_count(exact[f"unique_{name}"])


def test_rolling_reach(spark, snapshot):
    sql = f"""
        SELECT DISTINCT event_date AS stats_date, actor_type,
               count(*) OVER (PARTITION BY actor_type, event_date) AS total_events,
               count(DISTINCT repo_name) OVER (by_date RANGE INTERVAL 6 DAYS PRECEDING) AS in_week,
               count(DISTINCT repo_name) OVER (by_date RANGE INTERVAL 29 DAYS PRECEDING) AS in_month
        FROM ({STAGE_EVENTS_SQL}) WINDOW by_date AS (PARTITION BY actor_type ORDER BY event_date)"""
    result_df = estimates.approx_rolling_reach(spark, snapshot)
    for actual, exact in pair_with_exact_rows(
        result_df, sql, snapshot, "stats_date", "actor_type"
    ):
        assert actual["total_events"] == exact["total_events"]
        assert actual["approx_repos_7d"] == approx_count(exact["in_week"])
        assert actual["approx_repos_30d"] == approx_count(exact["in_month"])


def test_rolling_reach_updates_incrementally_from_stored_sketches(spark, warehouse):
    for event_date, repos in (
        ("2024-01-01", ["", "a/x"]),
        ("2024-01-08", ["a/x", "a/y"]),
    ):
        events_df = create_events_df(
            spark, [event(repo=repo, when=event_date) for repo in repos]
        )
        reach_df = update_rolling_reach(
            warehouse, stage_events(events_df, get_default_rules())
        )
    assert collect_sorted_tuples(reach_df, "approx_repos_7d", "approx_repos_30d") == [
        (2, 2),
        (2, 3),
    ]


def test_activity_quantiles(spark, snapshot):
    sql = f"""SELECT snapshot_date, list_sort(list(total_events)) AS volumes
              FROM ({REPO_HEALTH_SQL}) GROUP BY 1"""
    result_df = estimates.approx_repo_activity_quantiles(spark, snapshot)
    for actual, exact in pair_with_exact_rows(
        result_df, sql, snapshot, "snapshot_date"
    ):
        volumes, n = exact["volumes"], len(exact["volumes"])
        assert (actual["repos"], actual["max_events"]) == (n, volumes[-1])
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            allowed_values = [
                volume
                for rank, volume in enumerate(volumes, 1)
                if abs(rank - q * n) <= 0.002 * n + 1
            ]
            assert actual[name] in allowed_values


def test_heavy_hitters_are_found_with_exact_counts(spark, snapshot):
    events = run_sql(
        "SELECT actor_login, repo_name FROM fact_events WHERE event_id <> ''", snapshot
    )
    expected = [
        (dimension, name, count, events.num_rows)
        for dimension, column in (("actor", "actor_login"), ("repo", "repo_name"))
        for name, count in Counter(events[column].to_pylist()).items()
        if count >= 0.005 * events.num_rows
    ]
    assert collect_sorted_tuples(
        estimates.approx_heavy_hitters(spark, snapshot)
    ) == sorted(expected)


def test_daily_sample_estimates_are_within_tolerance(spark, snapshot):
    result_df = estimates.sample_events(spark, snapshot)
    for actual, exact in pair_with_exact_rows(
        result_df, AI_RATIO_TIMELINE_SQL, snapshot, "event_date"
    ):
        n = exact["total_events"]
        sample_size = actual["sampled_events"]
        assert actual["total_events"] == n
        assert abs(sample_size - n / 10) <= 1.5 * math.sqrt(n) + 3
        if sample_size:
            assert abs(
                actual["approx_ai_share"] - exact["ai_events"] / n
            ) <= 2.5 / math.sqrt(sample_size)
        else:
            assert actual["approx_ai_share"] is None


def test_sample_depends_on_seed_but_not_row_order(spark):
    events = [event(n // 2) for n in range(2000)]
    sample = collect_sorted_tuples(
        sampling.sample_events(create_events_df(spark, events))
    )
    assert set(sample) <= set(collect_sorted_tuples(create_events_df(spark, events)))
    assert (
        collect_sorted_tuples(
            sampling.sample_events(create_events_df(spark, events[::-1]).repartition(3))
        )
        == sample
    )
    assert (
        collect_sorted_tuples(
            sampling.sample_events(create_events_df(spark, events), seed=1)
        )
        != sample
    )


def test_duplicate_rows_are_sampled_proportionally(spark):
    events = [event("many")] * 50_000 + [event(n) for n in range(400) for _ in range(3)]
    sample_df = sampling.sample_events(create_events_df(spark, events), rate=0.5)
    sampled_counts = defaultdict(
        int, collect_sorted_tuples(sample_df.groupBy("event_id").count())
    )
    assert sampled_counts.pop("many") == 25_000
    assert {sampled_counts[str(n)] for n in range(400)} == {1, 2}
    assert sum(sampled_counts.values()) == pytest.approx(600, abs=40)
