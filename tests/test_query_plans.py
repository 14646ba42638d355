"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from forgepulse.operators import flatten, marts
from forgepulse.operators.checks import run_checks
from forgepulse.operators.controls import lookup_events
from forgepulse.plans import models, tables
from forgepulse.queries import activity_dashboard, ai_dashboard, insights, quality
from forgepulse.queries.inputs import RUN_AT, Snapshot
from forgepulse.queries.listing import all_queries
from tests.building import day

REPORT_MODULES = {
    module.__name__ for module in (activity_dashboard, ai_dashboard, insights, quality)
}
REPORTS = {
    name: query
    for name, query in all_queries().items()
    if query.__module__ in REPORT_MODULES and not name.startswith("refresh")
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", REPORTS.values(), ids=REPORTS)
def test_reports_avoid_python_udfs_and_cross_joins(
    spark, messy_snapshot, plan_of, query
):
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop", plan_of(query(spark, messy_snapshot))
    )


@pytest.mark.parametrize(
    "mart", ["daily_stats", "repo_health", "ai_agent_stats", "ai_ratio_timeline"]
)
def test_marts_do_not_read_payloads(spark, messy_snapshot, plan_of, mart):
    snapshot = Snapshot(spark, messy_snapshot)
    plan = plan_of(models.define_models(snapshot.events(), snapshot.rules())[mart])
    assert "ReadSchema" in plan
    assert "payload" not in plan


@pytest.mark.parametrize(
    "mart", ["daily_stats", "repo_health", "ai_agent_stats", "ai_ratio_timeline"]
)
def test_each_mart_scans_events_once(spark, messy_snapshot, plan_of, mart):
    snapshot = Snapshot(spark, messy_snapshot)
    assert (
        plan_of(models.define_models(snapshot.events(), snapshot.rules())[mart]).count(
            "ReadSchema"
        )
        == 1
    )


@pytest.mark.parametrize(
    "name", ["ai_scorecards", "blend_ai_with_totals", "daily_trend", "health_by_ai_use"]
)
def test_reports_with_two_aggregation_levels_scan_events_once(
    spark, messy_snapshot, plan_of, name
):
    assert plan_of(REPORTS[name](spark, messy_snapshot)).count("ReadSchema") == 1


def test_saved_filters_share_one_scan_and_filter_repos_before_shuffle(
    spark, messy_snapshot, plan_of
):
    plan = plan_of(activity_dashboard.filter_repo_health(spark, messy_snapshot))
    assert plan.count("ReadSchema") == 1
    assert re.search(r"\(2\) Filter\n.*\nCondition : .*kelmworks.*Tovrin/WebKnit", plan)


def test_checks_share_one_scan_per_model(spark, messy_snapshot, plan_of):
    snapshot = Snapshot(spark, messy_snapshot)
    results_df = run_checks(
        models.define_models(snapshot.events(), snapshot.rules()), models.MODEL_CHECKS
    )
    assert plan_of(results_df).count("ReadSchema") == len(models.MODEL_CHECKS)


def test_lookup_uses_partition_pruning_and_predicate_pushdown(warehouse, plan_of):
    events_df = warehouse.table(tables.EVENTS).read()
    plan = plan_of(
        lookup_events(events_df, day("2024-01-01"), day("2024-01-07"), repo_name="a/b")
    )
    assert re.search(r"PartitionFilters: .*>= 2024-01-01.*<= 2024-01-07", plan)
    assert re.search(r"PushedFilters: .*EqualTo\(repo_name,a/b\)", plan)


def test_health_mart_date_filter_prunes_fact_table_partitions(warehouse, plan_of):
    mart_df = marts.repo_health(warehouse.table(tables.EVENTS).read())
    assert re.search(
        "PartitionFilters: .*2024-01-05",
        plan_of(mart_df.filter("snapshot_date = '2024-01-05'")),
    )


def test_ranking_uses_top_k_and_prunes_unused_distinct_counts(
    spark, messy_snapshot, plan_of
):
    plan = plan_of(activity_dashboard.top_repos(spark, messy_snapshot))
    assert "TakeOrderedAndProject" in plan
    assert "actor_login" not in plan


def test_filtering_validated_lines_does_not_reparse_json(
    spark, messy_snapshot, plan_of
):
    validated_df = flatten.validate_lines(
        Snapshot(spark, messy_snapshot).dataset("archive_lines"), RUN_AT
    )
    filtered_df = validated_df.filter("reason IS NULL AND event_id != ''")
    assert plan_of(filtered_df).count("from_json(") == plan_of(validated_df).count(
        "from_json("
    )
