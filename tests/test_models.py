"""Tests for model builds, incremental refreshes, data quality checks and dashboard refreshes."""

import pytest
from pyspark.sql.functions import lit

from forgepulse.operators import checks
from forgepulse.operators.actors import get_default_rules
from forgepulse.operators.staging import stage_events
from forgepulse.plans import dashboards, models, tables
from forgepulse.session import create_small_df
from tests.building import at, day, event, create_events_df, collect_sorted_tuples

RULES = get_default_rules()
MONDAY = "2024-01-08"
TUESDAY = "2024-01-09"
WEDNESDAY = "2024-01-10"
EVENTS = [
    event(1, login="Copilot", when=MONDAY),
    event(2, "WatchEvent", when=MONDAY),
    event(3, login="cursor[bot]", repo="other/lib", when=TUESDAY),
    event(4, when=WEDNESDAY),
]


def assert_marts_equal_a_full_build(warehouse, events_df):
    expected = models.define_models(events_df, RULES)
    for spec, _ in models.MART_TABLES:
        assert collect_sorted_tuples(
            warehouse.table(spec).read()
        ) == collect_sorted_tuples(expected[spec.name])


def test_rebuild_overwrites_previous_build(spark, warehouse):
    remaining_df = create_events_df(spark, EVENTS[3:])
    for events_df in (create_events_df(spark, EVENTS), remaining_df):
        warehouse.table(tables.EVENTS).replace_all(events_df)
        build = models.build_models(warehouse, RULES)
    assert (build.passed, build.results.count()) == (True, 32)
    assert_marts_equal_a_full_build(warehouse, remaining_df)
    assert models.refresh_marts(warehouse, remaining_df, RULES) == []


def test_refresh_updates_only_reloaded_and_deleted_partitions(
    spark, warehouse, tmp_path
):
    models.refresh_marts(warehouse, create_events_df(spark, EVENTS), RULES)
    monday_files = set(tmp_path.glob(f"warehouse/*/*={MONDAY}/*"))
    updated_df = create_events_df(
        spark, [*EVENTS[:2], event(3, when=TUESDAY, loaded_at=at("2024-02-01"))]
    )

    assert models.refresh_marts(warehouse, updated_df, RULES) == [
        day(TUESDAY),
        day(WEDNESDAY),
    ]

    assert_marts_equal_a_full_build(warehouse, updated_df)
    assert (
        monday_files and set(tmp_path.glob(f"warehouse/*/*={MONDAY}/*")) == monday_files
    )
    assert models.refresh_marts(warehouse, updated_df, RULES) == []


def test_interrupted_refresh_is_retried_on_next_run(spark, warehouse, monkeypatch):
    def raise_write_error(*_):
        raise OSError("made up for the test")

    events_df = create_events_df(spark, EVENTS)
    with monkeypatch.context() as patch:
        patch.setattr(
            warehouse.table(tables.REPO_HEALTH), "replace_partitions", raise_write_error
        )
        with pytest.raises(OSError, match="made up"):
            models.refresh_marts(warehouse, events_df, RULES)
    assert len(models.refresh_marts(warehouse, events_df, RULES)) == 3
    assert_marts_equal_a_full_build(warehouse, events_df)


def test_each_check_type_fails_on_invalid_models(spark, warehouse, caplog):
    invalid_models = dict(models.define_models(create_events_df(spark, EVENTS), RULES))
    invalid_models["repo_health"] = invalid_models["repo_health"].withColumns(
        {
            "repo_owner": lit(None),
            "overall_health_score": lit(100.01),
            "health_status": lit("healthy"),
        }
    )
    report = models.check_models(warehouse, invalid_models)
    assert (report.passed, report.results.count()) == (False, 32)
    assert collect_sorted_tuples(
        report.results.filter("NOT passed"), "check_name", "column_name", "failing_rows"
    ) == [
        ("accepted_range", "overall_health_score", 3),
        ("accepted_values", "health_status", 3),
        ("not_null", "repo_owner", 3),
    ]
    assert "repo_health.health_status" in caplog.text


def test_null_fails_only_the_not_null_check(spark):
    df = create_small_df(spark, [{"n": n} for n in (None, 0, 1, 2, 2)], "n int")
    assert collect_sorted_tuples(checks.not_null_violations(df, ["n"])) == [(None, "n")]
    assert collect_sorted_tuples(checks.accepted_range_violations(df, "n", 0, 1)) == [
        (2,),
        (2,),
    ]
    assert collect_sorted_tuples(checks.accepted_values_violations(df, "n", [1])) == [
        (0, 1),
        (2, 2),
    ]
    assert checks.accepted_values_violations(df, "n", []).count() == 3


def test_dashboard_refresh_overwrites_tiles(spark, warehouse):
    staged_df = stage_events(create_events_df(spark, EVENTS), RULES)
    unfiltered_tiles = dashboards.refresh_ai_dashboard(warehouse, staged_df)
    assert collect_sorted_tuples(unfiltered_tiles["agent_distribution"]) == [
        ("Copilot", 1),
        ("Cursor", 1),
    ]
    dashboards.refresh_ai_dashboard(warehouse, staged_df, repos=["other/lib"])
    assert collect_sorted_tuples(
        spark.table(f"{warehouse.database}.tile_agent_distribution")
    ) == [("Cursor", 1)]


def test_event_type_filter_does_not_affect_repo_health(spark, warehouse):
    model_dfs = models.define_models(create_events_df(spark, EVENTS), RULES)
    inputs = warehouse, model_dfs["stage_events"], model_dfs["repo_health"]
    tiles = dashboards.refresh_activity_dashboard(
        *inputs, event_types=["WatchEvent"], owners=["acme"]
    )
    assert collect_sorted_tuples(tiles["event_type_distribution"]) == [
        ("WatchEvent", 1)
    ]
    assert collect_sorted_tuples(tiles["top_repos"]) == [("acme/app", 1, 3, 0, 2, 0, 1)]
