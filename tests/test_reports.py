"""Tests for reports on warehouse tables, and for monitors against hand-computed results."""

import uuid
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from forgepulse.operators import monitoring
from forgepulse.operators.actors import get_default_rules
from forgepulse.operators.rule_reviews import lookalike_logins
from forgepulse.plans import models, reports, tables
from forgepulse.queries.inputs import AS_OF, HISTORY_START, Snapshot
from forgepulse.sources.warehouse import Warehouse
from tests.building import at, day, event, create_events_df, collect_sorted_tuples


@pytest.fixture(scope="module")
def period(spark, snapshots, tmp_path_factory):
    snapshot = Snapshot(spark, str(snapshots / "sf0.01"))
    warehouse = Warehouse(
        spark, f"test_{uuid.uuid4().hex}", str(tmp_path_factory.mktemp("warehouse"))
    )
    events_table = warehouse.table(tables.EVENTS)
    events_table.replace_all(snapshot.events())
    models.refresh_marts(warehouse, events_table.read(), snapshot.rules())
    return reports.ReportPeriod(warehouse, snapshot.rules(), HISTORY_START, AS_OF)


# Lookback windows of the predefined queries that only cover recent days.
WINDOW_DAYS = {"agent_summary": 30, "top_ai_repos": 30, "actor_type_share": 7}


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("ai_adoption_cohorts", "*"),
        ("fork_lineage", "*"),
        ("owner_adoption", "repo_owner first_ai_date"),
        ("fork_family_activity", "root_name forks"),
    ],
)
def test_later_start_date_preserves_historical_values(period, name, columns):
    all_rows, recent_rows = (
        set(
            collect_sorted_tuples(
                reports.REPORTS[name](replace(period, first=start_date)),
                *columns.split(),
            )
        )
        for start_date in (HISTORY_START, day("2024-03-11"))
    )
    assert recent_rows and recent_rows <= all_rows


def test_past_prediction_is_evaluated_against_later_outcomes(period):
    scores_df = reports.publish_report(
        replace(period, last=day("2024-03-10")), "predict_ai_adoption"
    )
    assert not scores_df.filter("adopted").isEmpty()
    assert None not in period.warehouse.read("adoption_quality").first()


def test_volume_baseline_uses_same_weekday_of_prior_weeks(spark):
    start = at("2024-01-01T12:00")
    monday_counts = [10, 0, 14, 25, 9, 18]
    events = [
        event(when=start + timedelta(weeks=n))
        for n, count in enumerate(monday_counts)
        for _ in range(count)
    ]
    anomalies_df = monitoring.volume_anomalies(
        create_events_df(spark, events), start.date(), day("2024-02-05")
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            anomalies_df, "event_date", "usual_events", "finding"
        )[::7]
    ] == [
        (None, "no_baseline"),
        (10, "missing"),
        (10, "ok"),
        (12, "high"),
        (14, "low"),
        (14, "ok"),
    ]


def test_load_at_deadline_is_not_late(spark):
    load_times = [
        "2024-01-09T12:00",
        "2024-01-09T16:00",
        "2024-01-09T16:00:01",
        "2024-01-11T00:30",
    ]
    events_df = create_events_df(
        spark, [event(when="2024-01-08", loaded_at=at(ts)) for ts in load_times]
    )
    assert collect_sorted_tuples(monitoring.load_delays(events_df)) == [
        (day("2024-01-08"), 4, 12, 48.5, 2, 0.5)
    ]


def test_lookalike_logins_flags_only_variants_that_change_classification(spark):
    logins = [
        "copilot",
        "Cursor[bot]",
        "lovable-dev-bot",
        "Copilot",
        "copilot-fan",
        "cursorbot",
        "ada",
        "",
    ]
    logins += ["Dependabot[bot]", "Dependabot", "dependabot[bot]"]
    lookalikes_df = lookalike_logins(
        create_events_df(spark, [event(login=login) for login in logins]),
        get_default_rules(),
    )
    assert collect_sorted_tuples(
        lookalikes_df, "actor_login", "actor_type", "resembles"
    ) == [
        ("Cursor[bot]", "Other Bot", "cursor[bot]"),
        ("Dependabot", "Human", "dependabot"),
        ("Dependabot[bot]", "Other Bot", "dependabot"),
        ("copilot", "Human", "Copilot"),
        ("lovable-dev-bot", "Human", "lovable-dev[bot]"),
    ]
