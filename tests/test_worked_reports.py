"""Tests for reports on small datasets with hand-computed expected values. The as-of date is 10 April."""

import json
from functools import partial

import pytest

from forgepulse.operators.actors import ActorRule
from forgepulse.queries import (
    activity_dashboard,
    ai_dashboard,
    insights,
    network,
    quality,
)
from tests.building import day, event, collect_sorted_tuples, write_snapshot

RULES = [
    ActorRule(1, "prefix", "pilot", "Copilot", True),
    ActorRule(2, "exact", "cursor", "Cursor", True),
    ActorRule(3, "exact", "ci", "CI/CD Bot", False),
]
DRAFT_RULES = [*RULES[:2], ActorRule(3, "exact", "bob", "Cursor", True)]

# The 30-day window starts on Monday 11 March, and the 7-day window on 3 April. 6 April is a Saturday.
MAR10, MAR11, APR02, APR03, APR06, APR09 = map(
    day,
    [
        "2024-03-10",
        "2024-03-11",
        "2024-04-02",
        "2024-04-03",
        "2024-04-06",
        "2024-04-09",
    ],
)
ACTIVITY = [
    ("2024-03-10T23:59", "PushEvent", "pilot1", "a/x"),
    ("2024-03-11T00:00", "PushEvent", "pilot1", "a/x"),
    ("2024-04-02T10:00", "PushEvent", "pilot1", "a/y"),
    ("2024-04-02T10:30", "PushEvent", "pilot2", "a/y"),
    ("2024-04-02T10:40", "WatchEvent", "pilot2", "b/x"),
    ("2024-04-03T10:00", "PullRequestEvent", "pilot1", "c/z"),
    ("2024-04-03T11:00", "GollumEvent", "cursor", "a/x"),
    ("2024-04-03T11:30", "PushEvent", "ada", "a/x"),
    ("2024-04-06T23:00", "PushEvent", "ci", "a/x"),
    ("2024-04-09T10:00", "WatchEvent", "pilot1", "b/x"),
    ("2024-04-09T10:00", "WatchEvent", "bob", "bare"),
]


def hourly_counts(**counts):
    return tuple(counts.get(f"h{hour}", 0) for hour in range(24))


# On 3 April, a/x has a push and one other event type: health score 44 (activity 20, diversity 20, consistency 100).
EXPECTED_ACTIVITY_REPORTS = {
    ai_dashboard.ai_scorecards: [(7, 2, 6, 0.7)],
    ai_dashboard.agent_distribution: [("Copilot", 6), ("Cursor", 1)],
    ai_dashboard.agent_summary: [("Copilot", 6, 5, 5), ("Cursor", 1, 1, 1)],
    ai_dashboard.agent_timeline: [
        (MAR11, "Copilot", 1, 1),
        (APR02, "Copilot", 3, 3),
        (APR03, "Copilot", 1, 2),
        (APR03, "Cursor", 1, 1),
        (APR09, "Copilot", 1, 1),
    ],
    partial(ai_dashboard.top_ai_repos, k=2): [("a/x", 1, 2, 2), ("a/y", 2, 2, 2)],
    partial(ai_dashboard.ai_adoption, days=7): [
        (APR03, 66.67, 20),
        (APR06, 0, 20),
        (APR09, 50, 20),
    ],
    ai_dashboard.ai_ratio_gauge: [(3, 3, 50)],
    partial(ai_dashboard.ai_ratio_gauge, days=0): [(None, None, None)],
    ai_dashboard.agent_event_mix: [
        ("Copilot", "comment", 0, 0),
        ("Copilot", "pr", 1, 1 / 6),
        ("Copilot", "push", 3, 1 / 2),
        ("Copilot", "star", 2, 1 / 3),
        *[("Cursor", kind, 0, None) for kind in ("comment", "pr", "push", "star")],
    ],
    ai_dashboard.agent_hour_heatmap: [
        ("Copilot", *hourly_counts(h0=1, h10=5)),
        ("Cursor", *hourly_counts(h11=1)),
    ],
    ai_dashboard.actor_type_share: [
        ("CI/CD Bot", 1, 16.67),
        ("Copilot", 2, 33.33),
        ("Cursor", 1, 16.67),
        ("Human", 2, 33.33),
    ],
    ai_dashboard.adoption_detail: [
        (MAR10, 100, 1, 0, 1, 0, 0),
        (MAR11, 100, 1, 0, 1, 0, 0),
        (APR02, 100, 3, 0, 3, 0, 0),
        (APR03, 66.67, 2, 1, 1, 0, 0),
        (APR06, 0, 0, 1, 0, 0, 1),
        (APR09, 50, 1, 1, 1, 0, 0),
    ],
    ai_dashboard.blend_ai_with_totals: [
        (MAR10, 1, 1, 1),
        (MAR11, 1, 1, 1),
        (APR02, 3, 3, 1),
        (APR03, 3, 2, 2 / 3),
        (APR06, 1, 0, 0),
        (APR09, 2, 1, 1 / 2),
    ],
    partial(activity_dashboard.top_contributors, k=3): [
        ("ada", 3, 1),
        ("pilot1", 1, 4),
        ("pilot2", 2, 2),
    ],
    partial(activity_dashboard.daily_trend, days=4): [
        (APR06, "PushEvent", 1, 1, 1.5),
        (APR09, "WatchEvent", 2, 2, 1.5),
    ],
    activity_dashboard.weekday_hour_heatmap: [
        (2, *hourly_counts(h0=1)),
        (3, *hourly_counts(h10=5)),
        (4, *hourly_counts(h10=1, h11=2)),
        (7, *hourly_counts(h23=1)),
    ],
    activity_dashboard.weekday_vs_weekend: [(9, 1, 800)],
    partial(activity_dashboard.weekday_vs_weekend, days=1): [(2, 0, None)],
    partial(activity_dashboard.health_trend, days=7): [
        (APR03, "At Risk", 1, 44),
        (APR03, "Critical", 1, None),
        (APR06, "Critical", 1, None),
        (APR09, "Critical", 1, None),
    ],
    activity_dashboard.filter_values: [
        *[
            ("event_type", f"{kind}Event")
            for kind in ("Gollum", "PullRequest", "Push", "Watch")
        ],
        *[("repo_name", name) for name in ("a/x", "a/y", "b/x", "bare", "c/z")],
        *[("repo_owner", owner) for owner in "abc"],
    ],
    quality.rule_change_impact: [
        ("CI/CD Bot", False, "Human", False, 1, 1, 1),
        ("Human", False, "Cursor", True, 1, 1, 1),
    ],
    insights.period_adoption: [
        ("month", day("2024-03-01"), 2, 2, 1, 1, 1, 1, 1),
        ("month", day("2024-04-01"), 9, 6, 6, 5, 4, 6 / 9, 4 / 5),
        ("week", MAR10, 2, 2, 1, 1, 1, 1, 1),
        ("week", day("2024-03-31"), 7, 5, 5, 4, 4, 5 / 7, 1),
        ("week", day("2024-04-07"), 2, 1, 2, 2, 1, 1 / 2, 1 / 2),
    ],
    insights.owner_adoption: [
        ("a", 2, 2, 7, 5, MAR10, 1, 5 / 7),
        ("b", 1, 1, 2, 2, APR02, 1, 1),
        ("c", 1, 1, 1, 1, APR03, 1, 1),
    ],
    insights.ai_adoption_cohorts: [
        (MAR10, 0, 1, 1, 1),
        (MAR10, 3, 1, 1, 1),
        (day("2024-03-31"), 0, 3, 3, 1),
        (day("2024-03-31"), 1, 3, 1, 1 / 3),
    ],
    insights.agent_overlap: [("Copilot", "Cursor", 4, 1, 1, 1 / 4)],
    insights.health_by_ai_use: [
        (day("2024-03-01"), True, "Critical", 2, 0, 2, None),
        (day("2024-04-01"), False, "Critical", 1, 0, 1, None),
        (day("2024-04-01"), True, "At Risk", 1, 1, 2, 44),
        (day("2024-04-01"), True, "Critical", 4, 0, 5, None),
    ],
    insights.health_status_transitions: [
        ("At Risk", "Critical", 1, 1, 3, 1),
        ("Critical", "At Risk", 1, 1, 23, 1 / 3),
        ("Critical", "Critical", 2, 2, 4, 2 / 3),
    ],
}


def make_pull_request_event(number, action, merged=False):
    return "PullRequestEvent", {
        "number": number,
        "action": action,
        "pull_request": {"merged": merged},
    }


def commits(*authors):
    return "PushEvent", {
        "commits": [{"sha": author, "author": {"name": author}} for author in authors]
    }


# Fields: hour, login, repo, event type, payload. Pull request 1 is closed twice, and merged only the second time.
WORKFLOW_EVENTS = [
    (1, "pilot1", "a/x", *make_pull_request_event(1, "opened")),
    (3, "ada", "a/x", *make_pull_request_event(1, "closed")),
    (9, "ada", "a/x", *make_pull_request_event(1, "closed", merged=True)),
    (2, "pilot1", "a/x", *make_pull_request_event(2, "opened")),
    (7, "ada", "a/x", *make_pull_request_event(2, "closed", merged=True)),
    (1, "bob", "a/x", *make_pull_request_event(3, "closed", merged=True)),
    (2, "ada", "a/x", *make_pull_request_event(3, "opened")),
    (3, "ada", "a/x", "PullRequestReviewEvent", {"pull_request": {"number": 1}}),
    (4, "ci", "a/x", "IssueCommentEvent", {"issue": {"number": 1}}),
    (3, "pilot1", "a/x", "IssueCommentEvent", {"issue": {"number": 2}}),
    (3, "bob", "a/x", "IssueCommentEvent", {"issue": {"number": 2}}),
    (5, "ada", "a/x", "IssueCommentEvent", {"issue": {"number": 2}}),
    (8, "cursor", "a/x", "IssueCommentEvent", {"issue": {"number": 3}}),
    (1, "bob", "o/root", "ForkEvent", {"forkee": {"full_name": "bob/root"}}),
    (2, "ada", "bob/root", "ForkEvent", {"forkee": {"full_name": "ada/root"}}),
    (3, "bob", "bob/root", *commits("pilot2", "bob", "bob")),
    (4, "cursor", "bob/root", *commits("cursor", "ada")),
]
EXPECTED_WORKFLOW_REPORTS = {
    insights.pull_request_outcomes: [
        ("Copilot", 2, 2, 1, 0.5, 3.5),
        ("Human", 1, 0, 0, None, None),
    ],
    insights.pull_request_reviews: [
        ("Copilot", "ai", 2, 1, 0, 1, None),
        ("Copilot", "bot", 2, 1, 0, 1, None),
        ("Copilot", "human", 2, 1, 2, 0, 1.5),
        ("Human", "ai", 1, 0, 1, 0, 6),
        ("Human", "bot", 1, 0, 0, 0, None),
        ("Human", "human", 1, 0, 0, 0, None),
    ],
    insights.ai_authored_commits: [(APR09, 4, 2, 2, 1, 0.5)],
    insights.payload_key_profile: [
        ("ForkEvent", "forkee", "object", 2, APR09, APR09, 1),
        ("IssueCommentEvent", "issue", "object", 5, APR09, APR09, 1),
        ("PullRequestEvent", "action", "string", 7, APR09, APR09, 1),
        ("PullRequestEvent", "number", "number", 7, APR09, APR09, 1),
        ("PullRequestEvent", "pull_request", "object", 7, APR09, APR09, 1),
        ("PullRequestReviewEvent", "pull_request", "object", 1, APR09, APR09, 1),
        ("PushEvent", "commits", "array", 2, APR09, APR09, 1),
    ],
    network.fork_family_activity: [("o/root", 2, 1, 1, 0, 3, 1)],
}


def write_events_snapshot(folder, events):
    rule_rows = {
        name: [rule._asdict() for rule in rules]
        for name, rules in (("actor", RULES), ("draft", DRAFT_RULES))
    }
    return write_snapshot(
        folder,
        fact_events=events,
        actor_rules=rule_rows["actor"],
        draft_rules=rule_rows["draft"],
    )


def name_of(query):
    return getattr(query, "func", query).__name__


@pytest.mark.parametrize("query", EXPECTED_ACTIVITY_REPORTS, ids=name_of)
def test_activity_reports_match_expected_rows(spark, tmp_path, query):
    events = [
        event(n, event_type, login, repo, ts)
        for n, (ts, event_type, login, repo) in enumerate(ACTIVITY)
    ]
    assert (
        collect_sorted_tuples(query(spark, write_events_snapshot(tmp_path, events)))
        == EXPECTED_ACTIVITY_REPORTS[query]
    )


@pytest.mark.parametrize("query", EXPECTED_WORKFLOW_REPORTS, ids=name_of)
def test_workflow_reports_match_expected_rows(spark, tmp_path, query):
    events = [
        event(
            n,
            event_type,
            login,
            repo,
            f"{APR09}T0{hour}:00",
            payload=json.dumps(payload),
        )
        for n, (hour, login, repo, event_type, payload) in enumerate(WORKFLOW_EVENTS)
    ]
    assert (
        collect_sorted_tuples(query(spark, write_events_snapshot(tmp_path, events)))
        == EXPECTED_WORKFLOW_REPORTS[query]
    )
