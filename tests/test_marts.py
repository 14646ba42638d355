"""Tests for staging and the marts against hand-computed expected values."""

import pytest
from pyspark.sql.functions import col, lit

from forgepulse.functions.numbers import percentage, round_hundredths
from forgepulse.operators import marts
from forgepulse.operators.actors import get_default_rules
from forgepulse.operators.staging import clean_events, stage_events
from forgepulse.schemas import (
    COMMENT,
    FORK,
    NAMED_EVENT_TYPES,
    PULL_REQUEST,
    PUSH,
    WATCH,
)
from tests.building import day, event, create_events_df, records, collect_sorted_tuples


def test_repository_names_are_split_without_trimming(spark):
    names = ["a/b", "a/b/c", "a/", "noslash", "", " a/b "]
    cleaned_df = clean_events(
        create_events_df(spark, [event(repo=name) for name in names])
    )
    assert collect_sorted_tuples(
        cleaned_df,
        "repo_name",
        "repo_owner_parsed",
        "repo_name_parsed",
        "is_valid_repo",
    ) == [
        ("", "", None, False),
        (" a/b ", " a", "b ", True),
        ("a/", "a", "", True),
        ("a/b", "a", "b", True),
        ("a/b/c", "a", "b", True),
        ("noslash", "noslash", None, True),
    ]
    health_df = marts.repo_health(cleaned_df)
    assert collect_sorted_tuples(health_df, "repo_full_name", "total_events") == [
        (" a/b ", 1),
        ("a/", 1),
        ("a/b", 2),
    ]


@pytest.mark.parametrize(
    ("when", "week", "month", "weekday", "hour", "in_business_hours", "on_weekend"),
    [
        ("2024-01-06T08:59:59", "2023-12-31", "2024-01-01", 7, 8, 0, 1),
        ("2024-01-07T09:00:00", "2024-01-07", "2024-01-01", 1, 9, 1, 1),
        ("2024-01-08T17:59:59", "2024-01-07", "2024-01-01", 2, 17, 1, 0),
        ("2024-02-01T18:00:00", "2024-01-28", "2024-02-01", 5, 18, 0, 0),
        ("2024-01-06T23:30:00-08:00", "2023-12-31", "2024-01-01", 1, 7, 0, 1),
        ("1969-12-31T23:59:59.5", "1969-12-28", "1969-12-01", 4, 23, 0, 0),
    ],
)
def test_calendar_fields(
    spark, when, week, month, weekday, hour, in_business_hours, on_weekend
):
    cleaned_df = clean_events(create_events_df(spark, [event(when=when)]))
    fields = collect_sorted_tuples(
        cleaned_df, "event_week", "event_month", "day_of_week", "event_hour"
    )
    assert fields == [(day(week), day(month), weekday, hour)]
    event_counts = collect_sorted_tuples(
        marts.daily_by_type(cleaned_df), "business_hours_events", "weekend_events"
    )
    assert event_counts == [(in_business_hours, on_weekend)]


HEALTH_CASES = [
    ({PUSH: 1}, (20, 20, None, None, "Critical")),
    ({PUSH: 600}, (100, 20, None, None, "Critical")),
    ({WATCH: 8, FORK: 1}, (20, 0, 0, 8.0, "Critical")),
    ({PUSH: 8, PULL_REQUEST: 1}, (20, 40, 0, 20.0, "At Risk")),
    ({PUSH: 3, PULL_REQUEST: 1}, (20, 40, pytest.approx(29.289322), 28.79, "At Risk")),
    ({WATCH: 2, FORK: 2}, (20, 0, 100, 38.0, "At Risk")),
    ({PUSH: 1, PULL_REQUEST: 1}, (20, 40, 100, 50.0, "Moderate")),
    ({PUSH: 5, PULL_REQUEST: 5}, (40, 40, 100, 58.0, "Moderate")),
    ({PUSH: 25, "CreateEvent": 25}, (60, 20, 100, 60.0, "Moderate")),
    ({PUSH: 15, PULL_REQUEST: 16, COMMENT: 17}, (40, 60, 93.75, 62.13, "Moderate")),
    ({PUSH: 40, PULL_REQUEST: 40, COMMENT: 40}, (80, 60, 100, 80.0, "Healthy")),
    (dict.fromkeys(NAMED_EVENT_TYPES, 100), (100, 100, 100, 100.0, "Healthy")),
]


def test_health_scores_and_statuses(spark):
    events = [
        event(kind=event_type, repo=f"case/{case_index:02d}")
        for case_index, (counts, _) in enumerate(HEALTH_CASES)
        for event_type, count in counts.items()
        for _ in range(count)
    ]
    health_df = marts.repo_health(clean_events(create_events_df(spark, events)))
    score_cols = [
        f"{metric}_score"
        for metric in ("activity", "diversity", "consistency", "overall_health")
    ]
    actual = [
        row[1:]
        for row in collect_sorted_tuples(
            health_df, "repo_name", *score_cols, "health_status"
        )
    ]
    assert actual == [expected for _, expected in HEALTH_CASES]


def test_rounds_half_up_despite_floating_point_error(spark):
    result_df = spark.range(1).select(
        round_hundredths(lit(1.005)),
        round_hundredths(lit(1.00499)),
        percentage(lit(23), lit(160)),
        percentage(lit(1), lit(3)),
        percentage(lit(0), lit(0)),
    )
    assert tuple(result_df.first()) == (1.01, 1.0, 14.38, 33.33, None)


@pytest.fixture(scope="module")
def small_day(spark):
    events = [
        event(1, PUSH, "Copilot", "a/x", "2024-01-08T09:00"),
        event(2, PULL_REQUEST, "copilot[bot]", "a/y", "2024-01-08T18:00"),
        event(3, PUSH, "gemini[bot]", "a/x", "2024-01-08T17:00"),
        event(4, PUSH, "dependabot[bot]", "b/x", "2024-01-08T03:00"),
        event(5, PUSH, "user1", "a/x"),
        event("", PUSH, "user2", "a/x"),
    ]
    return stage_events(create_events_df(spark, events), get_default_rules())


def test_timeline_counts_non_ai_bots_as_human_and_omits_some_agent_columns(small_day):
    (row,) = records(marts.ai_ratio_timeline(small_day).drop("event_date"))
    assert {name: value for name, value in row.items() if value} == {
        "total_events": 5,
        "ai_events": 3,
        "human_events": 2,
        "ai_percentage": 60.0,
        "copilot_events": 2,
        "dependabot_events": 1,
        "human_only_events": 1,
    }


def test_agent_stats_for_single_day(small_day):
    count_cols = ("total_events", "unique_agents", "repos_touched")
    mean_cols = ("avg_activity_hour", "push_ratio", "pr_ratio")
    assert collect_sorted_tuples(
        marts.ai_agent_stats(small_day), "actor_type", *count_cols, *mean_cols
    ) == [
        ("Copilot", 2, 2, 2, 13.5, 0.5, 0.5),
        ("Gemini", 1, 1, 1, 17.0, 1.0, 0.0),
    ]


def test_daily_stats_for_single_day(small_day):
    pushes_df = marts.daily_stats(small_day).filter(col("event_type") == PUSH)
    assert collect_sorted_tuples(
        pushes_df, "total_events", "unique_actors", "unique_repos", "unique_owners"
    ) == [(4, 4, 2, 2)]
    ratio_cols = (
        "event_type_share",
        "actor_concentration",
        "business_hours_ratio",
        "weekend_ratio",
    )
    assert collect_sorted_tuples(pushes_df, *ratio_cols) == [(0.8, 0.8, 0.75, 0.0)]
