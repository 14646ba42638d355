"""Tests for the fitted models using holdout data, NumPy reference results and simulated treatment effects."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, count, expr

from forgepulse.learning import effect, forecast, predictions
from forgepulse.learning.classifier import compute_auc
from forgepulse.learning.segments import PROFILE_FEATURES
from forgepulse.operators.actors import ActorRule, ActorRules, get_default_rules
from forgepulse.operators.staging import stage_events
from forgepulse.queries import learning
from forgepulse.queries.inputs import AS_OF, HISTORY_START, Snapshot
from forgepulse.queries.models import AI_RATIO_TIMELINE_SQL, STAGE_EVENTS_SQL
from forgepulse.schemas import NAMED_EVENT_TYPES
from forgepulse.session import create_small_df
from tests.building import (
    at,
    day,
    event,
    create_events_df,
    records,
    collect_sorted_tuples,
)
from tests.comparing import assert_same_rows, run_sql

CUTOFF = day("2024-03-11")


@pytest.fixture(scope="module")
def medium(snapshots):
    return str(snapshots / "sf0.01")


def pairwise_auc(rows, label):
    positive = np.array([row["score"] for row in rows if row[label]])
    negative = np.array([row["score"] for row in rows if not row[label]])
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def test_detects_automated_actors_in_holdout_set(spark, medium):
    scored_df = learning.predict_automated_actors(spark, medium)
    labels_sql = f"""
        SELECT actor_login, count(*) AS events, min(actor_type) <> 'Human' AS is_automated,
               second(min(created_at)) % 4 = 0 AS is_test
        FROM ({STAGE_EVENTS_SQL}) WHERE actor_login <> '' GROUP BY 1 HAVING events >= 5"""
    assert_same_rows(scored_df.drop("score").toArrow(), run_sql(labels_sql, medium))
    holdout_df = scored_df.filter("is_test")
    auc = pairwise_auc(records(holdout_df), "is_automated")
    assert auc >= 0.9
    assert compute_auc(holdout_df, "is_automated").first().auc == pytest.approx(auc)


def test_holdout_labels_do_not_leak_into_training(spark, medium):
    snapshot = Snapshot(spark, medium)
    scored_df = predictions.predict_automated_actors(
        snapshot.cleaned(), snapshot.rules()
    )
    holdout_logins = collect_sorted_tuples(scored_df.filter("is_test"), "actor_login")
    overrides = [
        ActorRule(-1 - n, "exact", login, "Other Bot", False)
        for n, (login,) in enumerate(holdout_logins)
    ]
    rules = ActorRules([*overrides, *snapshot.rules().rules])
    rescored_df = predictions.predict_automated_actors(
        snapshot.cleaned().repartition(5), rules
    )
    assert collect_sorted_tuples(
        rescored_df, "actor_login", "score"
    ) == collect_sorted_tuples(scored_df, "actor_login", "score")


@pytest.mark.parametrize(("scale", "least_auc"), [("sf0.01", 0.55), ("sf0.1", 0.62)])
def test_adoption_model_meets_minimum_auc(spark, snapshots, scale, least_auc):
    snapshot_dir = str(snapshots / scale)
    scored_df = learning.predict_ai_adoption(spark, snapshot_dir)
    labels_sql = f"""
        SELECT repo_name, count(*) FILTER (event_date < '{CUTOFF}') AS prior_events,
               bool_or(is_ai_agent AND event_date < DATE '{CUTOFF}' + 30) AS adopted
        FROM ({STAGE_EVENTS_SQL}) WHERE repo_name <> '' GROUP BY 1
        HAVING prior_events > 0 AND NOT bool_or(is_ai_agent AND event_date < '{CUTOFF}')"""
    assert_same_rows(
        scored_df.drop("score").toArrow(), run_sql(labels_sql, snapshot_dir)
    )
    assert pairwise_auc(records(scored_df), "adopted") >= least_auc


def test_events_on_or_after_cutoff_do_not_affect_adoption_scores(spark, medium):
    staged_df = Snapshot(spark, medium).staged()
    with_future_df = predictions.predict_ai_adoption(staged_df, CUTOFF)
    without_future_df = predictions.predict_ai_adoption(
        staged_df.filter(col("event_date") < CUTOFF), CUTOFF
    )
    assert collect_sorted_tuples(
        with_future_df, "repo_name", "score"
    ) == collect_sorted_tuples(without_future_df, "repo_name", "score")


def test_scores_actors_with_single_class_training_data(spark):
    staged_df = stage_events(
        create_events_df(spark, [event(when="2024-01-08T12:00:01")] * 5),
        get_default_rules(),
    )
    (row,) = records(
        predictions.predict_automated_actors(staged_df, get_default_rules())
    )
    assert 0 < row["score"] < 0.5


@pytest.mark.parametrize(
    ("query", "sound"),
    [
        (learning.predict_automated_actors, "score BETWEEN 0 AND 1"),
        (learning.predict_ai_adoption, "score BETWEEN 0 AND 1"),
        (learning.segment_repos, "segment BETWEEN 0 AND 5"),
        (
            learning.ai_adoption_effect,
            "if(effect IS NULL, unmatched_adopters, matched_adopters) > 0",
        ),
    ],
)
def test_models_handle_messy_and_empty_input(
    spark, messy_snapshot, empty_snapshot, query, sound
):
    assert query(spark, messy_snapshot).filter(f"({sound}) IS NOT TRUE").isEmpty()
    assert query(spark, empty_snapshot).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segmentation_converges_to_compact_clusters(spark, snapshots, scale):
    snapshot_dir = str(snapshots / scale)
    result = learning.segment_repos(spark, snapshot_dir).toArrow()
    conditions = [
        *[f"event_type = '{event_type}'" for event_type in NAMED_EVENT_TYPES],
        "is_ai_agent",
    ]
    shares_sql = ", ".join(
        f"avg(({condition})::INT) AS {name}"
        for condition, name in zip(conditions, PROFILE_FEATURES, strict=True)
    )
    profiles_sql = f"""SELECT repo_name, count(*) AS events, {shares_sql} FROM ({STAGE_EVENTS_SQL})
                   WHERE repo_name <> '' GROUP BY 1 HAVING events >= 10"""
    assert_same_rows(
        result.drop_columns("segment"), run_sql(profiles_sql, snapshot_dir)
    )

    points = np.column_stack([result[name] for name in PROFILE_FEATURES])
    segment_ids, labels = np.unique(result["segment"], return_inverse=True)
    centroids = np.array(
        [points[labels == index].mean(axis=0) for index in range(len(segment_ids))]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert set(segment_ids) <= set(range(6))
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        distances[np.arange(len(labels)), labels].sum()
        <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_forecast_matches_least_squares_fit(spark, snapshot):
    def build_features(date):
        return [1, (date - day("2024-01-01")).days, date.weekday() >= 5]

    timeline = run_sql(AI_RATIO_TIMELINE_SQL, snapshot).to_pylist()
    actual = {
        row["event_date"]: 100 * row["ai_events"] / row["total_events"]
        for row in timeline
    }
    train_dates = [
        date for date in actual if day("2024-01-01") <= date <= day("2024-04-10")
    ]
    weights, *_ = np.linalg.lstsq(
        np.array([*map(build_features, train_dates)]),
        [actual[date] for date in train_dates],
    )
    dates = [day("2024-01-01") + timedelta(days) for days in range(131)]
    assert collect_sorted_tuples(learning.forecast_ai_share(spark, snapshot)) == [
        (
            date,
            date > day("2024-04-10"),
            actual.get(date),
            pytest.approx(weights @ build_features(date)),
        )
        for date in dates
    ]


@pytest.mark.parametrize(
    ("days", "is_unique"), [([1, 2, 3], False), ([1, 6], False), ([1, 2, 6], True)]
)
def test_forecast_is_null_unless_fit_is_unique(spark, days, is_unique):
    rows = [
        {"event_date": day(f"2024-01-0{n}"), "ai_events": n, "total_events": 10}
        for n in days
    ]
    timeline_df = create_small_df(
        spark, rows, "event_date date, ai_events bigint, total_events bigint"
    )
    forecast_df = forecast.forecast_ai_share(
        timeline_df, day("2024-01-01"), day("2024-01-07"), days_ahead=3
    )
    assert forecast_df.agg(count("*"), count("predicted_percentage")).first() == (
        10,
        10 * is_unique,
    )


def test_recovers_treatment_effect_despite_trend_and_size_confounding(spark):
    """Large repositories adopt more often and grow faster regardless; the true effect is two events per week."""
    rng = random.Random(11)
    start = at("2024-01-07T12:00")
    events = []
    for repo_index in range(240):
        repo = f"org/r{repo_index}"
        is_large = repo_index < 120
        is_adopter = rng.random() < (0.6 if is_large else 0.15)
        for week in range(7):
            rate = (
                (12 + 2 * week if is_large else 3)
                + 2 * (is_adopter and week > 3)
                + rng.randrange(2)
            )
            events += [event(repo=repo, when=start + timedelta(weeks=week))] * rate
        if is_adopter:
            events.append(
                event(login="Copilot", repo=repo, when=start + timedelta(weeks=3))
            )
    staged_df = stage_events(create_events_df(spark, events), get_default_rules())
    panel_df = effect.build_weekly_panel(staged_df)

    rows = records(
        effect.ai_adoption_effect(panel_df, day("2024-01-07"), day("2024-02-24"))
    )

    by_outcome = {row["outcome"]: row for row in rows}
    assert by_outcome["human_events_per_week"]["effect"] == pytest.approx(2, abs=0.2)
    assert by_outcome["human_events_per_week"]["effect_low"] > 1
    assert by_outcome["human_active_days_per_week"]["effect"] == pytest.approx(0)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_placebo_treatment_shows_no_effect(spark, snapshots, seed):
    staged_df = (
        Snapshot(spark, str(snapshots / "sf0.1")).staged().filter("NOT is_ai_agent")
    )
    is_placebo = expr(
        f"actor_type != 'Human' AND pmod(xxhash64(event_id, {seed}), 10) = 0"
    )
    panel_df = effect.build_weekly_panel(
        staged_df.withColumn("is_ai_agent", is_placebo)
    )
    for row in records(effect.ai_adoption_effect(panel_df, HISTORY_START, AS_OF)):
        assert row["matched_adopters"] > 20
        assert abs(row["effect"]) < 3 * row["std_error"], row


def test_recovers_treatment_effect_despite_repo_attrition(spark):
    """Only active repositories adopt. Half of all repositories go inactive before the adoption week, some later."""
    rng, start, events = random.Random(12), at("2024-01-07T12:00"), []
    for repo_index in range(1_200):
        repo = f"org/r{repo_index}"
        last_week = rng.choice([2, 2, 2, 3, 6, 6])
        is_adopter = last_week >= 3 and rng.random() < 0.4
        for week in range(last_week + 1):
            events += [event(repo=repo, when=start + timedelta(weeks=week))] * (
                rng.randint(1, 6) + 3 * (is_adopter and week > 3)
            )
        events += [
            event(login="Copilot", repo=repo, when=start + timedelta(weeks=3))
        ] * is_adopter
    events.append(event(login="Copilot", repo="org/too-early", when=start))
    panel_df = effect.build_weekly_panel(
        stage_events(create_events_df(spark, events), get_default_rules())
    )

    rows = records(
        effect.ai_adoption_effect(panel_df, day("2024-01-07"), day("2024-02-24"))
    )

    (estimate,) = (row for row in rows if row["outcome"] == "human_events_per_week")
    assert 1 < estimate["effect_low"] < 2 < estimate["effect_high"] < 3
    adopter_count = sum(row["actor_login"] == "Copilot" for row in events)
    assert (
        estimate["unmatched_adopters"]
        == adopter_count - estimate["matched_adopters"]
        > 0
    )
