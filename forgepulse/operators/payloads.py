"""Analyses of the JSON payloads. Each filters by event type first and parses a payload once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    struct,
    try_divide,
    try_variant_get,
    unix_micros,
    when,
)

from forgepulse import schemas
from forgepulse.functions.documents import (
    with_pushdown_barrier,
    json_type,
    parse_variant,
    get_typed_value,
)
from forgepulse.operators.actors import HUMAN, ActorRules
from forgepulse.operators.ordering import exact_median
from forgepulse.operators.staging import filter_identified_events
from forgepulse.session import cut_lineage

MICROSECONDS_PER_HOUR = 3_600_000_000

# JSON path to the pull request number for each review event type.
REVIEW_NUMBER_PATHS = {
    "PullRequestReviewEvent": "$.pull_request.number",
    schemas.COMMENT: "$.issue.number",
}
REVIEWER_TYPES = ("human", "ai", "bot")


def parse_payloads(events: DataFrame, *event_types: str) -> DataFrame:
    """Filter to identified events of the given types and parse each payload into ``document``."""
    filtered = filter_identified_events(events).filter(
        col("event_type").isin(*event_types)
    )
    return filtered.withColumn(
        "document", with_pushdown_barrier(parse_variant(col("payload")))
    )


def payload_key_profile(events: DataFrame) -> DataFrame:
    """Profile the top-level payload keys of each event type: JSON type, frequency and date range."""
    events = filter_identified_events(events)
    payload_map = parse_variant(col("payload")).try_cast("map<string, variant>")
    return (
        events.select(
            "event_type",
            "event_date",
            explode(payload_map).alias("payload_key", "value"),
        )
        .groupBy(
            "event_type", "payload_key", json_type(col("value")).alias("value_type")
        )
        .agg(
            count("*").alias("events"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
        .join(events.groupBy("event_type").count(), "event_type")
        .withColumn("coverage", col("events") / col("count"))
        .drop("count")
    )


def extract_pull_requests(events: DataFrame) -> DataFrame:
    """Return one row per opened pull request, with its author and first close at or after opening.

    ``merged`` is true if any close event at that timestamp is a merge; ``closed_at`` is null while open.
    """
    pr_keys = ["repo_name", "number"]
    document = col("document")
    pr_actions = cut_lineage(
        parse_payloads(events.filter("repo_name != ''"), schemas.PULL_REQUEST)
        .withColumns(
            {
                "number": get_typed_value(document, "$.number", "bigint"),
                "action": get_typed_value(document, "$.action", "string"),
                "merged": get_typed_value(
                    document, "$.pull_request.merged", "boolean"
                ).eqNullSafe(True),
            }
        )
        .filter("number IS NOT NULL AND action IN ('opened', 'closed')")
        .groupBy(*pr_keys, "action", "created_at")
        .agg(F.min("actor_login").alias("actor_login"), F.max("merged").alias("merged"))
    )
    first_opens = cut_lineage(
        pr_actions.filter("action = 'opened'")
        .groupBy(pr_keys)
        .agg(F.min(struct("created_at", "actor_login")).alias("first"))
        .select(
            *pr_keys, "first.actor_login", col("first.created_at").alias("opened_at")
        )
    )
    first_closes = (
        pr_actions.filter("action = 'closed'")
        .join(first_opens.select(*pr_keys, "opened_at"), pr_keys)
        .filter("created_at >= opened_at")
        .groupBy(pr_keys)
        .agg(
            F.min("created_at").alias("closed_at"),
            min_by("merged", "created_at").alias("merged"),
        )
    )
    return first_opens.join(first_closes, pr_keys, "left")


def _classify_pr_openers(
    events: DataFrame, rules: ActorRules, opened: Column | None
) -> DataFrame:
    prs = rules.classify(extract_pull_requests(events))
    return cut_lineage(prs if opened is None else prs.filter(opened))


def pull_request_outcomes(
    events: DataFrame, rules: ActorRules, opened: Column | None = None
) -> DataFrame:
    """Compute pull request counts, merge rate and median time to close by the author's actor type.

    ``opened`` is an optional predicate on ``opened_at`` that filters the pull requests.
    """
    time_to_close = unix_micros("closed_at") - unix_micros("opened_at")
    prs = _classify_pr_openers(events, rules, opened).withColumn(
        "time_to_close", time_to_close
    )
    closed_count = count("time_to_close")
    merged_count = count_if("merged")
    counts = prs.groupBy("actor_type").agg(
        count("*").alias("opened_prs"),
        closed_count.alias("closed_prs"),
        merged_count.alias("merged_prs"),
        try_divide(merged_count, closed_count).alias("merge_rate"),
    )
    medians = exact_median(
        prs, "actor_type", "time_to_close", ["repo_name", "number"]
    ).select(
        "actor_type",
        (col("median") / MICROSECONDS_PER_HOUR).alias("median_hours_to_close"),
    )
    return counts.join(medians, "actor_type", "left")


def _extract_reviews(events: DataFrame, rules: ActorRules) -> DataFrame:
    """Return distinct reviews and comments per pull request or issue, with the ``reviewer`` type."""
    number_exprs = [
        when(
            col("event_type") == event_type,
            get_typed_value(col("document"), path, "bigint"),
        )
        for event_type, path in REVIEW_NUMBER_PATHS.items()
    ]
    reviewer_type = (
        when(col("is_ai_agent"), "ai")
        .when(col("actor_type") == HUMAN, "human")
        .otherwise("bot")
    )
    return (
        rules.classify(
            parse_payloads(events.filter("actor_login != ''"), *REVIEW_NUMBER_PATHS)
        )
        .withColumns({"number": coalesce(*number_exprs), "reviewer": reviewer_type})
        .filter("number IS NOT NULL")
        .selectExpr(
            "repo_name",
            "number",
            "reviewer",
            "actor_login AS reviewer_login",
            "created_at",
        )
        .distinct()
    )


def pull_request_reviews(
    events: DataFrame, rules: ActorRules, opened: Column | None = None
) -> DataFrame:
    """Report review coverage, median time to first review and unreviewed merges by actor and reviewer type.

    A review counts if someone other than the author submitted it while the pull request was open.
    See :func:`pull_request_outcomes` for ``opened``.
    """
    pr_keys = ["repo_name", "number"]
    group_key = struct("actor_type", "reviewer").alias("pairing")
    prs = _classify_pr_openers(events, rules, opened)
    first_reviews = cut_lineage(
        cut_lineage(_extract_reviews(events, rules))
        .join(prs, pr_keys)
        .filter(
            "reviewer_login != actor_login AND created_at BETWEEN opened_at AND nvl(closed_at, created_at)"
        )
        .groupBy(*pr_keys, group_key, "merged")
        .agg(F.min(unix_micros("created_at") - unix_micros("opened_at")).alias("wait"))
    )
    review_stats = (
        first_reviews.groupBy("pairing")
        .agg(
            count("*").alias("reviewed_prs"),
            count_if("merged").alias("merged_reviewed"),
        )
        .join(exact_median(first_reviews, "pairing", "wait", pr_keys), "pairing")
    )
    return (
        prs.groupBy("actor_type")
        .agg(count("*").alias("opened_prs"), count_if("merged").alias("merged_prs"))
        .withColumn("reviewer", explode(lit(list(REVIEWER_TYPES))))
        .select("*", group_key)
        .join(review_stats, "pairing", "left")
        .selectExpr(
            "actor_type",
            "reviewer",
            "opened_prs",
            "merged_prs",
            "nvl(reviewed_prs, 0) AS reviewed_prs",
            "merged_prs - nvl(merged_reviewed, 0) AS merged_unreviewed_prs",
            f"median / {MICROSECONDS_PER_HOUR} AS median_hours_to_review",
        )
    )


def extract_push_commits(events: DataFrame) -> DataFrame:
    """Explode push events into one row per commit, with its ``sha``, ``author`` and pusher."""
    commit = col("commit")
    return (
        parse_payloads(events, schemas.PUSH)
        .withColumn(
            "commit",
            explode(try_variant_get("document", "$.commits", "array<variant>")),
        )
        .select(
            "event_date",
            "repo_name",
            "actor_login",
            get_typed_value(commit, "$.sha", "string").alias("sha"),
            get_typed_value(commit, "$.author.name", "string").alias("author"),
        )
        .filter("sha != ''")
    )


def ai_authored_commits(events: DataFrame, rules: ActorRules) -> DataFrame:
    """Count the commits authored or pushed by AI agents per date.

    Event-level metrics miss commits that were authored by an agent but pushed by someone else.
    """
    commits = extract_push_commits(events)
    for actor_col, flag_col in (("author", "by_ai"), ("actor_login", "via_ai")):
        commits = rules.classify(commits, actor_col).withColumnRenamed(
            "is_ai_agent", flag_col
        )
    return (
        commits.groupBy("event_date", "repo_name", "sha")
        .agg(F.max("by_ai").alias("by_ai"), F.max("via_ai").alias("via_ai"))
        .groupBy("event_date")
        .agg(
            count("*").alias("commits"),
            count_if("by_ai").alias("ai_authored"),
            count_if("via_ai").alias("ai_pushed"),
            count_if(col("by_ai") & ~col("via_ai")).alias("ai_authored_only"),
        )
        .withColumn("ai_authored_share", col("ai_authored") / col("commits"))
    )


def forks(events: DataFrame) -> DataFrame:
    """Return each ``fork_name`` with the ``parent_name`` and ``forked_at`` of its earliest fork event."""
    fork_name = get_typed_value(col("document"), "$.forkee.full_name", "string")
    return (
        parse_payloads(events.filter("repo_name != ''"), schemas.FORK)
        .withColumn("fork_name", fork_name)
        .filter("fork_name NOT IN ('', repo_name)")
        .groupBy("fork_name")
        .agg(F.min(struct("created_at", "repo_name")).alias("first"))
        .selectExpr(
            "fork_name",
            "first.repo_name AS parent_name",
            "first.created_at AS forked_at",
        )
    )
