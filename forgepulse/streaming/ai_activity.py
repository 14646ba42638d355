"""Streaming jobs that track AI agent activity. Each takes a stream of staged events."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    posexplode,
    row_number,
    struct,
    window,
)

from forgepulse.functions.calendar import month_start, utc_date
from forgepulse.operators import marts
from forgepulse.operators.dedupe import greatest_per_key
from forgepulse.operators.staging import filter_ai_events
from forgepulse.plans import tables
from forgepulse.session import cached
from forgepulse.sources.warehouse import Layout, TableSpec, Warehouse
from forgepulse.streaming.batches import BatchTable, latest_query, per_batch
from forgepulse.streaming.jobs import StreamJob

HOURLY_AI_SHARE = TableSpec(
    "hourly_ai_share",
    "The share of events from AI coding agents in each UTC hour.",
    """window_start timestamp, total_events bigint, ai_events bigint, human_events bigint,
    ai_share double, window_month date""",
    partition_by=("window_month",),
    cluster_by=("window_start",),
    layout=Layout.ONE_FILE,
)

TRENDING_REPOS = TableSpec(
    "trending_repos",
    "The repositories with the most AI events in each sliding 24-hour window.",
    "window_start timestamp, repo_name string, rank_no int, ai_events bigint, window_month date",
    partition_by=("window_month",),
    cluster_by=("window_start", "rank_no"),
    layout=Layout.ONE_FILE,
)

HOURLY_CHANGES = TableSpec(
    "hourly_ai_share_changes",
    "The hours that the last batch changed.",
    HOURLY_AI_SHARE.schema,
    layout=Layout.AS_IS,
)

AI_TOUCH_ENTRIES = per_batch(
    TableSpec(
        "ai_touch_entries",
        "The entries behind the view ai_touch_register. Of those with one key, that with most events holds.",
        """repo_name string, actor_type string, first_seen_at timestamp, last_seen_at timestamp,
        first_login string, events bigint""",
        cluster_by=("repo_name",),
    )
)

AGENT_TOTALS = per_batch(
    TableSpec(
        "streamed_agent_totals",
        "What each batch adds to the figures of the agent mart.",
        """actor_type string, total_events bigint, unique_agents bigint, repos_touched bigint,
        push_events bigint, pr_events bigint, comment_events bigint, star_events bigint,
        fork_events bigint, summed_hours bigint, stats_date date""",
        partition_by=("stats_date",),
    )
)

AGENT_STATS = replace(tables.AI_AGENT_STATS, name="streamed_agent_stats")


def _flatten_window_column(windowed: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with ``window_start`` and the ``window_month`` partition column."""
    start = col("window.start")
    window_cols = {"window_start": start, "window_month": month_start(utc_date(start))}
    return windowed.withColumns(window_cols).drop("window")


def hourly_ai_share(warehouse: Warehouse, staged: DataFrame) -> StreamJob:
    """Maintain the AI share of events per UTC hour, updating hours that receive late events.

    Totals are cumulative, so replays are idempotent. They are written to a staging table first, or the upsert
    would rerun the stateful aggregation on every read. A monthly partition has at most 744 rows to rewrite.
    """
    target_table = warehouse.table(HOURLY_AI_SHARE)
    changes_table = warehouse.table(HOURLY_CHANGES)
    total_events = count("*")
    ai_events = count_if("is_ai_agent")
    hourly_totals = (
        staged.groupBy(window("created_at", "1 hour"))
        .agg(
            total_events.alias("total_events"),
            ai_events.alias("ai_events"),
            (total_events - ai_events).alias("human_events"),
            (ai_events / total_events).alias("ai_share"),
        )
        .transform(_flatten_window_column)
    )

    def apply_batch(batch_df: DataFrame, _batch_id: int) -> None:
        changes_table.replace_all(batch_df)
        target_table.upsert(changes_table.read(), ["window_start"])

    return StreamJob(hourly_totals, apply_batch, target_table)


def first_ai_touch(warehouse: Warehouse, staged: DataFrame) -> StreamJob:
    """Track when each agent was first and last seen in each repository, by event time.

    Each batch appends its changed rows, and the ``ai_touch_register`` view returns the latest row per key.
    """
    key = ["repo_name", "actor_type"]
    table = BatchTable(
        warehouse,
        AI_TOUCH_ENTRIES,
        partial(greatest_per_key, key=key, precedence=["events"]),
    )
    view_sql = latest_query(table, table.read().columns, key, "events")
    warehouse.publish_view(
        "ai_touch_register",
        "When each agent first and last worked in each repository.",
        view_sql,
    )
    first_event = F.min(struct("created_at", "actor_login"))
    entries = (
        filter_ai_events(staged)
        .filter("is_valid_repo")
        .groupBy(key)
        .agg(
            first_event.created_at.alias("first_seen_at"),
            F.max("created_at").alias("last_seen_at"),
            first_event.actor_login.alias("first_login"),
            count("*").alias("events"),
        )
    )
    return StreamJob(entries, table.add, table)


def trending_repos(warehouse: Warehouse, staged: DataFrame, k: int = 20) -> StreamJob:
    """Maintain the top ``k`` repositories by AI event count in 24-hour windows sliding every 6 hours.

    Counts only increase, so a window's new top ``k`` can be computed from its previous top ``k`` and
    the counts updated in the batch. Counts for other repositories are never read.
    """
    table = warehouse.table(TRENDING_REPOS)
    counts = (
        filter_ai_events(staged)
        .groupBy(window("created_at", "24 hours", "6 hours"), "repo_name")
        .agg(count("*").alias("ai_events"))
        .transform(_flatten_window_column)
    )
    rank_window = Window.partitionBy("window_start").orderBy(
        desc("ai_events"), "repo_name"
    )

    def apply_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df) as updated_counts:
            table.replace_partitions(
                table.read(table.partitions_of(updated_counts))
                .drop("rank_no")
                .unionByName(updated_counts)
                .groupBy("window_month", "window_start", "repo_name")
                .agg(F.max("ai_events").alias("ai_events"))
                .withColumn("rank_no", row_number().over(rank_window))
                .filter(col("rank_no") <= k)
            )

    return StreamJob(counts, apply_batch, table)


def _sum_per_agent(additions: DataFrame) -> DataFrame:
    metric_cols = [*marts.agent_measures(), *marts.AGENT_DISTINCT_COUNTS]
    return additions.groupBy("stats_date", "actor_type").agg(
        *[F.sum(name).alias(name) for name in metric_cols]
    )


def agent_stats(warehouse: Warehouse, staged: DataFrame) -> StreamJob:
    """Maintain the AI agent mart, with exact distinct counts across all batches.

    Stateful deduplication emits each account and repository once per date and agent. Counting only
    first occurrences makes the distinct counts additive across batches, like the other metrics.
    """
    totals = BatchTable(warehouse, AGENT_TOTALS, _sum_per_agent)
    mart = warehouse.table(AGENT_STATS)
    events = filter_ai_events(staged).withColumnRenamed("event_date", "stats_date")
    key = ["stats_date", "actor_type"]
    measures = marts.agent_measures()
    exploded_values = posexplode(array(*marts.AGENT_DISTINCT_COUNTS.values())).alias(
        "kind", "member"
    )
    indicators = [
        (col("kind") == i).cast("int").alias(name)
        for i, name in enumerate(marts.AGENT_DISTINCT_COUNTS)
    ]
    distinct_deltas = (
        events.select(*key, exploded_values).dropDuplicates().select(*key, *indicators)
    )
    measure_deltas = events.withColumns(measures).select(*key, *measures)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        if dates := totals.add(_sum_per_agent(batch_df), batch_id):
            mart.replace_partitions(marts.finalize_agent_stats(totals.read(dates)))

    return StreamJob(
        measure_deltas.unionByName(distinct_deltas, allowMissingColumns=True),
        apply_batch,
        mart,
    )
