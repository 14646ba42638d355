"""Refresh the tables behind the two dashboards for a given set of filter values."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from forgepulse.functions.numbers import total
from forgepulse.operators import activity_reports, ai_reports, marts
from forgepulse.operators.controls import FilterValues, apply_filters, filter_date_range
from forgepulse.operators.staging import filter_ai_events
from forgepulse.session import cut_lineage, release_checkpoints, run_concurrently
from forgepulse.sources.warehouse import Warehouse

Tiles = Mapping[str, DataFrame]

_HOURLY_SUM_EXPR = " + ".join(f"hour_{hour}" for hour in range(24))

# SQL expression for the event count of each tile row. Tiles that show only rates have no entry.
TILE_EVENT_COUNT_EXPRS = {
    "ai_scorecards": "ai_events",
    "agent_distribution": "total_events",
    "agent_timeline": "total_events",
    "top_ai_repos": "ai_events",
    "ai_ratio_gauge": "ai_events",
    "agent_event_mix": "events",
    "agent_hour_heatmap": _HOURLY_SUM_EXPR,
    "event_type_distribution": "total_events",
    "top_repos": "total_events",
    "top_contributors": "total_events",
    "daily_trend": "total_events",
    "weekday_hour_heatmap": _HOURLY_SUM_EXPR,
    "weekday_vs_weekend": "weekday_events + weekend_events",
}


def _materialize_shared(
    warehouse: Warehouse, *shared_dfs: DataFrame
) -> list[DataFrame]:
    return run_concurrently(
        warehouse.spark, *[partial(cut_lineage, df) for df in shared_dfs]
    )


def _publish_tiles(
    warehouse: Warehouse, tiles: Tiles, shared_dfs: list[DataFrame]
) -> Tiles:
    writes = [
        partial(warehouse.publish_report, f"tile_{name}", df)
        for name, df in tiles.items()
    ]
    published = dict(
        zip(tiles, run_concurrently(warehouse.spark, *writes), strict=True)
    )
    release_checkpoints(*shared_dfs)
    return published


def refresh_ai_dashboard(
    warehouse: Warehouse,
    staged: DataFrame,
    first: date | None = None,
    last: date | None = None,
    *,
    actor_types: FilterValues = None,
    repos: FilterValues = None,
    event_types: FilterValues = None,
) -> Tiles:
    """Overwrite and return the eight ``tile_*`` tables of the AI agent dashboard.

    The materialized marts are too coarse-grained for the repository and event type filters, and two
    tiles need event-level data anyway. Events are therefore scanned twice in total: once for the
    timeline and once for the AI events.
    """
    events = apply_filters(
        filter_date_range(staged, "event_date", first, last),
        actor_type=actor_types,
        repo_name=repos,
        event_type=event_types,
    )
    columns = (
        "event_date",
        "event_hour",
        "event_type",
        "actor_login",
        "actor_type",
        "is_ai_agent",
        "repo_name",
    )
    ai_events, timeline = shared_dfs = _materialize_shared(
        warehouse,
        filter_ai_events(events).select(*columns),
        marts.ai_ratio_timeline(events),
    )
    agent_stats = cut_lineage(marts.ai_agent_stats(ai_events))
    daily_totals = timeline.withColumnRenamed("event_date", "stats_date")
    tiles = {
        "ai_scorecards": ai_reports.ai_scorecards(
            ai_reports.union_marts(agent_stats, daily_totals)
        ),
        "agent_distribution": ai_reports.agent_distribution(agent_stats),
        "agent_timeline": ai_reports.agent_timeline(agent_stats),
        "top_ai_repos": ai_reports.top_ai_repos(ai_events),
        "ai_adoption": ai_reports.ai_adoption(timeline),
        "ai_ratio_gauge": ai_reports.ai_ratio_gauge(timeline),
        "agent_event_mix": ai_reports.agent_event_mix(agent_stats),
        "agent_hour_heatmap": ai_reports.agent_hour_heatmap(ai_events),
    }
    return _publish_tiles(warehouse, tiles, [*shared_dfs, agent_stats])


def refresh_activity_dashboard(
    warehouse: Warehouse,
    cleaned: DataFrame,
    repo_health: DataFrame,
    first: date | None = None,
    last: date | None = None,
    *,
    event_types: FilterValues = None,
    owners: FilterValues = None,
    statuses: FilterValues = None,
) -> Tiles:
    """Overwrite and return the seven ``tile_*`` tables of the activity overview.

    The date and owner filters apply to every tile. The event type filter applies only to tiles that
    count events, since health is scored across all types. The status filter applies only to tiles
    built from the health mart.
    """
    events = apply_filters(
        filter_date_range(cleaned, "event_date", first, last),
        event_type=event_types,
        repo_owner_parsed=owners,
    )
    repo_snapshots = apply_filters(
        filter_date_range(repo_health, "snapshot_date", first, last),
        repo_owner=owners,
        health_status=statuses,
    )
    by_type, health = shared_dfs = _materialize_shared(
        warehouse,
        marts.daily_by_type(events).select(
            "stats_date",
            "event_type",
            "total_events",
            "weekday_events",
            "weekend_events",
        ),
        repo_snapshots.select(
            "snapshot_date",
            "repo_full_name",
            "total_events",
            "overall_health_score",
            "health_status",
        ),
    )
    tiles = {
        "event_type_distribution": activity_reports.event_type_distribution(by_type),
        "top_repos": activity_reports.top_repos(health),
        "top_contributors": activity_reports.top_contributors(events),
        "daily_trend": activity_reports.daily_trend(by_type),
        "weekday_hour_heatmap": activity_reports.weekday_hour_heatmap(events),
        "weekday_vs_weekend": activity_reports.weekday_vs_weekend(by_type),
        "health_trend": activity_reports.health_trend(health),
    }
    return _publish_tiles(warehouse, tiles, shared_dfs)


def describe_tiles(tiles: Tiles) -> DataFrame:
    """Return each tile's row count and event count, for cross-checking tiles."""

    def describe_tile(name: str) -> DataFrame:
        event_count = (
            total(expr(TILE_EVENT_COUNT_EXPRS[name]))
            if name in TILE_EVENT_COUNT_EXPRS
            else lit(None)
        )
        return tiles[name].agg(
            lit(name).alias("tile"),
            count("*").alias("row_count"),
            event_count.cast("bigint").alias("event_count"),
        )

    return reduce(DataFrame.unionByName, map(describe_tile, tiles))
