"""Build, refresh and test the models: the staging view, three mart tables and the timeline view."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from forgepulse import descriptions
from forgepulse.functions.numbers import total
from forgepulse.operators import marts
from forgepulse.operators.actors import (
    ACTOR_TYPES,
    ActorRules,
    load_rules,
    get_default_rules,
)
from forgepulse.operators.checks import (
    AcceptedRange,
    AcceptedValues,
    NotNull,
    run_checks,
)
from forgepulse.operators.staging import stage_events, build_staging_query
from forgepulse.plans import tables
from forgepulse.plans.loading import LoadOptions, LoadRun
from forgepulse.schemas import HEALTH_STATUSES
from forgepulse.session import cut_lineage, run_concurrently, temporary_steps
from forgepulse.sources.archive import bytes_per_date, find_files
from forgepulse.sources.warehouse import TableSpec, Warehouse

log = logging.getLogger(__name__)

Models = Mapping[str, DataFrame]

# Each mart table with the function that computes it from the staged events.
MART_TABLES: tuple[tuple[TableSpec, Callable[[DataFrame], DataFrame]], ...] = (
    (tables.DAILY_STATS, marts.daily_stats),
    (tables.REPO_HEALTH, marts.repo_health),
    (tables.AI_AGENT_STATS, marts.ai_agent_stats),
)


def _not_null(*columns: str) -> list[NotNull]:
    return [NotNull(column) for column in columns]


MODEL_CHECKS = {
    "fact_events": _not_null("event_id", "created_at"),
    "stage_events": _not_null(
        "event_id", "event_type", "actor_login", "repo_name", "created_at", "event_date"
    ),
    "daily_stats": [
        *_not_null("stats_date", "event_type", "total_events", "unique_actors"),
        AcceptedRange("business_hours_ratio", 0, 1),
        AcceptedRange("weekend_ratio", 0, 1),
    ],
    "repo_health": [
        *_not_null("snapshot_date", "repo_owner", "repo_name", "repo_full_name"),
        AcceptedRange("overall_health_score", 0, 100),
        AcceptedValues("health_status", HEALTH_STATUSES),
    ],
    "ai_agent_stats": [
        *_not_null("stats_date", "actor_type", "total_events", "unique_agents"),
        AcceptedRange("push_ratio", 0, 1),
        AcceptedRange("pr_ratio", 0, 1),
        AcceptedValues("actor_type", ACTOR_TYPES),
    ],
    "ai_ratio_timeline": [
        *_not_null("event_date", "total_events", "ai_events", "human_events"),
        AcceptedRange("ai_percentage", 0, 100),
    ],
}


@dataclass(frozen=True)
class ModelCheckResults:
    """The models keyed by name, their data quality check results, and whether all checks passed."""

    models: Models
    results: DataFrame
    passed: bool


def define_models(events: DataFrame, rules: ActorRules) -> Models:
    """Return the fact table and the five models keyed by name, without materializing them."""
    staged = stage_events(events, rules)
    return {
        "fact_events": events,
        "stage_events": staged,
        **{spec.name: build_mart(staged) for spec, build_mart in MART_TABLES},
        "ai_ratio_timeline": marts.ai_ratio_timeline(staged),
    }


def _get_latest_rules_version(warehouse: Warehouse) -> int:
    return max(map(int, warehouse.table(tables.RULE_LISTS).partitions()), default=0)


def get_active_rules(warehouse: Warehouse) -> ActorRules:
    """Return the rules the models were last published with, or the defaults before the first build."""
    version = _get_latest_rules_version(warehouse)
    return (
        load_rules(warehouse.table(tables.RULE_LISTS).read([version]))
        if version
        else get_default_rules()
    )


def is_published(warehouse: Warehouse) -> bool:
    """Return whether the views have been published."""
    return _get_latest_rules_version(warehouse) > 0


def publish_views(warehouse: Warehouse, rules: ActorRules) -> None:
    """Register the staging and timeline views in the catalog and record ``rules`` as the active rules.

    The views are not materialized, so they reflect later loads immediately.
    """
    warehouse.publish_view(
        "stage_events",
        "The events that have an id, with parsed names, calendar fields and the actor's class.",
        build_staging_query(warehouse.table(tables.EVENTS).name, rules),
        descriptions.STAGE_EVENTS,
    )
    warehouse.publish_view(
        "ai_ratio_timeline",
        "Each date's share of events from AI coding agents.",
        marts.timeline_query(f"{warehouse.database}.stage_events"),
        descriptions.AI_RATIO_TIMELINE,
    )
    version = _get_latest_rules_version(warehouse)
    rules_table = warehouse.table(tables.RULE_LISTS)
    if not version or rules.rules != get_active_rules(warehouse).rules:
        rules_table.replace_partitions(
            rules.as_table(warehouse.spark).withColumn("edition", lit(version + 1))
        )
        rules_table.add_leaves([(str(version + 1),)])


def read_models(warehouse: Warehouse) -> Models:
    """Read the fact table and the five published models, keyed by name."""
    return {
        "fact_events": warehouse.table(tables.EVENTS).read(),
        "stage_events": warehouse.read("stage_events"),
        **{spec.name: warehouse.table(spec).read() for spec, _ in MART_TABLES},
        "ai_ratio_timeline": warehouse.read("ai_ratio_timeline"),
    }


def check_models(warehouse: Warehouse, models: Models) -> ModelCheckResults:
    """Run all data quality checks, write the results to ``model_checks`` and log the outcome."""
    results = warehouse.publish_report("model_checks", run_checks(models, MODEL_CHECKS))
    failures = results.filter("NOT passed").collect()
    for row in failures:
        log.error(
            "%s fails on %d rows of %s.%s.",
            row.check_name,
            row.failing_rows,
            row.model,
            row.column_name,
        )
    log.info("The model checks %s.", "failed" if failures else "passed")
    return ModelCheckResults(models, results, passed=not failures)


def _get_load_state(events: DataFrame) -> DataFrame:
    """Return the row count and latest load time per date. Any load, merge or deduplication changes them.

    Only the load timestamps are scanned, and they are repetitive enough to compress very well.
    """
    aggregations = count("*").alias("events"), F.max("loaded_at").alias(
        "last_loaded_at"
    )
    return cut_lineage(events.groupBy("event_date").agg(*aggregations))


def _write_marts(
    warehouse: Warehouse, staged: DataFrame, dates: Collection[date] | None
) -> None:
    """Overwrite the ``dates`` partitions of the three mart tables, or all partitions if ``None``."""
    write_tasks = []
    for spec, build_mart in MART_TABLES:
        table = warehouse.table(spec)
        target_partitions = table.partitions() if dates is None else dates
        write_tasks.append(
            partial(table.replace_partitions, build_mart(staged), target_partitions)
        )
    run_concurrently(warehouse.spark, *write_tasks)


@temporary_steps()
def publish_models(warehouse: Warehouse, rules: ActorRules) -> None:
    """Run a full refresh of every model from the fact table."""
    events = warehouse.table(tables.EVENTS).read()
    load_state = _get_load_state(events)
    _write_marts(warehouse, stage_events(events, rules), dates=None)
    warehouse.table(tables.MART_PROGRESS).replace_all(load_state)
    publish_views(warehouse, rules)


def build_models(warehouse: Warehouse, rules: ActorRules) -> ModelCheckResults:
    """Publish the models and run their data quality checks."""
    publish_models(warehouse, rules)
    return check_models(warehouse, read_models(warehouse))


@temporary_steps()
def refresh_marts(
    warehouse: Warehouse,
    events: DataFrame,
    rules: ActorRules,
    loaded_before: datetime | None = None,
) -> list[date]:
    """Incrementally rebuild the dates that changed since the last build or refresh, and return them.

    Every mart row depends on a single date, so the result matches a full refresh. The load state
    is saved only after all marts are written, so an interrupted refresh is safe to rerun.
    Rows loaded at or after ``loaded_before`` are deferred to a later refresh. To apply new rules,
    see ``rule_changes``.
    """
    if loaded_before is not None:
        events = events.filter(col("loaded_at") < loaded_before)
    progress_table = warehouse.table(tables.MART_PROGRESS)
    load_state = _get_load_state(events)
    changed_rows = set(load_state.collect()) ^ set(progress_table.read().collect())
    dates = sorted({row.event_date for row in changed_rows})
    if dates:
        affected_events = events.filter(col("event_date").isin(dates))
        _write_marts(warehouse, stage_events(affected_events, rules), dates)
        progress_table.replace_all(load_state)
    return dates


def archive_to_marts(
    warehouse: Warehouse,
    raw: str,
    rules: ActorRules,
    options: LoadOptions | None = None,
) -> ModelCheckResults:
    """Load every date with files in the ``raw`` directory, then build and test the models."""
    files = find_files(warehouse.spark, raw)
    LoadRun(warehouse, "archive_to_marts", options).load_files(
        files, bytes_per_date(files)
    )
    return build_models(warehouse, rules)


def describe_models(models: Models) -> DataFrame:
    """Summarize each model's row count, date range and event count to verify that a build is complete."""

    def describe_model(name: str, materialization: str, date_col: str) -> DataFrame:
        model = models[name]
        event_count = (
            total("total_events") if "total_events" in model.columns else count("*")
        )
        return model.agg(
            lit(name).alias("model"),
            lit(materialization).alias("materialized"),
            count("*").alias("row_count"),
            count_distinct(date_col).alias("date_count"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
            event_count.alias("event_count"),
        )

    view_stats = [
        describe_model(name, "view", "event_date")
        for name in ("stage_events", "ai_ratio_timeline")
    ]
    table_stats = [
        describe_model(spec.name, "table", spec.partition_by[0])
        for spec, _ in MART_TABLES
    ]
    return reduce(DataFrame.unionByName, view_stats + table_stats)


def describe_catalog(spark: SparkSession) -> DataFrame:
    """Return metadata, row counts and null counts for each model column in the session's current database."""

    def describe_columns(model_name: str) -> DataFrame:
        column_stats = [
            struct(
                lit(model_name).alias("model"),
                lit(field.name).alias("column_name"),
                lit(field.dataType.simpleString()).alias("data_type"),
                lit("view" if model_name in view_names else "table").alias(
                    "materialized"
                ),
                lit(field.metadata.get("comment")).cast("string").alias("description"),
                count("*").alias("row_count"),
                count_if(isnull(field.name)).alias("null_rows"),
            )
            for field in spark.table(model_name).schema
        ]
        return (
            spark.table(model_name)
            .agg(array(*column_stats).alias("columns"))
            .select(inline("columns"))
        )

    view_names = {row.viewName for row in spark.sql("SHOW VIEWS").collect()}
    return reduce(DataFrame.unionByName, map(describe_columns, MODEL_CHECKS))


def describe_mart_dates(warehouse: Warehouse) -> DataFrame:
    """Return control totals per mart table and date: rows, events and the sum of a distinct count."""
    distinct_count_columns = (
        (tables.DAILY_STATS, "unique_actors"),
        (tables.REPO_HEALTH, "total_contributor_activity"),
        (tables.AI_AGENT_STATS, "repos_touched"),
    )
    mart_totals = [
        warehouse.table(spec)
        .read()
        .groupBy(
            lit(spec.name).alias("mart"), col(spec.partition_by[0]).alias("mart_date")
        )
        .agg(
            count("*").alias("row_count"),
            F.sum("total_events").alias("event_count"),
            F.sum(column).alias("distinct_sum"),
        )
        for spec, column in distinct_count_columns
    ]
    return reduce(DataFrame.unionByName, mart_totals)


def daily_key_metrics(models: Models) -> DataFrame:
    """Return one row per date with the key metrics from all four marts."""
    event_date = col("stats_date").alias("event_date")
    daily_metrics = (
        models["ai_ratio_timeline"].select(
            "event_date", "total_events", "ai_events", "ai_percentage"
        ),
        models["daily_stats"]
        .groupBy(event_date)
        .agg(
            count("*").alias("event_types"),
            F.max("total_unique_actors").alias("unique_actors"),
        ),
        models["ai_agent_stats"]
        .groupBy(event_date)
        .agg(count("*").alias("agent_types")),
        models["repo_health"]
        .groupBy(col("snapshot_date").alias("event_date"))
        .agg(
            count("*").alias("repos"),
            count_if(col("health_status") == "Critical").alias("critical_repos"),
        ),
    )
    return reduce(
        lambda left, right: left.join(right, "event_date", "left"), daily_metrics
    ).fillna(0)
