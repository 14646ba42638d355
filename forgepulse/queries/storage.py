"""Fact table storage: layout, lookups, export, upserts, deduplication and retention."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date, datetime
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from forgepulse.operators import audits, controls
from forgepulse.plans import maintenance
from forgepulse.plans.loading import LoadOptions
from forgepulse.queries.archive import SCREENED_LINES_SQL
from forgepulse.queries.inputs import AS_OF, HISTORY_START, RUN_AT, Sandbox, Snapshot
from forgepulse.queries.loads import EVENT_FIELDS_SQL
from forgepulse.schemas import PULL_REQUEST
from forgepulse.session import scratch_folder
from forgepulse.sources import ndjson

# Maps each saved lookup name to its keyword arguments for ``controls.lookup_events``.
SAVED_LOOKUPS = {
    "date_range": {"first": HISTORY_START, "last": date(2024, 1, 7)},
    "repo_actor": {
        "first": HISTORY_START,
        "last": AS_OF,
        "repo_name": "orvanta/core",
        "actor_login": "forge-runner[bot]",
    },
    "repo_type": {
        "first": date(2024, 2, 29),
        "last": date(2024, 2, 29),
        "repo_name": "orvanta/core",
        "event_type": PULL_REQUEST,
    },
}


def write_clustered_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events partitioned by date and clustered by repository, actor and type; summarize each partition."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.fact_table.replace_all(sandbox.events())
    return audits.describe_layout(sandbox.fact_table.read())


def lookup_events(
    spark: SparkSession,
    data_dir: str,
    lookups: Mapping[str, Mapping[str, Any]] = SAVED_LOOKUPS,
) -> DataFrame:
    """Run named range and point lookups against the partitioned, clustered table."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore_events()
    events_df = sandbox.fact_table.read()
    output_cols = (
        "event_id",
        "event_type",
        "actor_login",
        "repo_name",
        "created_at",
        "event_date",
    )
    result_dfs = [
        controls.lookup_events(events_df, **filters).select(
            lit(name).alias("lookup"), *output_cols
        )
        for name, filters in lookups.items()
    ]
    return reduce(DataFrame.unionByName, result_dfs)


LOOKUP_EVENTS_SQL = f"""
SELECT lookup, event_id, event_type, actor_login, repo_name, created_at, event_date FROM (
    SELECT 'date_range' AS lookup, * FROM fact_events
    WHERE event_date BETWEEN DATE '{HISTORY_START}' AND DATE '2024-01-07'
    UNION ALL SELECT 'repo_actor', * FROM fact_events
    WHERE event_date BETWEEN DATE '{HISTORY_START}' AND DATE '{AS_OF}'
      AND repo_name = 'orvanta/core' AND actor_login = 'forge-runner[bot]'
    UNION ALL SELECT 'repo_type', * FROM fact_events
    WHERE event_date = DATE '2024-02-29'
      AND repo_name = 'orvanta/core' AND event_type = 'PullRequestEvent')"""


def ndjson_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the events as gzipped NDJSON and read them back with the fixed schema."""
    export_dir = scratch_folder(spark, "export")
    ndjson.export_ndjson(Snapshot(spark, data_dir).events(), export_dir)
    return ndjson.read_ndjson(spark, export_dir)


NDJSON_ROUND_TRIP_SQL = (
    "SELECT * REPLACE (nullif(payload, 'null') AS payload) FROM fact_events"
)


def delete_dates(
    spark: SparkSession,
    data_dir: str,
    dates: Collection[date] = (date(2024, 1, 28), date(2024, 2, 21), date(2024, 3, 5)),
) -> DataFrame:
    """Delete the given date partitions and return deleted and remaining row counts per date."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore_events()
    return maintenance.delete_dates(sandbox.warehouse, dates).selectExpr(
        "event_date",
        "requested",
        "rows_before - rows_after AS rows_deleted",
        "rows_after",
    )


DELETE_DATES_SQL = """
SELECT event_date, bool_or(named) IS NOT NULL AS requested,
       if(requested, count(event_id), 0) AS rows_deleted, count(event_id) - rows_deleted AS rows_after
FROM fact_events FULL JOIN (
    SELECT unnest(['2024-01-28', '2024-02-21', '2024-03-05'])::DATE AS event_date, true AS named
) USING (event_date) GROUP BY 1"""


def expire_old_dates(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    retention_days: int = maintenance.RETENTION_DAYS,
) -> DataFrame:
    """Apply the retention policy and return each date's row counts before and after."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore_events()
    return maintenance.expire_old_dates(sandbox.warehouse, as_of, retention_days)


EXPIRE_OLD_DATES_SQL = f"""
SELECT event_date, event_date <= DATE '{AS_OF}' - 90 AS expired, count(*) AS rows_before,
       if(expired, 0, rows_before) AS rows_after
FROM fact_events GROUP BY 1"""


def upsert_events(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Upsert archive events by event key and return the updated fact table without ``payload``."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore()
    maintenance.upsert_events(
        sandbox.warehouse, sandbox.raw, options=LoadOptions(run_at)
    )
    return sandbox.fact_table.read().drop("payload")


UPSERT_EVENTS_SQL = f"""
WITH winners AS (
    SELECT * FROM ({SCREENED_LINES_SQL})
    WHERE coalesce(reason, 'off_date') = 'off_date' AND event_id <> ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY event_date, event_id
        ORDER BY (file_name[:10], try_cast(file_name[12:-9] AS INT), file_name, line_id) DESC))
SELECT {EVENT_FIELDS_SQL}, loaded_at FROM fact_events ANTI JOIN winners USING (event_date, event_id)
UNION ALL SELECT {EVENT_FIELDS_SQL}, TIMESTAMPTZ '{RUN_AT}' FROM winners"""


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the fact table by event key and return the rewritten table without ``payload``."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore_events()
    maintenance.dedupe_events(sandbox.warehouse)
    return sandbox.fact_table.read().drop("payload")


DEDUPE_EVENTS_SQL = f"""
SELECT {EVENT_FIELDS_SQL}, loaded_at FROM fact_events
QUALIFY event_id = '' OR 1 = row_number() OVER (
    PARTITION BY event_date, event_id
    ORDER BY (loaded_at, created_at, event_type, actor_login, repo_name, repo_owner, public) DESC)"""
