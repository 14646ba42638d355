"""Definitions of the tables maintained by the batch jobs."""

from forgepulse import descriptions, schemas
from forgepulse.sources import ndjson
from forgepulse.sources.warehouse import Layout, TableSpec

EVENTS = TableSpec(
    "fact_events",
    "One row per loaded copy of an event. Ids can be empty and can repeat.",
    schemas.EVENTS,
    partition_by=("event_date",),
    cluster_by=("repo_name", "actor_login", "event_type"),
    layout=Layout.RANGES,
    descriptions=descriptions.EVENTS,
)

TRANSFORMED = TableSpec(
    "transformed",
    "Flat records that await their load, by the hourly file they came from. Times are unchecked text.",
    f"file_name string, {schemas.FLAT_RECORDS}",
    partition_by=("file_name",),
    layout=Layout.AS_IS,
    file_format="json",
    options=ndjson.JSON_OPTIONS,
)

QUARANTINE = TableSpec(
    "quarantine",
    "The lines and records that the last load of their file date refused, with the reason.",
    "line_id bigint, file_name string, reason string, line_text string, file_date date",
    partition_by=("file_date",),
)

LANDING_LOG = TableSpec(
    "landing_log",
    "What became of each expected hourly file in each landing run.",
    """run_no int, file_date date, file_hour int, file_name string, status string,
    size_bytes bigint, error string""",
)

LOAD_LOG = TableSpec(
    "load_log",
    "What became of each date in each load run. A date is entered only once it is complete.",
    """run_no int, job string, load_date date, status string, good_rows bigint,
    malformed_rows bigint, bad_rows bigint, off_date_rows bigint, rows_before bigint,
    rows_after bigint""",
    layout=Layout.ONE_FILE,
)

DAILY_STATS = TableSpec(
    "daily_stats",
    "Volume, distinct counts and time-of-week split per date and event type.",
    schemas.DAILY_STATS,
    partition_by=("stats_date",),
    cluster_by=("event_type",),
    layout=Layout.ONE_FILE,
    descriptions=descriptions.DAILY_STATS,
)

REPO_HEALTH = TableSpec(
    "repo_health",
    "Activity, scores and health status per date and repository.",
    schemas.REPO_HEALTH,
    partition_by=("snapshot_date",),
    cluster_by=("repo_owner", "repo_name"),
    layout=Layout.RANGES,
    descriptions=descriptions.REPO_HEALTH,
)

AI_AGENT_STATS = TableSpec(
    "ai_agent_stats",
    "Volume, reach and event mix per date and AI coding agent.",
    schemas.AI_AGENT_STATS,
    partition_by=("stats_date",),
    cluster_by=("actor_type",),
    layout=Layout.ONE_FILE,
    descriptions=descriptions.AI_AGENT_STATS,
)

RULE_LISTS = TableSpec(
    "rule_lists",
    "Every list of actor rules that the models were built with. The latest edition is in force.",
    f"{schemas.RULES}, edition int",
    partition_by=("edition",),
    layout=Layout.ONE_FILE,
)

MART_PROGRESS = TableSpec(
    "mart_progress",
    "What each date of the fact table held when the marts were last brought up to date.",
    "event_date date, events bigint, last_loaded_at timestamp",
    layout=Layout.ONE_FILE,
)

EVENT_SAMPLE = TableSpec(
    "event_sample",
    "The last sample drawn from the fact table, for quick trials.",
    schemas.EVENTS,
    layout=Layout.AS_IS,
)

REACH_SUMMARIES = TableSpec(
    "reach_summaries",
    "A mergeable sketch of the repositories that each actor type worked in on each date.",
    "stats_date date, actor_type string, total_events bigint, repo_sketch binary",
    partition_by=("stats_date",),
    layout=Layout.ONE_FILE,
)
