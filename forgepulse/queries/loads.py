"""Fact table load jobs, each run in a sandbox."""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession

from forgepulse.plans import backfill, ingest, models
from forgepulse.plans.loading import LoadOptions
from forgepulse.queries.archive import SCREENED_LINES_SQL, STRICT_INSTANT_SQL
from forgepulse.queries.inputs import ARCHIVE_END, AS_OF, HISTORY_START, RUN_AT, Sandbox
from forgepulse.queries.models import MODELS_SQL
from forgepulse.session import run_concurrently

EVENT_FIELDS_SQL = "event_id, event_type, actor_login, repo_name, repo_owner, created_at, event_date, public"

STORED_ROWS_SQL = (
    "SELECT event_date AS load_date, count(*) AS stored FROM fact_events GROUP BY 1"
)

# Archive load outcome for each ``load_date`` in ``chosen``, which the enclosing query must define.
LOAD_OUTCOMES_SQL = f"""
SELECT load_date, count(line_id) FILTER (reason IS NULL) AS good_lines,
       count(*) FILTER (reason = 'malformed') AS malformed_lines,
       count(*) FILTER (reason = 'bad_timestamp') AS bad_lines,
       count(*) FILTER (reason = 'off_date') AS off_date_lines,
       CASE WHEN count(line_id) = 0 THEN 'no_files' WHEN bad_lines > 100 THEN 'too_many_bad'
            WHEN good_lines = 0 THEN 'no_rows' ELSE 'loaded' END AS status,
       coalesce(max(stored), 0) AS rows_before,
       if(status = 'loaded', good_lines, rows_before) AS rows_after,
       count(*) FILTER (reason IS NULL AND event_id <> '') AS good_ids,
       count(DISTINCT event_id) FILTER (reason IS NULL AND event_id <> '') AS distinct_good_ids
FROM chosen LEFT JOIN ({STORED_ROWS_SQL}) USING (load_date)
LEFT JOIN ({SCREENED_LINES_SQL}) ON file_date = load_date GROUP BY load_date"""

LOADABLE_LINES_SQL = f"""
SELECT * FROM ({SCREENED_LINES_SQL})
QUALIFY reason IS NULL
    AND count(*) FILTER (reason = 'bad_timestamp') OVER (PARTITION BY file_date) <= 100"""


def daily_ingest(
    spark: SparkSession, data_dir: str, execution_date: date = AS_OF
) -> DataFrame:
    """Run the daily ingest as of noon UTC on ``execution_date``; return the fact table without payloads."""
    sandbox = Sandbox(spark, data_dir)
    run_concurrently(
        spark,
        sandbox.restore_events,
        lambda: sandbox.offer_date(ingest.get_load_date(execution_date)),
    )
    options = LoadOptions(datetime.combine(execution_date, time(12), timezone.utc))
    ingest.daily_ingest(
        sandbox.warehouse, execution_date, sandbox.source, sandbox.raw, options
    )
    return sandbox.fact_table.read().drop("payload")


DAILY_INGEST_SQL = f"""
WITH loaded AS (SELECT * FROM ({LOADABLE_LINES_SQL}) WHERE file_date = DATE '{AS_OF}' - 1)
SELECT {EVENT_FIELDS_SQL}, loaded_at FROM fact_events ANTI JOIN loaded USING (event_date)
UNION ALL SELECT {EVENT_FIELDS_SQL}, TIMESTAMPTZ '{AS_OF} 12:00:00+00' FROM loaded"""


def load_transformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transformed files by date and report each date's outcome."""
    sandbox = Sandbox(spark, data_dir)
    run_concurrently(spark, sandbox.restore_events, sandbox.restore_transformed)
    return ingest.load_transformed(sandbox.warehouse).select(
        "load_date",
        "status",
        "good_rows",
        "bad_rows",
        "off_date_rows",
        "rows_before",
        "rows_after",
    )


LOAD_TRANSFORMED_SQL = rf"""
WITH judged AS (
    SELECT file_name[:10]::DATE AS load_date, event_date = file_name[:10] AS on_date,
           coalesce(event_id || event_type || actor_login || repo_name || repo_owner IS NOT NULL
               AND public IS NOT NULL AND regexp_full_match(event_date, '\d{{4}}-\d\d-\d\d')
               AND try_cast(event_date AS DATE) IS NOT NULL
               AND {STRICT_INSTANT_SQL.format(text="created_at")} IS NOT NULL
               AND {STRICT_INSTANT_SQL.format(text="loaded_at")} IS NOT NULL, false) AS sound
    FROM transformed_events),
counted AS (
    SELECT load_date, count(*) FILTER (sound AND on_date) AS good_rows,
           count(*) FILTER (NOT sound) AS bad_rows,
           count(*) FILTER (sound AND NOT on_date) AS off_date_rows
    FROM judged GROUP BY 1)
SELECT load_date,
       CASE WHEN bad_rows > 100 THEN 'too_many_bad' WHEN good_rows = 0 THEN 'no_rows'
            ELSE 'loaded' END AS status,
       good_rows, bad_rows, off_date_rows, coalesce(stored, 0) AS rows_before,
       if(status = 'loaded', good_rows, rows_before) AS rows_after
FROM counted LEFT JOIN ({STORED_ROWS_SQL}) USING (load_date)"""


def backfill_dates(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 4, 5),
    last: date = ARCHIVE_END,
) -> DataFrame:
    """Backfill a date range from the archive and report each date's outcome."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore()
    report_df = backfill.backfill(
        sandbox.warehouse, sandbox.raw, first, last, LoadOptions(RUN_AT)
    )
    count_exprs = [
        f"{kind}_rows AS {kind}_lines"
        for kind in ("good", "malformed", "bad", "off_date")
    ]
    return report_df.selectExpr(
        "load_date", "status", *count_exprs, "rows_before", "rows_after"
    )


BACKFILL_DATES_SQL = f"""
WITH chosen AS (
    SELECT unnest(generate_series(DATE '2024-04-05', DATE '{ARCHIVE_END}', INTERVAL 1 DAY))::DATE
        AS load_date)
SELECT load_date, status, good_lines, malformed_lines, bad_lines, off_date_lines,
       rows_before, rows_after
FROM ({LOAD_OUTCOMES_SQL})"""


def catch_up_missing_dates(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Find dates missing from the fact table and load those available in the archive."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore()
    options = LoadOptions(run_at)
    report_df = backfill.catch_up(
        sandbox.warehouse, sandbox.raw, start, run_at.date(), options
    )
    return report_df.select("load_date", "status", "rows_after")


CATCH_UP_MISSING_DATES_SQL = f"""
WITH chosen AS (
    SELECT unnest(generate_series(DATE '{HISTORY_START}', DATE '{ARCHIVE_END}', INTERVAL 1 DAY))::DATE
        AS load_date
    EXCEPT SELECT event_date FROM fact_events)
SELECT load_date, status, rows_after FROM ({LOAD_OUTCOMES_SQL})"""


def reload_late_files(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Reload dates with late-arriving files published after the date was last loaded."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore()
    listing_df = sandbox.dataset("archive_files")
    report_df = backfill.reload_late_files(
        sandbox.warehouse, sandbox.raw, listing_df, LoadOptions(run_at)
    )
    return report_df.select(
        "load_date",
        "last_loaded_at",
        "late_files",
        "status",
        "rows_before",
        "rows_after",
    )


RELOAD_LATE_FILES_SQL = f"""
WITH chosen AS (
    SELECT event_date AS load_date, last_loaded_at, count(*) AS late_files
    FROM (SELECT event_date, max(loaded_at) AS last_loaded_at FROM fact_events GROUP BY 1)
    JOIN archive_files ON file_name[:10] = event_date::VARCHAR AND published_at > last_loaded_at
    GROUP BY 1, 2)
SELECT chosen.*, status, rows_before, rows_after
FROM chosen JOIN ({LOAD_OUTCOMES_SQL}) USING (load_date)"""


def repair_duplicate_dates(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Reload dates with duplicate event IDs from the archive; report duplicate counts before and after."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore()
    report_df = backfill.repair_duplicate_dates(
        sandbox.warehouse, sandbox.raw, LoadOptions(run_at)
    )
    return report_df.select(
        "load_date",
        "status",
        "rows_before",
        "surplus_before",
        "rows_after",
        "surplus_after",
    )


REPAIR_DUPLICATE_DATES_SQL = f"""
WITH chosen AS (
    SELECT event_date AS load_date, count(*) - count(DISTINCT event_id) AS surplus_before
    FROM fact_events WHERE event_id <> '' GROUP BY 1 HAVING surplus_before > 0)
SELECT load_date, status, rows_before, surplus_before, rows_after,
       if(status = 'loaded', good_ids - distinct_good_ids, surplus_before) AS surplus_after
FROM chosen JOIN ({LOAD_OUTCOMES_SQL}) USING (load_date)"""


def archive_to_marts(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Build and test the marts from raw hourly files and return daily key metrics."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore_archive()
    options = LoadOptions(run_at)
    build_result = models.archive_to_marts(
        sandbox.warehouse, sandbox.raw, sandbox.rules(), options
    )
    return models.daily_key_metrics(build_result.models)


ARCHIVE_TO_MARTS_SQL = f"""
WITH fact_events AS (
    SELECT {EVENT_FIELDS_SQL}, payload, TIMESTAMPTZ '{RUN_AT}' AS loaded_at
    FROM ({LOADABLE_LINES_SQL})),
{MODELS_SQL}
SELECT event_date, count(*) AS total_events, count(*) FILTER (is_ai_agent) AS ai_events,
       round(10000 * ai_events / count(*)) / 100 AS ai_percentage,
       count(DISTINCT event_type) AS event_types, count(DISTINCT actor_login) AS unique_actors,
       count(DISTINCT actor_type) FILTER (is_ai_agent) AS agent_types,
       (SELECT count(*) FROM repo_health WHERE snapshot_date = event_date) AS repos,
       (SELECT count(*) FROM repo_health
        WHERE snapshot_date = event_date AND health_status = 'Critical') AS critical_repos
FROM stage_events GROUP BY event_date"""
