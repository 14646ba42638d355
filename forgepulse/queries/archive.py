"""Queries that land, inventory, validate and flatten the raw hourly archive files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from forgepulse.functions.calendar import parse_timestamp
from forgepulse.operators import audits, flatten
from forgepulse.plans import ingest
from forgepulse.plans.loading import LoadOptions
from forgepulse.queries.inputs import (
    ARCHIVE_END,
    ARCHIVE_START,
    RUN_AT,
    Sandbox,
    Snapshot,
)
from forgepulse.sources.archive import list_archive, read_archive

ARCHIVE_DATES_SQL = f"""
SELECT unnest(generate_series(DATE '{ARCHIVE_START}', DATE '{ARCHIVE_END}', INTERVAL 1 DAY))::DATE
    AS file_date"""

EXPECTED_HOURS_SQL = (
    f"SELECT file_date, unnest(range(24))::INT AS file_hour FROM ({ARCHIVE_DATES_SQL})"
)

OFFERED_FILES_SQL = r"""
SELECT file_name, try_cast(file_name[:10] AS DATE) AS file_date, published_at,
       try_cast(regexp_extract(file_name, '^.{10}-(\d\d?)\.json\.gz$', 1) AS INT) AS file_hour,
       count(line_id) AS line_count, coalesce(sum(strlen(line_text) + 1), 0)::BIGINT AS text_bytes
FROM archive_files LEFT JOIN archive_lines USING (file_name) GROUP BY file_name, published_at"""

# Parse the string column {text} as a timestamp, returning null if it is invalid.
STRICT_INSTANT_SQL = r"""
if(regexp_full_match({text}, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){{2}}(\.\d+)?(Z|[+-]\d\d:\d\d)'),
   try_cast({text} AS TIMESTAMPTZ), NULL)"""

FLAT_LINES_SQL = """
SELECT line_id, file_name, line_text, coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
       coalesce(doc ->> '$.id', '') AS event_id, coalesce(doc ->> '$.type', '') AS event_type,
       coalesce(doc ->> '$.actor.login', '') AS actor_login,
       coalesce(doc ->> '$.repo.name', '') AS repo_name,
       regexp_extract(repo_name, '^([^/]*)/', 1) AS repo_owner,
       coalesce(doc ->> '$.created_at', '') AS written_at,
       coalesce(nullif((doc -> '$.payload')::VARCHAR, 'null'), '{}') AS payload,
       coalesce(try_cast(doc ->> '$.public' AS BOOLEAN), false) AS public
FROM (SELECT *, if(json_valid(line_text), line_text, NULL)::JSON AS doc FROM archive_lines)"""

SCREENED_LINES_SQL = f"""
SELECT *, try_cast(file_name[:10] AS DATE) AS file_date,
       {STRICT_INSTANT_SQL.format(text="written_at")} AS created_at,
       try_cast(written_at[:10] AS DATE) AS event_date,
       CASE WHEN NOT is_object THEN 'malformed' WHEN created_at IS NULL THEN 'bad_timestamp'
            WHEN written_at[:10] <> file_name[:10] THEN 'off_date' END AS reason
FROM ({FLAT_LINES_SQL})"""


def land_archive(
    spark: SparkSession,
    data_dir: str,
    first: date = ARCHIVE_START,
    last: date = ARCHIVE_END,
    run_at: datetime = datetime(2024, 5, 1, 6, tzinfo=timezone.utc),
) -> DataFrame:
    """Land the source files published by ``run_at`` and return the status of each expected hour."""
    sandbox = Sandbox(spark, data_dir)
    published_files_df = sandbox.dataset("archive_files").filter(
        col("published_at") <= run_at
    )
    sandbox.restore_archive(sandbox.source, published_files_df)
    status_df = ingest.land_archive(
        sandbox.warehouse, sandbox.source, sandbox.raw, first, last
    )
    landed_df = audits.file_contents(
        list_archive(spark, sandbox.raw), read_archive(spark, sandbox.raw)
    )
    return status_df.join(
        landed_df.withColumn("landed_name", col("file_name")), "file_name", "left"
    ).select(
        "file_date", "file_hour", "status", "landed_name", "line_count", "text_bytes"
    )


LAND_ARCHIVE_SQL = f"""
SELECT file_date, file_hour, if(file_name IS NULL, 'missing', 'landed') AS status,
       if(file_name IS NULL, NULL, printf('%s-%02d.json.gz', file_date::VARCHAR, file_hour))
           AS landed_name,
       line_count, text_bytes
FROM ({EXPECTED_HOURS_SQL}) LEFT JOIN (
    SELECT * FROM ({OFFERED_FILES_SQL}) WHERE published_at <= TIMESTAMPTZ '2024-05-01 06:00:00+00'
) USING (file_date, file_hour)"""


def file_inventory(
    spark: SparkSession,
    data_dir: str,
    first: date = ARCHIVE_START,
    last: date = ARCHIVE_END,
) -> DataFrame:
    """Return raw file counts and sizes per date as a pre-load check."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore_archive(listing=sandbox.dataset("archive_files"))
    return ingest.summarize_raw_files(spark, sandbox.raw, first, last)


def hour_coverage(
    spark: SparkSession,
    data_dir: str,
    first: date = ARCHIVE_START,
    last: date = ARCHIVE_END,
) -> DataFrame:
    """Report coverage of each date's 24 hourly source files, flagging dates with too many missing."""
    return audits.hour_coverage(
        Snapshot(spark, data_dir).dataset("archive_files"), first, last
    )


HOUR_COVERAGE_SQL = f"""
WITH hours AS (
    SELECT file_date, file_hour, count(file_name) > 0 AS present
    FROM ({EXPECTED_HOURS_SQL}) LEFT JOIN ({OFFERED_FILES_SQL}) USING (file_date, file_hour)
    GROUP BY 1, 2)
SELECT file_date, count(*) FILTER (present) AS hours_present, 24 - hours_present AS hours_missing,
       min(file_hour) FILTER (present) AS first_hour, max(file_hour) FILTER (present) AS last_hour,
       coalesce(string_agg(file_hour, ',' ORDER BY file_hour) FILTER (NOT present), '')
           AS missing_hours,
       hours_missing > 12 AS is_warning, hours_missing = 24 AS is_error
FROM hours GROUP BY 1"""


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parsed records and malformed lines per file and in total."""
    return flatten.ingest_counts(Snapshot(spark, data_dir).dataset("archive_lines"))


INGEST_COUNTS_SQL = f"""
SELECT coalesce(file_name, 'TOTAL') AS file_name, count(*) AS line_count,
       count(*) FILTER (is_object) AS parsed_records, line_count - parsed_records AS malformed_lines
FROM ({FLAT_LINES_SQL}) GROUP BY ROLLUP (file_name)"""


def quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that are invalid or do not match their file's date, with a rejection reason."""
    sandbox = Sandbox(spark, data_dir)
    rejected_df = ingest.quarantine_lines(
        sandbox.warehouse, sandbox.dataset("archive_lines")
    )
    return rejected_df.drop("file_date")


QUARANTINE_LINES_SQL = f"""
SELECT line_id, file_name, reason, line_text FROM ({SCREENED_LINES_SQL}) WHERE reason IS NOT NULL"""


def cap_per_file(
    spark: SparkSession, data_dir: str, caps: Sequence[int] = (50_000, 5)
) -> DataFrame:
    """Return the first N records per file for each trial-run limit N in ``caps``."""
    records_df = flatten.cap_per_file(
        Snapshot(spark, data_dir).dataset("archive_lines"), max(caps)
    )
    exploded_df = records_df.select(explode(lit(list(caps))).alias("cap"), "*")
    return exploded_df.filter("record_no <= cap")


CAP_PER_FILE_SQL = f"""
SELECT * FROM (
    SELECT unnest([50000, 5]) AS cap, line_id, file_name,
           row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS record_no
    FROM ({FLAT_LINES_SQL}) WHERE is_object)
WHERE record_no <= cap"""


def transform_archive(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Flatten all hourly files into transformed files and return the written records."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore_archive()
    ingest.transform_archive(
        sandbox.warehouse, sandbox.raw, options=LoadOptions(run_at)
    )
    records_df = ingest.read_transformed(sandbox.warehouse)
    return records_df.withColumn("loaded_at", parse_timestamp(col("loaded_at")))


TRANSFORM_ARCHIVE_SQL = f"""
SELECT file_name, event_id, event_type, actor_login, repo_name, repo_owner, written_at AS created_at,
       split_part(written_at, 'T', 1) AS event_date, payload, public,
       TIMESTAMPTZ '{RUN_AT}' AS loaded_at
FROM ({FLAT_LINES_SQL}) WHERE is_object"""
