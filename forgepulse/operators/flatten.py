"""Parse raw archive lines into typed fact rows, with a rejection reason for each invalid line."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    substring_index,
    to_json,
    when,
)

from forgepulse.functions import names
from forgepulse.functions.calendar import parse_date, parse_timestamp
from forgepulse.functions.documents import (
    with_pushdown_barrier,
    is_json_object,
    extract_raw_json_field,
    parse_object,
)
from forgepulse.functions.numbers import total
from forgepulse.operators.ordering import add_group_row_numbers
from forgepulse.schemas import EVENT_COLUMNS, REQUIRED_COLUMNS
from forgepulse.session import cached

# Rejection reasons for lines and records. BAD_REASONS count towards a date's bad-record limit.
MALFORMED = "malformed"
MISSING_VALUE, BAD_TIMESTAMP, BAD_DATE = BAD_REASONS = (
    "missing_value",
    "bad_timestamp",
    "bad_date",
)
OFF_DATE = "off_date"
MISSING_ID = "missing_id"

# Fields parsed from each line. In a string field, numbers are read as digits and objects as JSON text.
RAW_EVENT_SCHEMA = """
    id string, type string, actor struct<login: string>, repo struct<name: string>,
    payload string, public string, created_at string"""


def parse_events(lines: DataFrame) -> DataFrame:
    """Parse each line's JSON object into an ``event`` struct, which is null for malformed lines."""
    return lines.withColumn(
        "event", with_pushdown_barrier(parse_object(col("line_text"), RAW_EVENT_SCHEMA))
    )


def flatten_events(parsed: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add the ten flattened event columns, leaving dates and timestamps as unvalidated strings.

    Missing or null fields default to '', ``{}`` or false. ``event_date`` is the date part of the
    source timestamp, without conversion to UTC.
    """
    if loaded_at.utcoffset() is None:
        raise ValueError("The load stamp needs a time zone.")
    field_paths = {
        "event_id": "id",
        "event_type": "type",
        "actor_login": "actor.login",
        "repo_name": "repo.name",
        "created_at": "created_at",
    }
    string_cols = {
        column: coalesce(f"event.{field}", lit(""))
        for column, field in field_paths.items()
    }
    payload = extract_raw_json_field(col("line_text"), "payload", col("event.payload"))
    return parsed.withColumns(string_cols).withColumns(
        {
            "repo_owner": names.repo_owner(col("repo_name")),
            "event_date": substring_index("created_at", "T", 1),
            "payload": coalesce(payload, lit("{}")),
            "public": col("event.public").try_cast("boolean").eqNullSafe(True),
            "loaded_at": lit(loaded_at.isoformat()),
        }
    )


def transform_lines(lines: DataFrame, loaded_at: datetime) -> DataFrame:
    """Return a flattened record and its file name for each line that is a JSON object."""
    parsed = parse_events(lines).filter(col("event").isNotNull())
    return flatten_events(parsed, loaded_at).select("file_name", *EVENT_COLUMNS)


def enforce_schema(records: DataFrame) -> DataFrame:
    """Parse the date and timestamp columns and add ``file_date`` and ``reason`` (null if valid)."""
    missing_required = " OR ".join(f"{column} IS NULL" for column in REQUIRED_COLUMNS)
    typed = records.withColumns(
        {
            "incomplete": expr(missing_required),
            "created_at": parse_timestamp(col("created_at")),
            "loaded_at": parse_timestamp(col("loaded_at")),
            "event_date": parse_date(col("event_date")),
            "file_date": names.file_date(col("file_name")),
        }
    )
    reason = (
        when(col("incomplete"), MISSING_VALUE)
        .when(col("created_at").isNull() | col("loaded_at").isNull(), BAD_TIMESTAMP)
        .when(col("event_date").isNull(), BAD_DATE)
        .when(~col("event_date").eqNullSafe(col("file_date")), OFF_DATE)
    )
    return typed.withColumn("reason", reason).drop("incomplete")


def _select_load_columns(validated: DataFrame) -> DataFrame:
    """Select the columns for loading. Only rejected rows keep their raw text, halving the cache size."""
    rejected_text = when(col("reason").isNotNull(), col("line_text")).alias("line_text")
    return validated.select(
        "line_id", "file_name", "file_date", "reason", rejected_text, *EVENT_COLUMNS
    )


def validate_lines(lines: DataFrame, loaded_at: datetime) -> DataFrame:
    """Convert every archive line to a fact row with its rejection ``reason``, if any."""
    validated = enforce_schema(flatten_events(parse_events(lines), loaded_at))
    reason = when(col("event").isNull(), MALFORMED).otherwise(col("reason"))
    return _select_load_columns(validated.withColumn("reason", reason))


def is_valid_event() -> Column:
    """Return whether a validated row is a valid event, even if its date differs from the file date."""
    return col("reason").isNull() | (col("reason") == OFF_DATE)


def build_quarantine_rows(validated: DataFrame, is_rejected: Column) -> DataFrame:
    """Return rows matching ``is_rejected``, with ``line_id`` as the 1-based line number in the file.

    ``validated`` must contain complete files with consecutive line IDs in read order. It is scanned twice.
    """
    first_line_ids = validated.groupBy("file_name").agg(
        F.min("line_id").alias("first_id")
    )
    rejected = validated.filter(is_rejected).join(first_line_ids, "file_name")
    return rejected.withColumn("line_id", expr("line_id - first_id + 1")).drop(
        "first_id"
    )


def validate_export(records: DataFrame) -> DataFrame:
    """Validate exported records like :func:`validate_lines`, using ``event_date`` as the file date."""
    validated = enforce_schema(records).withColumn("file_date", col("event_date"))
    reason = when(col("is_malformed"), MALFORMED).when(~is_valid_event(), col("reason"))
    return _select_load_columns(validated.withColumn("reason", reason))


def validate_records(records: DataFrame) -> DataFrame:
    """Validate already flattened records like :func:`validate_lines`. Line numbers are unavailable."""
    as_lines = records.withColumns(
        {
            "line_id": lit(None).cast("bigint"),
            "record": struct(*EVENT_COLUMNS),
        }
    )
    record_json = to_json("record", {"ignoreNullFields": "false"})
    return _select_load_columns(
        enforce_schema(as_lines).withColumn("line_text", record_json)
    )


def cap_per_file(lines: DataFrame, max_records: int = 50_000) -> DataFrame:
    """Return ``line_id``, ``file_name`` and ``record_no`` for each file's first ``max_records`` JSON objects."""
    with cached(
        lines.filter(is_json_object(col("line_text"))).select("line_id", "file_name")
    ) as records:
        capped = add_group_row_numbers(records, "file_name", ["line_id"]).filter(
            col("row_no") <= max_records
        )
    return capped.select("line_id", "file_name", col("row_no").alias("record_no"))


def with_total_row(file_counts: DataFrame) -> DataFrame:
    """Append a ``TOTAL`` row to a DataFrame of counts per ``file_name``."""
    sums = [
        total(column).alias(column)
        for column in file_counts.columns
        if column != "file_name"
    ]
    exploded = file_counts.withColumn(
        "file_name", explode(array("file_name", lit("TOTAL")))
    )
    default_total = file_counts.sparkSession.sql("SELECT 'TOTAL' AS file_name")
    return (
        exploded.unionByName(default_total, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(*sums)
    )


def ingest_counts(lines: DataFrame) -> DataFrame:
    """Count lines, JSON objects and malformed lines per file and in total."""
    is_object = is_json_object(col("line_text"))
    file_counts = lines.groupBy("file_name").agg(
        count("*").alias("line_count"),
        F.sum(is_object.cast("int")).alias("parsed_records"),
    )
    malformed_count = col("line_count") - col("parsed_records")
    return with_total_row(file_counts).withColumn("malformed_lines", malformed_count)
