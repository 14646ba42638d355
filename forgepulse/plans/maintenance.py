"""Maintenance jobs that modify the fact table in place, touching only the affected date partitions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from forgepulse.functions import names
from forgepulse.operators import audits, dedupe, flatten
from forgepulse.plans import tables
from forgepulse.plans.loading import LoadOptions, count_stored_rows
from forgepulse.schemas import EVENT_COLUMNS, EVENT_KEY
from forgepulse.session import cached, cut_lineage, release_checkpoints, create_small_df
from forgepulse.sources import archive
from forgepulse.sources.warehouse import TableSpec, Warehouse

RETENTION_DAYS = 90


def delete_dates(
    warehouse: Warehouse, dates: Collection[date], spec: TableSpec = tables.EVENTS
) -> DataFrame:
    """Drop date partitions from an events table. Dropping a date with no rows is not an error.

    Returns ``requested``, ``rows_before`` and ``rows_after`` for each stored or requested date.
    """
    events = warehouse.table(spec)
    counts = count_stored_rows(events)
    events.drop_partitions(dates)
    counts_before = create_small_df(
        warehouse.spark,
        [
            {"event_date": day, "requested": day in dates, "rows_before": counts[day]}
            for day in sorted({*counts, *dates})
        ],
        "event_date date, requested boolean, rows_before bigint",
    )
    counts_after = (
        events.read().groupBy("event_date").agg(count("*").alias("rows_after"))
    )
    return counts_before.join(counts_after, "event_date", "left").fillna(
        0, "rows_after"
    )


def expire_old_dates(
    warehouse: Warehouse,
    as_of: date,
    retention_days: int = RETENTION_DAYS,
    spec: TableSpec = tables.EVENTS,
) -> DataFrame:
    """Drop partitions dated ``retention_days`` or more before ``as_of``.

    Returns ``expired``, ``rows_before`` and ``rows_after`` for each date that was stored.
    """
    if retention_days < 1:
        raise ValueError("The retention must be at least one day.")
    cutoff_date = as_of - timedelta(days=retention_days)
    stored_dates = map(date.fromisoformat, warehouse.table(spec).partitions())
    expired_dates = {day for day in stored_dates if day <= cutoff_date}
    return delete_dates(warehouse, expired_dates, spec).withColumnRenamed(
        "requested", "expired"
    )


def dedupe_events(warehouse: Warehouse) -> list[date]:
    """Deduplicate the partitions that contain duplicate event ids, and return their dates."""
    events = warehouse.table(tables.EVENTS)
    duplicate_counts = audits.surplus_per_day(events.read()).filter("surplus > 0")
    dates = sorted(day for (day,) in duplicate_counts.select("event_date").collect())
    if dates:
        events.replace_partitions(dedupe.dedupe_events(events.read(dates)))
    return dates


def _merge_lines(
    warehouse: Warehouse, lines: DataFrame, dates: Sequence[date], loaded_at: datetime
) -> None:
    is_missing_id = flatten.is_valid_event() & (col("event_id") == "")
    reason = when(is_missing_id, flatten.MISSING_ID).otherwise(col("reason"))
    precedence = [
        "file_date",
        names.file_hour(col("file_name")),
        "file_name",
        "line_id",
    ]
    with cached(
        flatten.validate_lines(lines, loaded_at).withColumn("reason", reason)
    ) as validated:
        rejected = flatten.build_quarantine_rows(validated, ~flatten.is_valid_event())
        latest_events = cut_lineage(
            dedupe.best_copy(
                validated.filter(flatten.is_valid_event()), precedence
            ).select(EVENT_COLUMNS)
        )
        warehouse.table(tables.EVENTS).upsert(
            latest_events, EVENT_KEY, unmatchable=col("event_id") == ""
        )
        warehouse.table(tables.QUARANTINE).replace_partitions(rejected, covering=dates)
    release_checkpoints(latest_events)


def upsert_events(
    warehouse: Warehouse,
    raw: str,
    dates: Sequence[date] | None = None,
    options: LoadOptions | None = None,
) -> None:
    """Upsert the hourly files for ``dates`` (default: all) into the fact table, keyed on date and event id.

    Unlike a regular load, this writes late-arriving events to their event date's partition. Duplicates
    are resolved by keeping the last line of the latest file. Lines with an unparseable timestamp or a
    missing id cannot be merged and are quarantined.
    """
    spark = warehouse.spark
    options = options or LoadOptions()
    files = archive.find_files(spark, raw, dates)
    for batch in options.steps(spark, archive.bytes_per_date(files)):
        lines = archive.read_files(spark, [file for file in files if file.day in batch])
        _merge_lines(warehouse, lines, batch, options.loaded_at)
