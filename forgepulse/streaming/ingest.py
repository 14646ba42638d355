"""Streaming jobs that append events. Each batch writes its own sub-partition per date, overwritten on replay."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from forgepulse.operators import flatten
from forgepulse.operators.staging import filter_identified_events
from forgepulse.plans import tables
from forgepulse.plans.loading import INCOMPLETE, NO_FILES, LoadOptions, LoadRun
from forgepulse.schemas import EVENT_KEY, EVENTS
from forgepulse.session import cached, run_concurrently
from forgepulse.sources.archive import repartition_lines
from forgepulse.sources.warehouse import Warehouse
from forgepulse.streaming.batches import BatchTable, per_batch
from forgepulse.streaming.jobs import StreamJob

STREAMED_EVENTS = per_batch(
    tables.EVENTS,
    name="streamed_events",
    comment="The events of the hourly files landed so far, with the date of their file.",
    schema=f"{EVENTS}, file_date date",
)
STREAMED_QUARANTINE = per_batch(
    tables.QUARANTINE,
    name="streamed_quarantine",
    comment="Landed lines that hold no event.",
)
UNIQUE_EVENTS = per_batch(
    tables.EVENTS,
    name="unique_events",
    comment="The first copy of each event by date and id.",
)


def ingest_archive(warehouse: Warehouse, lines: DataFrame) -> StreamJob:
    """Write each valid line once, partitioned by event date, and quarantine invalid lines.

    A stream never sees a complete date, so it applies no bad-record threshold or date-mismatch rejection.
    A batch may be a single gzip file, so its lines are repartitioned before parsing.
    """
    events = BatchTable(warehouse, STREAMED_EVENTS)
    quarantine = BatchTable(warehouse, STREAMED_QUARANTINE)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        numbered = batch_df.withColumn("line_id", monotonically_increasing_id())
        with cached(
            flatten.validate_lines(
                repartition_lines(numbered), datetime.now(timezone.utc)
            )
        ) as validated:
            run_concurrently(
                warehouse.spark,
                lambda: events.add(
                    validated.filter(flatten.is_valid_event()), batch_id
                ),
                lambda: quarantine.add(
                    flatten.build_quarantine_rows(validated, ~flatten.is_valid_event()),
                    batch_id,
                ),
            )

    return StreamJob(lines, apply_batch, events)


def publish_dates(
    warehouse: Warehouse, dates: Collection[date], options: LoadOptions | None = None
) -> DataFrame:
    """Load the output of :func:`ingest_archive` for ``dates`` and return the run's load log rows.

    In addition to the standard load checks, a date is rejected as ``no_files`` if none of its streamed events
    came from its own files, or as ``incomplete`` if the stream is missing an event already in the fact table.
    """
    run = LoadRun(warehouse, "publish_streamed", options)
    fact_table = warehouse.table(tables.EVENTS)
    events = BatchTable(warehouse, STREAMED_EVENTS)
    quarantine = BatchTable(warehouse, STREAMED_QUARANTINE)
    streamed_events = events.read(dates)
    dates_with_files = set(
        fact_table.partitions_of(streamed_events.filter("file_date = event_date"))
    )
    existing_keys = filter_identified_events(fact_table.read(dates_with_files)).select(
        EVENT_KEY
    )
    incomplete_dates = set(
        fact_table.partitions_of(
            existing_keys.subtract(streamed_events.select(EVENT_KEY))
        )
    )
    run.refuse(set(dates) - dates_with_files, NO_FILES)
    run.refuse(incomplete_dates, INCOMPLETE)
    if ready_dates := sorted(dates_with_files - incomplete_dates):
        valid_events = events.read(ready_dates).withColumn(
            "file_date", col("event_date")
        )
        run.settle(
            valid_events.unionByName(
                quarantine.read(ready_dates), allowMissingColumns=True
            ),
            ready_dates,
        )
    return run.report()


def dedupe_events(warehouse: Warehouse, events: DataFrame) -> StreamJob:
    """Append the first occurrence of each event, dropping duplicates no matter how late they arrive.

    The state store retains every key, so a batch looks up only its own keys and never reads the output table.
    """
    table = BatchTable(warehouse, UNIQUE_EVENTS)
    return StreamJob(
        filter_identified_events(events).dropDuplicates(EVENT_KEY), table.add, table
    )
