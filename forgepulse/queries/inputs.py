"""Shared inputs for the built-in queries: snapshots, sandboxes and default dates."""

from __future__ import annotations

import uuid
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from forgepulse.operators.actors import ActorRules, load_rules
from forgepulse.operators.controls import filter_last_n_days
from forgepulse.operators.staging import clean_events, stage_events
from forgepulse.plans import tables
from forgepulse.plans.ingest import write_transformed
from forgepulse.session import run_concurrently, scratch_folder
from forgepulse.sources.archive import repartition_lines, write_archive
from forgepulse.sources.snapshot import read_dataset
from forgepulse.sources.warehouse import Table, Warehouse

# Default date ranges for the loaded history and the archive, and the default job run timestamp.
HISTORY_START = date(2024, 1, 1)
AS_OF = date(2024, 4, 10)
ARCHIVE_START = date(2024, 4, 6)
ARCHIVE_END = date(2024, 4, 30)
RUN_AT = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)


class Snapshot:
    """Reader for the datasets in a snapshot folder, with an optional lookback window for events."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of: date = AS_OF,
        days: int | None = None,
    ):
        self.spark = spark
        self._folder = folder
        self._as_of = as_of
        self._days = days

    def dataset(self, name: str) -> DataFrame:
        """Read the named dataset without filtering."""
        return read_dataset(self.spark, self._folder, name)

    def events(self) -> DataFrame:
        """Read ``fact_events``, filtered to the lookback window if one is set."""
        events_df = self.dataset("fact_events")
        if self._days is None:
            return events_df
        return filter_last_n_days(events_df, "event_date", self._as_of, self._days)

    def rules(self, name: str = "actor_rules") -> ActorRules:
        """Load the named actor classification rules, defaulting to the active rule set."""
        return load_rules(self.dataset(name))

    def cleaned(self) -> DataFrame:
        """Return cleaned events without actor classification, for queries that need no rules."""
        return clean_events(self.events())

    def staged(self) -> DataFrame:
        """Return cleaned events with actor classification applied."""
        return stage_events(self.events(), self.rules())


class Sandbox(Snapshot):
    """An isolated warehouse and folders in shared scratch space for test runs against a snapshot."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.root = scratch_folder(spark, "sandbox")
        self.source, self.raw = f"{self.root}/source", f"{self.root}/raw"
        self.warehouse = Warehouse(
            spark, f"sandbox_{uuid.uuid4().hex}", f"{self.root}/warehouse"
        )

    @property
    def fact_table(self) -> Table:
        """The sandbox's fact table, initially empty."""
        return self.warehouse.table(tables.EVENTS)

    def restore_events(self) -> None:
        """Overwrite the fact table with the snapshot's events."""
        self.fact_table.replace_all(self.events())

    def restore_archive(
        self, folder: str | None = None, listing: DataFrame | None = None
    ) -> None:
        """Write the snapshot's archive lines as hourly files, by default into the raw folder."""
        write_archive(self.dataset("archive_lines"), folder or self.raw, listing)

    def restore_transformed(self) -> None:
        """Write the snapshot's flattened records as transformed files."""
        write_transformed(
            self.warehouse,
            repartition_lines(self.dataset("transformed_events"), "row_id"),
        )

    def offer_date(self, file_date: date) -> None:
        """Write the hourly files for ``file_date`` to the source folder."""
        lines_df = self.dataset("archive_lines")
        write_archive(
            lines_df.filter(lines_df.file_name.startswith(f"{file_date}-")), self.source
        )

    def restore(self) -> None:
        """Restore both the fact table and the raw folder."""
        run_concurrently(self.spark, self.restore_events, self.restore_archive)
