"""Load logic shared by all ingest jobs: validate each date, overwrite those that pass, verify and log.

Each date partition is overwritten in full or not at all, so loads are idempotent.
"""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from forgepulse.operators import flatten
from forgepulse.plans import tables
from forgepulse.session import cached, run_concurrently, create_small_df
from forgepulse.sources import archive
from forgepulse.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

# Load statuses for a date. Only LOADED modifies its partition.
LOADED = "loaded"
NO_FILES = "no_files"
NO_ROWS = "no_rows"
TOO_MANY_BAD = "too_many_bad"
UNREADABLE = "unreadable"
INCOMPLETE = "incomplete"


class LoadError(RuntimeError):
    """Raised when a job has no input or the stored rows do not match what it wrote."""


@dataclass(frozen=True)
class LoadOptions:
    """Settings for one run of an ingest job.

    Attributes:
        loaded_at: Audit timestamp applied to all rows that the run flattens.
        max_bad_records: Maximum number of records per date that may violate the schema. A date
            with more is not loaded.
        dates_per_step: Maximum number of dates per batch. An interruption loses at most one batch.
        step_bytes_per_core: Maximum input bytes per core in a batch, which bounds cache and
            shuffle size. A date that exceeds the limit is loaded in its own batch.
    """

    loaded_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    max_bad_records: int = 100
    dates_per_step: int = 31
    step_bytes_per_core: int = 8 << 20

    def steps(self, spark: SparkSession, sizes: Mapping[date, int]) -> list[list[date]]:
        """Group dates into batches, oldest first, given each date's size in bytes."""
        max_bytes = self.step_bytes_per_core * spark.sparkContext.defaultParallelism
        batches: list[list[date]] = []
        for day in sorted(sizes):
            candidate = [*batches[-1], day] if batches else []
            if (
                0 < len(candidate) <= self.dates_per_step
                and sum(sizes[d] for d in candidate) <= max_bytes
            ):
                batches[-1] = candidate
            else:
                batches.append([day])
        return batches


@dataclass(frozen=True)
class DateCounts:
    """Row counts for one date, by validation outcome."""

    good_rows: int = 0
    malformed_rows: int = 0
    bad_rows: int = 0
    off_date_rows: int = 0

    @property
    def rejected_rows(self) -> int:
        """The number of rows to quarantine."""
        return self.malformed_rows + self.bad_rows + self.off_date_rows

    def status(self, max_bad_records: int) -> str:
        """Return ``loaded`` if the date's partition can be overwritten, otherwise the reason to skip it."""
        if self.good_rows + self.rejected_rows == 0:
            return NO_FILES
        if self.bad_rows > max_bad_records:
            return TOO_MANY_BAD
        return LOADED if self.good_rows else NO_ROWS


def next_run_no(run_log: Table) -> int:
    """Return the next run number for a log table."""
    (last_run_no,) = run_log.read().agg(F.max("run_no")).first()
    return (last_run_no or 0) + 1


def count_stored_rows(
    events: Table, dates: Iterable[date] | None = None
) -> Counter[date]:
    """Count the stored rows per date, reading only file footers."""
    return Counter(dict(events.read(dates).groupBy("event_date").count().collect()))


def _count_outcomes_by_date(
    validated: DataFrame, dates: Sequence[date]
) -> dict[date, DateCounts]:
    counts: defaultdict[date, Counter] = defaultdict(Counter)
    for day, reason, row_count in (
        validated.groupBy("file_date", "reason").count().collect()
    ):
        counts[day][reason] = row_count
    return {
        day: DateCounts(
            good_rows=counts[day][None],
            malformed_rows=counts[day][flatten.MALFORMED],
            bad_rows=sum(counts[day][reason] for reason in flatten.BAD_REASONS),
            off_date_rows=counts[day][flatten.OFF_DATE],
        )
        for day in dates
    }


class LoadRun:
    """One run of an ingest job. Takes the next run number and records each date's status in the load log."""

    def __init__(
        self, warehouse: Warehouse, job: str, options: LoadOptions | None = None
    ):
        self.spark = warehouse.spark
        self.job = job
        self.options = options or LoadOptions()
        self._events = warehouse.table(tables.EVENTS)
        self._quarantine = warehouse.table(tables.QUARANTINE)
        self._log = warehouse.table(tables.LOAD_LOG)
        self.run_no = next_run_no(self._log)

    def load_archive(self, raw: str, dates: Iterable[date]) -> DataFrame:
        """Load ``dates`` from their hourly files in the ``raw`` directory and return :meth:`report`."""
        dates = list(dates)
        return self.load_files(
            archive.find_files(self.spark, raw, dates) if dates else [], dates
        )

    def load_files(
        self, files: Sequence[archive.HourlyFile], dates: Iterable[date]
    ) -> DataFrame:
        """Like :meth:`load_archive`, for files already listed. A corrupt file fails only its own date."""
        for batch in self.options.steps(
            self.spark, archive.bytes_per_date(files, dates)
        ):
            corrupt_dates = archive.find_corrupt_dates(
                self.spark, [file for file in files if file.day in batch]
            )
            self.refuse(corrupt_dates, UNREADABLE)
            if valid_dates := [day for day in batch if day not in corrupt_dates]:
                lines = archive.read_files(
                    self.spark, [file for file in files if file.day in valid_dates]
                )
                with cached(
                    flatten.validate_lines(lines, self.options.loaded_at)
                ) as validated:
                    self.settle(
                        validated,
                        valid_dates,
                        flatten.build_quarantine_rows(validated, isnotnull("reason")),
                    )
        return self.report()

    def settle(
        self,
        validated: DataFrame,
        dates: Sequence[date],
        rejected: DataFrame | None = None,
    ) -> None:
        """Load the dates that pass validation, leave the others unchanged, and log every date's status.

        ``validated`` is read several times. Rows with a rejection reason are quarantined, and are taken
        from ``rejected`` instead if it is provided. The log is written last, so an entry guarantees that
        its date was fully processed.
        """
        counts, rows_before = run_concurrently(
            self.spark,
            lambda: _count_outcomes_by_date(validated, dates),
            lambda: count_stored_rows(self._events, dates),
        )
        statuses = {
            day: counts[day].status(self.options.max_bad_records) for day in dates
        }
        expected_counts = {
            day: counts[day].good_rows for day in dates if statuses[day] == LOADED
        }
        dates_with_input = [day for day in dates if statuses[day] != NO_FILES]
        run_concurrently(
            self.spark,
            lambda: self._replace_dates(validated, expected_counts),
            lambda: self._set_aside(
                validated if rejected is None else rejected, dates_with_input
            ),
        )
        self._record(statuses, counts, rows_before)

    def refuse(self, dates: Collection[date], status: str) -> None:
        """Log ``dates`` as skipped with the given status, leaving their partitions unchanged."""
        if dates:
            log.error(
                "%s leaves %s as they are: %s.",
                self.job,
                ", ".join(map(str, sorted(dates))),
                status,
            )
            rows_before = count_stored_rows(self._events, dates)
            self._record(
                dict.fromkeys(dates, status),
                dict.fromkeys(dates, DateCounts()),
                rows_before,
            )

    def report(self) -> DataFrame:
        """Return this run's load log rows, one per date."""
        return self._log.read().filter(col("run_no") == self.run_no)

    def _record(
        self,
        statuses: Mapping[date, str],
        counts: Mapping[date, DateCounts],
        rows_before: Counter[date],
    ) -> None:
        entries = [
            {
                "run_no": self.run_no,
                "job": self.job,
                "load_date": day,
                "status": status,
                **asdict(counts[day]),
                "rows_before": rows_before[day],
                "rows_after": (
                    counts[day].good_rows if status == LOADED else rows_before[day]
                ),
            }
            for day, status in statuses.items()
        ]
        self._log.append(create_small_df(self.spark, entries, tables.LOAD_LOG.schema))
        status_counts = dict(Counter(statuses.values()))
        log.info(
            "%s, %s to %s: %s", self.job, min(statuses), max(statuses), status_counts
        )

    def _replace_dates(
        self, validated: DataFrame, expected_counts: dict[date, int]
    ) -> None:
        if not expected_counts:
            return
        valid_events = validated.filter(
            col("reason").isNull() & col("event_date").isin(list(expected_counts))
        )
        self._events.replace_partitions(valid_events)
        stored_counts = count_stored_rows(self._events, expected_counts)
        if mismatches := [
            day for day in expected_counts if stored_counts[day] != expected_counts[day]
        ]:
            details = ", ".join(
                f"{day} has {stored_counts[day]}, not {expected_counts[day]}"
                for day in mismatches
            )
            raise LoadError(
                f"The stored row counts are wrong after the load: {details}."
            )

    def _set_aside(self, validated: DataFrame, dates: Sequence[date]) -> None:
        if dates:
            rejected = validated.filter(col("reason").isNotNull())
            self._quarantine.replace_partitions(rejected, covering=dates)
