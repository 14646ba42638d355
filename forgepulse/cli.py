"""Command-line interface with one subcommand per job, for scheduled or manual runs.

Exits with status 1 if a date fails to load, a check fails or a SQL statement is rejected.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forgepulse.operators import actors, audits, controls, rule_reviews
from forgepulse.operators.staging import clean_events, stage_events
from forgepulse.plans import (
    adhoc,
    backfill,
    compaction,
    dashboards,
    ingest,
    maintenance,
    models,
    reports,
    rule_changes,
    snapshots,
    tables,
)
from forgepulse.plans.loading import LOADED, LoadOptions
from forgepulse.queries.listing import all_queries
from forgepulse.session import build_session
from forgepulse.sources.archive import list_archive
from forgepulse.sources.ndjson import export_ndjson
from forgepulse.sources.warehouse import Warehouse
from forgepulse.streaming import ai_activity, sessions
from forgepulse.streaming import ingest as streaming_ingest
from forgepulse.streaming.jobs import event_stream, read_line_stream

# Row limit for console output. The full result is written to the command's table or its --output path.
PREVIEW_ROWS = 400

STAGED_STREAMS = {
    "hourly-ai-share": ai_activity.hourly_ai_share,
    "agent-stats": ai_activity.agent_stats,
    "trending-repos": ai_activity.trending_repos,
    "first-ai-touch": ai_activity.first_ai_touch,
}

EVENT_TABLES = {
    spec.name: spec
    for spec in (
        tables.EVENTS,
        streaming_ingest.STREAMED_EVENTS,
        streaming_ingest.UNIQUE_EVENTS,
    )
}

# argparse options, keyed by command parameter name. Parameters without a default are required.
OPTIONS = {
    "source": {"help": "folder or web address that offers the hourly files"},
    "raw": {"help": "folder of landed hourly files"},
    "execution_date": {
        "type": date.fromisoformat,
        "help": "date of the run; it loads earlier days",
    },
    "as_of": {
        "type": date.fromisoformat,
        "help": "date from which the retention counts back",
    },
    "first": {"type": date.fromisoformat, "help": "first date, YYYY-MM-DD"},
    "last": {"type": date.fromisoformat, "help": "last date, included"},
    "dates": {"type": date.fromisoformat, "nargs": "+", "help": "the dates to work on"},
    "retention_days": {"type": int, "help": "how many days a date is kept"},
    "table": {"choices": list(EVENT_TABLES), "help": "the table of events to work on"},
    "resume_as": {
        "help": "a name under which a repeated run skips the dates already settled"
    },
    "actor_types": {"nargs": "+", "help": "show only these actor types"},
    "repos": {"nargs": "+", "help": "show only these repositories"},
    "event_types": {"nargs": "+", "help": "show only these event types"},
    "owners": {"nargs": "+", "help": "show only these repository owners"},
    "statuses": {"nargs": "+", "help": "show only these health statuses"},
    "repo_name": {"help": "the repository to look for"},
    "actor_login": {"help": "the account to look for"},
    "event_type": {"help": "the event type to look for"},
    "statement": {"help": "for example 'SELECT * FROM ai_ratio_timeline'"},
    "job": {"choices": ["ingest", "dedupe", "sessions", *STAGED_STREAMS]},
    "folder": {
        "help": "folder to watch: hourly files for ingest, else fact rows; or an export to restore"
    },
    "checkpoint": {"help": "shared folder for the stream's progress"},
    "files_per_batch": {
        "type": int,
        "help": "take at most so many new files at a time",
    },
    "target_mb": {"type": int, "help": "the size of file to aim for, in MB"},
    "deliver": {
        "nargs": "+",
        "metavar": "NAME",
        "help": "the standing reports to write",
    },
    "interval": {
        "help": "keep running and look for input this often, e.g. '5 minutes'"
    },
    "names": {
        "choices": list(reports.REPORTS),
        "nargs": "+",
        "metavar": "NAME",
        "help": "of: %(choices)s",
    },
    "draft_rules": {"help": "Parquet table of proposed actor rules"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "snapshot folder"},
    "output": {"help": "folder to write the whole result to"},
}


def _show_preview(df: DataFrame) -> None:
    df.show(PREVIEW_ROWS, truncate=False)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output is None:
        _show_preview(df)
    else:
        df.write.parquet(output)


def _all_loaded(report: DataFrame) -> bool:
    _show_preview(report.orderBy("load_date"))
    return report.filter(col("status") != LOADED).isEmpty()


def _all_checks_passed(checks: models.ModelCheckResults) -> bool:
    _show_preview(checks.results)
    return checks.passed


class Commands:
    """CLI subcommands, one per public method. A method returns False to signal failure."""

    def __init__(self, spark: SparkSession, settings: argparse.Namespace):
        self._spark = spark
        self._rules_path = settings.rules
        self._warehouse = Warehouse(spark, settings.database, settings.location)
        self._options = LoadOptions(max_bad_records=settings.max_bad_records)

    def _events(self) -> DataFrame:
        return self._warehouse.table(tables.EVENTS).read()

    def _read_rules(self, path: str) -> actors.ActorRules:
        return actors.load_rules(self._spark.read.parquet(path))

    def _rules(self) -> actors.ActorRules:
        if self._rules_path:
            return self._read_rules(self._rules_path)
        return models.get_active_rules(self._warehouse)

    def ingest(self, execution_date: date, source: str, raw: str) -> bool:
        """Land and load the files for the day before the execution date."""
        return _all_loaded(
            ingest.daily_ingest(
                self._warehouse, execution_date, source, raw, self._options
            )
        )

    def land(self, source: str, raw: str, first: date, last: date) -> None:
        """Copy the hourly files for a date range into the raw folder."""
        landing_report = ingest.land_archive(self._warehouse, source, raw, first, last)
        _show_preview(
            landing_report.groupBy("file_date", "status")
            .count()
            .orderBy("file_date", "status")
        )

    def inventory(self, raw: str, first: date, last: date) -> bool:
        """Check that the raw folder has files for each date."""
        inventory = self._warehouse.publish_report(
            "file_inventory", ingest.summarize_raw_files(self._spark, raw, first, last)
        )
        _show_preview(inventory.orderBy("file_date"))
        return inventory.filter("NOT valid").isEmpty()

    def transform(self, raw: str, dates: Sequence[date] | None = None) -> None:
        """Flatten hourly files into transformed files."""
        _show_preview(
            ingest.transform_archive(
                self._warehouse, raw, dates, self._options
            ).orderBy("file_name")
        )

    def load_transformed(self, dates: Sequence[date] | None = None) -> bool:
        """Load transformed files into the fact table."""
        return _all_loaded(
            ingest.load_transformed(self._warehouse, dates, self._options)
        )

    def backfill(
        self, raw: str, first: date, last: date, resume_as: str | None = None
    ) -> bool:
        """Backfill a date range from the raw folder."""
        job = (
            partial(backfill.resumable_backfill, name=resume_as)
            if resume_as
            else backfill.backfill
        )
        return _all_loaded(
            job(self._warehouse, raw=raw, first=first, last=last, options=self._options)
        )

    def catch_up(self, raw: str, first: date, execution_date: date) -> bool:
        """Load the dates missing from the fact table."""
        return _all_loaded(
            backfill.catch_up(
                self._warehouse, raw, first, execution_date, self._options
            )
        )

    def reload_late(self, raw: str) -> bool:
        """Reload the dates with late-arriving files since their last load."""
        listing = list_archive(self._spark, raw)
        return _all_loaded(
            backfill.reload_late_files(self._warehouse, raw, listing, self._options)
        )

    def repair_duplicates(self, raw: str) -> bool:
        """Reload the dates that contain duplicate event ids."""
        return _all_loaded(
            backfill.repair_duplicate_dates(self._warehouse, raw, self._options)
        )

    def upsert(self, raw: str, dates: Sequence[date] | None = None) -> None:
        """Upsert hourly files into the fact table by event id."""
        maintenance.upsert_events(self._warehouse, raw, dates, self._options)

    def dedupe(self) -> None:
        """Deduplicate the fact table, keeping one row per event."""
        print("Rewritten dates:", *maintenance.dedupe_events(self._warehouse))

    def compact(self, target_mb: int = compaction.TARGET_FILE_BYTES >> 20) -> None:
        """Compact small files in the fact table."""
        print(
            "Rewritten dates:",
            *compaction.compact_events(self._warehouse, target_mb << 20),
        )

    def delete_dates(self, dates: Sequence[date]) -> None:
        """Drop date partitions from the fact table."""
        _show_preview(
            maintenance.delete_dates(self._warehouse, dates).filter("requested")
        )

    def expire(
        self,
        as_of: date,
        retention_days: int = maintenance.RETENTION_DAYS,
        table: str = tables.EVENTS.name,
    ) -> None:
        """Drop date partitions older than the retention period."""
        dates = maintenance.expire_old_dates(
            self._warehouse, as_of, retention_days, EVENT_TABLES[table]
        )
        _show_preview(dates.filter("expired"))

    def build_models(self) -> bool:
        """Rebuild all marts and test them."""
        return _all_checks_passed(models.build_models(self._warehouse, self._rules()))

    def refresh_marts(self) -> None:
        """Incrementally refresh the marts for the dates that changed."""
        print(
            "Refreshed dates:",
            *models.refresh_marts(self._warehouse, self._events(), self._rules()),
        )
        if not models.is_published(self._warehouse):
            models.publish_views(self._warehouse, self._rules())

    def check_models(self) -> bool:
        """Run data quality checks on the published models."""
        return _all_checks_passed(
            models.check_models(self._warehouse, models.read_models(self._warehouse))
        )

    def apply_rules(self, draft_rules: str) -> bool:
        """Activate the draft rules, rebuild the affected data and test the models."""
        report, checks = rule_changes.apply_rule_change(
            self._warehouse, self._read_rules(draft_rules)
        )
        _show_preview(report.filter("reclassified_events > 0").orderBy("event_date"))
        return _all_checks_passed(checks)

    def ai_dashboard(
        self,
        first: date,
        last: date | None = None,
        actor_types: controls.FilterValues = None,
        repos: controls.FilterValues = None,
        event_types: controls.FilterValues = None,
    ) -> None:
        """Refresh the tile tables of the AI agent dashboard."""
        staged_events = stage_events(self._events(), self._rules())
        filters = {
            "actor_types": actor_types,
            "repos": repos,
            "event_types": event_types,
        }
        tiles = dashboards.refresh_ai_dashboard(
            self._warehouse, staged_events, first, last, **filters
        )
        _show_preview(dashboards.describe_tiles(tiles))

    def activity_dashboard(
        self,
        first: date,
        last: date | None = None,
        event_types: controls.FilterValues = None,
        owners: controls.FilterValues = None,
        statuses: controls.FilterValues = None,
    ) -> None:
        """Refresh the tile tables of the activity dashboard."""
        inputs = (
            clean_events(self._events()),
            self._warehouse.table(tables.REPO_HEALTH).read(),
        )
        filters = {"event_types": event_types, "owners": owners, "statuses": statuses}
        tiles = dashboards.refresh_activity_dashboard(
            self._warehouse, *inputs, first, last, **filters
        )
        _show_preview(dashboards.describe_tiles(tiles))

    def count_events(
        self, first: date, last: date | None = None, output: str | None = None
    ) -> None:
        """Count rows, distinct ids and duplicates per date."""
        events = controls.filter_date_range(self._events(), "event_date", first, last)
        _write_or_show(audits.surplus_per_day(events).orderBy("event_date"), output)

    def reconcile(self, raw: str, first: date, last: date) -> bool:
        """Check that the fact table contains the same events as the raw folder."""
        reconciliation = ingest.reconcile(self._warehouse, raw, first, last)
        _show_preview(reconciliation.orderBy("event_date"))
        return reconciliation.filter("NOT in_sync").isEmpty()

    def review_rules(
        self,
        draft_rules: str,
        first: date,
        last: date | None = None,
        output: str | None = None,
    ) -> None:
        """Report how the draft rules would change actor classification."""
        events = controls.filter_date_range(self._events(), "event_date", first, last)
        _write_or_show(
            rule_reviews.rule_change_impact(
                events, self._rules(), self._read_rules(draft_rules)
            ),
            output,
        )

    def export(self, first: date, last: date, output: str) -> None:
        """Export the events in a date range as gzipped NDJSON."""
        export_ndjson(controls.lookup_events(self._events(), first, last), output)

    def restore(self, folder: str) -> bool:
        """Restore an export into the fact table, overwriting the date partitions it covers."""
        return _all_loaded(
            ingest.restore_from_export(self._warehouse, folder, self._options)
        )

    def export_reports(self, deliver: Sequence[str], as_of: date, output: str) -> None:
        """Export recurring reports in full as CSV, overwriting the previous exports."""
        reports.export_reports(self._warehouse, deliver, as_of, output)

    def lookup(
        self,
        first: date,
        last: date,
        repo_name: str | None = None,
        actor_login: str | None = None,
        event_type: str | None = None,
        output: str | None = None,
    ) -> None:
        """Look up events in a date range by repository, account or event type."""
        filters = {
            "repo_name": repo_name,
            "actor_login": actor_login,
            "event_type": event_type,
        }
        matching_events = controls.lookup_events(self._events(), first, last, **filters)
        _write_or_show(
            matching_events if output else matching_events.drop("payload"), output
        )

    def sql(self, statement: str, output: str | None = None) -> bool:
        """Query the tables and views. Every fact table scan requires a partition filter on event_date."""
        try:
            result_df = adhoc.guarded_query(self._warehouse, statement)
        except adhoc.QueryRejectedError as error:
            print("Refused:", error)
            return False
        _write_or_show(result_df, output)
        return True

    def report(self, names: Sequence[str], first: date, last: date) -> None:
        """Publish audit or analysis reports for a date range, each to a table of the same name."""
        period = reports.ReportPeriod(self._warehouse, self._rules(), first, last)
        for name in names:
            _show_preview(reports.publish_report(period, name))

    def stream(
        self,
        job: str,
        folder: str,
        checkpoint: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> None:
        """Run a streaming job on all available input or, with a trigger interval, until it is stopped."""
        read_events = partial(event_stream, self._spark, folder, files_per_batch)
        match job:
            case "ingest":
                lines = read_line_stream(self._spark, folder, files_per_batch)
                stream = streaming_ingest.ingest_archive(self._warehouse, lines)
            case "dedupe":
                stream = streaming_ingest.dedupe_events(self._warehouse, read_events())
            case "sessions":
                stream = sessions.actor_sessions(
                    self._warehouse, read_events(), self._rules()
                )
            case _:
                stream = STAGED_STREAMS[job](
                    self._warehouse, stage_events(read_events(), self._rules())
                )
        if interval is None:
            stream.catch_up(checkpoint)
        else:
            stream.start(checkpoint, interval).awaitTermination()

    def publish_streamed(self, dates: Sequence[date]) -> bool:
        """Overwrite date partitions in the fact table with the ingest stream's output."""
        return _all_loaded(
            streaming_ingest.publish_dates(self._warehouse, dates, self._options)
        )

    def snapshot(
        self,
        raw: str,
        first: date,
        last: date,
        data_dir: str,
        draft_rules: str | None = None,
    ) -> None:
        """Extract a date range into a new snapshot folder."""
        draft = self._read_rules(draft_rules) if draft_rules else None
        snapshots.take_snapshot(
            self._warehouse, raw, first, last, data_dir, self._rules(), draft
        )

    def query(self, name: str, data_dir: str, output: str | None = None) -> None:
        """Run a predefined query on a snapshot and show the result or write it as Parquet."""
        _write_or_show(all_queries()[name](self._spark, data_dir), output)


def _get_command_parameters(command: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(command).parameters.values())[1:]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with global options and a subcommand per public :class:`Commands` method."""
    parser = argparse.ArgumentParser("forgepulse", description=__doc__)
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine instead of a cluster"
    )
    parser.add_argument(
        "--database", default="forgepulse", help="the warehouse's database"
    )
    parser.add_argument("--location", help="where a new database keeps its tables")
    parser.add_argument(
        "--rules", help="Parquet table of actor rules, instead of those in force"
    )
    parser.add_argument(
        "--max-bad-records", type=int, default=LoadOptions.max_bad_records
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in vars(Commands).items():
        if name.startswith("_"):
            continue
        subcommand = subcommands.add_parser(
            name.replace("_", "-"), help=command.__doc__
        )
        subcommand.set_defaults(command=command)
        for parameter in _get_command_parameters(command):
            required_or_default = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            flag = f"--{parameter.name.replace('_', '-')}"
            subcommand.add_argument(
                flag, **OPTIONS[parameter.name], **required_or_default
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    settings = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("forgepulse").setLevel(logging.INFO)
    if spark is None:
        # The warehouse needs a persistent catalog, but a query's sandbox must not persist across runs.
        catalog = "in-memory" if settings.command is Commands.query else "hive"
        spark = build_session(
            settings.local_cores, {"spark.sql.catalogImplementation": catalog}
        )
    arguments = {
        p.name: getattr(settings, p.name)
        for p in _get_command_parameters(settings.command)
    }
    return int(settings.command(Commands(spark, settings), **arguments) is False)
