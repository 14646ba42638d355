"""Audit and analysis reports over a date range, each written to a warehouse table of the same name.

The date range filters a report's output. Values that depend on other dates, such as first AI events,
fork origins, pull request closures and prediction labels, are derived from the full history.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from forgepulse.functions.calendar import utc_date, week_start
from forgepulse.learning import effect, forecast
from forgepulse.operators import (
    adoption,
    ai_reports,
    audits,
    marts,
    monitoring,
    network,
    payloads,
    rule_reviews,
    sketches,
)
from forgepulse.operators.actors import ActorRules
from forgepulse.operators.controls import (
    filter_values,
    filter_last_n_days,
    filter_date_range,
)
from forgepulse.operators.staging import stage_events
from forgepulse.plans import estimates, models, scoring, tables
from forgepulse.session import run_concurrently, temporary_steps
from forgepulse.sources.csv_reports import CsvFolder
from forgepulse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ReportPeriod:
    """Report inputs from the warehouse for the dates ``first`` to ``last``, inclusive."""

    warehouse: Warehouse
    rules: ActorRules
    first: date
    last: date

    @property
    def history(self) -> DataFrame:
        """The full fact table, for reports that also need dates outside the period."""
        return self.warehouse.table(tables.EVENTS).read()

    @property
    def events(self) -> DataFrame:
        """The period's fact rows."""
        return filter_date_range(self.history, "event_date", self.first, self.last)

    @property
    def staged(self) -> DataFrame:
        """The period's staged events."""
        return stage_events(self.events, self.rules)

    @property
    def staged_history(self) -> DataFrame:
        """The staged events for all dates."""
        return stage_events(self.history, self.rules)

    @property
    def repo_health(self) -> DataFrame:
        """The period's rows from the health mart, as of its last build."""
        return (
            self.warehouse.table(tables.REPO_HEALTH)
            .read()
            .filter(self.covers(col("snapshot_date")))
        )

    @property
    def agent_stats(self) -> DataFrame:
        """The period's rows from the AI agent mart, as of its last build."""
        return (
            self.warehouse.table(tables.AI_AGENT_STATS)
            .read()
            .filter(self.covers(col("stats_date")))
        )

    def covers(self, date_col: Column) -> Column:
        """Return a predicate matching dates within the period."""
        return date_col.between(self.first, self.last)

    def happened(self, timestamp_col: str) -> Column:
        """Return a predicate matching timestamps whose UTC date is within the period."""
        return self.covers(utc_date(col(timestamp_col)))

    def overlaps(self, week_start_col: str) -> Column:
        """Return a predicate matching weeks that overlap the period."""
        return col(week_start_col).between(week_start(lit(self.first)), self.last)


def _hourly_load_audit(period: ReportPeriod) -> DataFrame:
    """Audit hourly loads. Also reads adjacent dates, as ``event_date`` can be a day off the UTC date."""
    one_day = timedelta(days=1)
    events = filter_date_range(
        period.history, "event_date", period.first - one_day, period.last + one_day
    )
    return audits.hourly_load_audit(events, period.first, period.last)


def _forecast_ai_share(period: ReportPeriod) -> DataFrame:
    return forecast.forecast_ai_share(
        marts.ai_ratio_timeline(period.staged), period.first, period.last
    )


def _predict_ai_adoption(period: ReportPeriod) -> DataFrame:
    return scoring.score_adoption(
        period.warehouse, period.staged_history, period.last + timedelta(days=1)
    )


def _ai_adoption_effect(period: ReportPeriod) -> DataFrame:
    dates = [
        *map(date.fromisoformat, period.warehouse.table(tables.EVENTS).partitions())
    ] or [period.first]
    panel = effect.build_weekly_panel(period.staged_history)
    return effect.ai_adoption_effect(
        panel, min(dates), max(dates), cohorts=period.overlaps("cohort_week")
    )


def _ai_adoption_cohorts(period: ReportPeriod) -> DataFrame:
    return adoption.ai_adoption_cohorts(period.staged_history).filter(
        period.overlaps("cohort_week")
    )


def _owner_adoption(period: ReportPeriod) -> DataFrame:
    staged_to_date = filter_date_range(
        period.staged_history, "event_date", None, period.last
    )
    return adoption.owner_adoption(staged_to_date, since=period.first)


def _fork_family_activity(period: ReportPeriod) -> DataFrame:
    events_to_date = filter_date_range(period.history, "event_date", None, period.last)
    return network.fork_family_activity(period.staged, events_to_date)


def _run_pull_request_report(
    report: Callable[..., DataFrame], period: ReportPeriod
) -> DataFrame:
    return report(period.history, period.rules, opened=period.happened("opened_at"))


REPORTS: dict[str, Callable[[ReportPeriod], DataFrame]] = {
    "duplicate_events": lambda p: audits.duplicate_events(p.events),
    "duplicate_preview": lambda p: audits.preview_duplicates(p.history, p.last),
    "agent_summary": lambda p: ai_reports.agent_summary(p.agent_stats),
    "adoption_detail": lambda p: ai_reports.adoption_detail(
        marts.ai_ratio_timeline(p.staged)
    ),
    "actor_type_share": lambda p: ai_reports.actor_type_share(p.staged),
    "top_ai_repos": lambda p: ai_reports.top_ai_repos(p.staged),
    "filter_values": lambda p: filter_values(p.staged),
    "hourly_load_audit": _hourly_load_audit,
    "volume_anomalies": lambda p: monitoring.volume_anomalies(
        p.history, p.first, p.last
    ),
    "load_delays": lambda p: monitoring.load_delays(p.events),
    "table_layout": lambda p: audits.describe_layout(p.events),
    "payload_key_profile": lambda p: payloads.payload_key_profile(p.events),
    "classify_actors": lambda p: rule_reviews.classify_actors(p.events, p.rules),
    "lookalike_logins": lambda p: rule_reviews.lookalike_logins(p.events, p.rules),
    "period_adoption": lambda p: adoption.period_adoption(p.staged),
    "owner_adoption": _owner_adoption,
    "ai_adoption_cohorts": _ai_adoption_cohorts,
    "agent_overlap": lambda p: adoption.agent_overlap(p.staged),
    "health_by_ai_use": lambda p: adoption.health_by_ai_use(
        adoption.flag_ai_days(p.repo_health, p.staged)
    ),
    "health_status_transitions": lambda p: adoption.health_status_transitions(
        p.repo_health
    ),
    "pull_request_outcomes": partial(
        _run_pull_request_report, payloads.pull_request_outcomes
    ),
    "pull_request_reviews": partial(
        _run_pull_request_report, payloads.pull_request_reviews
    ),
    "ai_authored_commits": lambda p: payloads.ai_authored_commits(p.events, p.rules),
    "repo_communities": lambda p: network.repo_communities(p.staged),
    "repo_influence_rank": lambda p: network.repo_influence_rank(p.staged),
    "fork_lineage": lambda p: network.fork_lineage(p.history).filter(
        p.happened("forked_at")
    ),
    "fork_family_activity": _fork_family_activity,
    "approx_daily_uniques": lambda p: sketches.approx_daily_uniques(p.staged),
    "approx_rolling_reach": lambda p: estimates.update_rolling_reach(
        p.warehouse, p.staged
    ),
    "approx_repo_activity_quantiles": lambda p: sketches.repo_activity_quantiles(
        p.staged
    ),
    "approx_heavy_hitters": lambda p: sketches.heavy_hitters(p.staged),
    "sample_events": lambda p: estimates.refresh_event_sample(
        p.warehouse, p.events, p.rules
    ),
    "predict_automated_actors": lambda p: scoring.score_automation(
        p.warehouse, p.staged, p.rules
    ),
    "predict_ai_adoption": _predict_ai_adoption,
    "segment_repos": lambda p: scoring.segment_repos(p.warehouse, p.staged),
    "forecast_ai_share": _forecast_ai_share,
    "ai_adoption_effect": _ai_adoption_effect,
}


def publish_report(period: ReportPeriod, name: str) -> DataFrame:
    """Compute one of :data:`REPORTS`, overwrite its table and return the stored result."""
    with temporary_steps():
        return period.warehouse.publish_report(name, REPORTS[name](period))


def build_scheduled_reports(warehouse: Warehouse, as_of: date) -> dict[str, DataFrame]:
    """Build the scheduled reports from the published models, each over its standard lookback window.

    ``duplicate_events`` covers all dates, and ``duplicates_of_date`` only ``as_of``.
    """
    published = models.read_models(warehouse)
    events = published["fact_events"]
    staged = published["stage_events"]
    agent_stats = filter_last_n_days(
        published["ai_agent_stats"], "stats_date", as_of, 30
    )
    return {
        "agent_summary": ai_reports.agent_summary(agent_stats),
        "adoption_detail": ai_reports.adoption_detail(published["ai_ratio_timeline"]),
        "actor_type_share": ai_reports.actor_type_share(
            filter_last_n_days(staged, "event_date", as_of, 7)
        ),
        "top_ai_repos": ai_reports.top_ai_repos(
            filter_last_n_days(staged, "event_date", as_of, 30)
        ),
        "filter_values": filter_values(staged),
        "duplicate_events": audits.duplicate_events(events),
        "duplicates_of_date": audits.duplicate_events(
            filter_date_range(events, "event_date", as_of, as_of)
        ),
    }


def export_reports(
    warehouse: Warehouse, names: Iterable[str], as_of: date, output_dir: str
) -> dict[str, DataFrame]:
    """Export the named reports from :func:`build_scheduled_reports` in full to CSV and read them back."""
    reports, folder, names = (
        build_scheduled_reports(warehouse, as_of),
        CsvFolder(warehouse, output_dir),
        sorted(set(names)),
    )
    if unknown := set(names) - set(reports):
        raise ValueError(
            f"{sorted(unknown)} are not among the reports {list(reports)}."
        )
    write_tasks = [partial(folder.deliver, name, reports[name]) for name in names]
    return dict(
        zip(names, run_concurrently(warehouse.spark, *write_tasks), strict=True)
    )
