"""Data quality checks, load audits and reviews of the actor classification rules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forgepulse.operators import (
    audits,
    checks,
    flatten,
    marts,
    monitoring,
    rule_reviews,
)
from forgepulse.queries.archive import SCREENED_LINES_SQL
from forgepulse.queries.inputs import AS_OF, HISTORY_START, RUN_AT, Snapshot
from forgepulse.queries.models import (
    ACTOR_CLASSES_SQL,
    FIRST_MATCH_SQL,
    IDENTIFIED_EVENTS_SQL,
    LOGINS_SQL,
    REPO_HEALTH_SQL,
)
from forgepulse.schemas import NAMED_EVENT_TYPES, REQUIRED_COLUMNS


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in the required columns of transformed records before they are loaded."""
    records_df = Snapshot(spark, data_dir).dataset("transformed_events")
    violations_df = checks.not_null_violations(records_df, REQUIRED_COLUMNS)
    return violations_df.select("row_id", "column_name", "file_name")


NOT_NULL_VIOLATIONS_SQL = "\nUNION ALL ".join(
    f"SELECT row_id, '{name}' AS column_name, file_name FROM transformed_events WHERE {name} IS NULL"
    for name in REQUIRED_COLUMNS
)


def accepted_range_violations(
    spark: SparkSession, data_dir: str, low: float = 20, high: float = 100
) -> DataFrame:
    """Return out-of-range daily repository health scores; by default, those below the At Risk threshold."""
    mart_df = marts.repo_health(Snapshot(spark, data_dir).cleaned())
    violations_df = checks.accepted_range_violations(
        mart_df, "overall_health_score", low, high
    )
    return violations_df.select(
        "snapshot_date", "repo_full_name", "overall_health_score"
    )


ACCEPTED_RANGE_VIOLATIONS_SQL = f"""
SELECT snapshot_date, repo_full_name, overall_health_score
FROM ({REPO_HEALTH_SQL}) WHERE overall_health_score NOT BETWEEN 20 AND 100"""


def accepted_values_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transformed records for each event type that has no dedicated mart column."""
    records_df = Snapshot(spark, data_dir).dataset("transformed_events")
    return checks.accepted_values_violations(
        records_df, "event_type", NAMED_EVENT_TYPES
    )


ACCEPTED_VALUES_VIOLATIONS_SQL = f"""
SELECT event_type, count(*) AS failing_rows
FROM transformed_events WHERE event_type NOT IN {NAMED_EVENT_TYPES} GROUP BY 1"""


def duplicate_events(
    spark: SparkSession, data_dir: str, preview_of: date | None = None
) -> DataFrame:
    """Return all duplicate event IDs per date, or a short preview for the ``preview_of`` date."""
    events_df = Snapshot(spark, data_dir).events()
    if preview_of is None:
        return audits.duplicate_events(events_df)
    return audits.preview_duplicates(events_df, preview_of)


DUPLICATE_EVENTS_SQL = """
SELECT event_date, event_id, count(*) AS dup_count FROM fact_events GROUP BY ALL HAVING dup_count > 1"""


def events_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact table rows per date to verify loads."""
    return audits.events_per_day(Snapshot(spark, data_dir).events())


EVENTS_PER_DAY_SQL = (
    "SELECT event_date, count(*) AS events FROM fact_events GROUP BY 1 ORDER BY 1"
)


def hourly_load_audit(
    spark: SparkSession, data_dir: str, first: date = HISTORY_START, last: date = AS_OF
) -> DataFrame:
    """Flag hours that are missing from the fact table or were loaded more than once."""
    return audits.hourly_load_audit(Snapshot(spark, data_dir).events(), first, last)


HOURLY_LOAD_AUDIT_SQL = f"""
SELECT hour_start, count(event_id) AS row_count, count(DISTINCT event_id) AS distinct_ids,
       row_count / nullif(distinct_ids, 0) AS load_factor,
       CASE WHEN row_count = 0 THEN 'missing' WHEN load_factor >= 2 THEN 'repeated'
            ELSE 'ok' END AS finding
FROM generate_series(TIMESTAMPTZ '{HISTORY_START} 00:00:00+00', TIMESTAMPTZ '{AS_OF} 23:00:00+00',
                     INTERVAL 1 HOUR) hours(hour_start)
LEFT JOIN ({IDENTIFIED_EVENTS_SQL}) ON epoch(hour_start) = floor(epoch(created_at) / 3600) * 3600
GROUP BY 1"""


def volume_anomalies(
    spark: SparkSession, data_dir: str, first: date = HISTORY_START, last: date = AS_OF
) -> DataFrame:
    """Flag dates whose row count is far above or below the baseline for the same weekday."""
    return monitoring.volume_anomalies(Snapshot(spark, data_dir).events(), first, last)


VOLUME_ANOMALIES_SQL = f"""
WITH counts AS (SELECT event_date AS counted, count(*) AS n FROM fact_events GROUP BY 1),
compared AS (
    SELECT event_date, coalesce((SELECT n FROM counts WHERE counted = event_date), 0) AS events,
           (SELECT median(n) FROM counts WHERE event_date - counted IN (7, 14, 21, 28)) AS usual_events
    FROM (SELECT unnest(generate_series(DATE '{HISTORY_START}', DATE '{AS_OF}', INTERVAL 1 DAY))::DATE
              AS event_date))
SELECT *, events / usual_events AS ratio,
       CASE WHEN events = 0 THEN 'missing' WHEN usual_events IS NULL THEN 'no_baseline'
            WHEN 3 * events < 2 * usual_events THEN 'low'
            WHEN 2 * events > 3 * usual_events THEN 'high' ELSE 'ok' END AS finding
FROM compared"""


def load_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each date's load latency, measured from end of day, and its share of late-arriving events."""
    return monitoring.load_delays(Snapshot(spark, data_dir).events())


LOAD_DELAYS_SQL = """
SELECT event_date, count(*) AS events, min(delay) AS first_load_hours, max(delay) AS last_load_hours,
       count(*) FILTER (delay > 16) AS late_events, late_events / events AS late_share
FROM (SELECT event_date, (floor(epoch(loaded_at)) - epoch(event_date + 1)) / 3600 AS delay FROM fact_events)
GROUP BY 1"""


def reconcile_archive_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile valid archive lines with the fact table by event ID for each date."""
    snapshot = Snapshot(spark, data_dir)
    validated_df = flatten.validate_lines(snapshot.dataset("archive_lines"), RUN_AT)
    return audits.reconcile(validated_df.filter("reason IS NULL"), snapshot.events())


RECONCILE_ARCHIVE_WITH_TABLE_SQL = f"""
WITH archived AS (
    SELECT event_date, event_id, count(*) AS a FROM ({SCREENED_LINES_SQL})
    WHERE reason IS NULL AND event_id <> '' GROUP BY 1, 2),
stored AS (SELECT event_date, event_id, count(*) AS t FROM ({IDENTIFIED_EVENTS_SQL}) GROUP BY 1, 2)
SELECT event_date, coalesce(sum(a), 0)::BIGINT AS archive_rows,
       coalesce(sum(t), 0)::BIGINT AS table_rows,
       count(*) FILTER (a = t) AS matched_ids, count(*) FILTER (a <> t) AS miscounted_ids,
       count(*) FILTER (t IS NULL) AS only_in_archive, count(*) FILTER (a IS NULL) AS only_in_table,
       matched_ids = count(*) AS in_sync
FROM archived FULL JOIN stored USING (event_date, event_id) GROUP BY 1"""


def classify_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's classification and matching rule, to help find agents that no rule covers."""
    snapshot = Snapshot(spark, data_dir)
    return rule_reviews.classify_actors(snapshot.events(), snapshot.rules())


CLASSIFY_ACTORS_SQL = f"""
SELECT actor_login, rule_id, actor_type, is_ai_agent, count(*) AS events
FROM ({IDENTIFIED_EVENTS_SQL}) JOIN ({ACTOR_CLASSES_SQL}) ON login = actor_login GROUP BY ALL"""


def lookalike_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logins that match a rule only after normalization, to identify gaps in rule coverage."""
    snapshot = Snapshot(spark, data_dir)
    return rule_reviews.lookalike_logins(snapshot.events(), snapshot.rules())


LOOKALIKE_LOGINS_SQL = f"""
SELECT actor_login, account.actor_type, events, arg_min(match_text, listed.rule_id) AS resembles,
       arg_min(listed.actor_type, listed.rule_id) AS resembled_type
FROM ({CLASSIFY_ACTORS_SQL}) account JOIN actor_rules listed
    ON regexp_replace(lower(actor_login), '{rule_reviews.LOGIN_NORMALIZATION_PATTERN}', '', 'g')
        = regexp_replace(lower(match_text), '{rule_reviews.LOGIN_NORMALIZATION_PATTERN}', '', 'g')
WHERE match_kind IN ('exact', 'prefix')
  AND regexp_replace(lower(match_text), '{rule_reviews.LOGIN_NORMALIZATION_PATTERN}', '', 'g') <> ''
GROUP BY 1, 2, 3 HAVING account.actor_type <> resembled_type"""


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts, events and dates affected by reclassification under the draft rules."""
    snapshot = Snapshot(spark, data_dir)
    current_rules = snapshot.rules()
    draft_rules = snapshot.rules("draft_rules")
    return rule_reviews.rule_change_impact(
        snapshot.events(), current_rules, draft_rules
    )


RULE_CHANGE_IMPACT_SQL = f"""
SELECT in_force.actor_type AS old_type, in_force.is_ai_agent AS old_is_ai,
       draft.actor_type AS new_type, draft.is_ai_agent AS new_is_ai,
       count(DISTINCT actor_login) AS logins, count(*) AS events, count(DISTINCT event_date) AS dates
FROM ({IDENTIFIED_EVENTS_SQL})
JOIN ({ACTOR_CLASSES_SQL}) in_force ON in_force.login = actor_login
JOIN ({FIRST_MATCH_SQL.format(logins=LOGINS_SQL, rules="draft_rules")}) draft
    ON draft.login = actor_login
WHERE old_type <> new_type OR old_is_ai <> new_is_ai GROUP BY 1, 2, 3, 4"""
