"""The staging model: row-level cleaning upstream of every mart and report.

Nothing here shuffles, and columns that a consumer does not use are pruned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from forgepulse.functions.calendar import SECONDS_PER_DAY, SECONDS_PER_HOUR, THURSDAY
from forgepulse.operators.actors import ActorRules

_IS_IDENTIFIED = "event_id != '' AND event_date IS NOT NULL"

# Written as SQL expressions so that the DataFrame and the catalog view share one definition.
_CLEANED_COLUMNS = (
    "event_id",
    "event_type",
    "actor_login",
    "lower(actor_login) AS actor_login_lower",
    "repo_name",
    "repo_owner",
    "substring_index(repo_name, '/', 1) AS repo_owner_parsed",
    "if(contains(repo_name, '/'), split_part(repo_name, '/', 2), NULL) AS repo_name_parsed",
    "created_at",
    "event_date",
    "date_sub(event_date, dayofweek(event_date) - 1) AS event_week",
    "trunc(event_date, 'month') AS event_month",
    f"pmod(floor(unix_seconds(created_at) / {SECONDS_PER_HOUR}), 24) AS event_hour",
    f"pmod(floor(unix_seconds(created_at) / {SECONDS_PER_DAY}) + {THURSDAY - 1}, 7) + 1 AS day_of_week",
    "payload",
    "public",
    "loaded_at",
    "event_id IS NOT NULL AND event_id != '' AS is_valid_event",
    "actor_login IS NOT NULL AND actor_login != '' AS is_valid_actor",
    "repo_name IS NOT NULL AND repo_name != '' AS is_valid_repo",
)


def filter_identified_events(events: DataFrame) -> DataFrame:
    """Keep events that have an id and a date. Duplicates and empty logins or names are retained."""
    return events.filter(_IS_IDENTIFIED)


def clean_events(events: DataFrame) -> DataFrame:
    """Keep events that have an id and a date, and add parsed names, calendar fields and validity flags.

    Week and month are derived from the source's date; hour and weekday from the UTC timestamp.
    """
    return filter_identified_events(events).selectExpr(*_CLEANED_COLUMNS)


def stage_events(events: DataFrame, rules: ActorRules) -> DataFrame:
    """Apply :func:`clean_events` and add the classification columns ``is_ai_agent`` and ``actor_type``."""
    return rules.classify(clean_events(events))


def build_staging_query(table_name: str, rules: ActorRules) -> str:
    """Return the SQL equivalent of :func:`stage_events` for the table ``table_name``."""
    class_exprs = [f"{sql} AS {name}" for name, sql in rules.class_columns().items()]
    return f"SELECT {', '.join([*_CLEANED_COLUMNS, *class_exprs])} FROM {table_name} WHERE {_IS_IDENTIFIED}"


def filter_ai_events(staged: DataFrame) -> DataFrame:
    """Keep only events from AI coding agents."""
    return staged.filter("is_ai_agent")
