"""Date range filters, dashboard filters and lookups. All predicates are pushed down to the scan."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, lit, when

from forgepulse.functions.names import owner_segment
from forgepulse.schemas import EVENT_COLUMNS

# Allowed values for a filter. None means that the filter is not set.
FilterValues = Collection[str] | None


def filter_date_range(
    df: DataFrame, date_col: str, first: date | None, last: date | None
) -> DataFrame:
    """Filter to dates between ``first`` and ``last``, inclusive. None leaves that end unbounded."""
    if first is not None and last is not None and first > last:
        raise ValueError(f"The first date {first} is after the last date {last}.")
    if first is not None:
        df = df.filter(col(date_col) >= first)
    if last is not None:
        df = df.filter(col(date_col) <= last)
    return df


def filter_last_n_days(
    df: DataFrame, date_col: str, as_of: date, days: int
) -> DataFrame:
    """Filter to dates on or after ``as_of - days``. The range has no upper bound."""
    return filter_date_range(df, date_col, as_of - timedelta(days=days), None)


def _build_filter_condition(choices: Mapping[str, FilterValues]) -> Column:
    condition = lit(True)
    for column, values in choices.items():
        if isinstance(values, str):
            raise TypeError(
                f"The control on {column} takes a list of values, not one text."
            )
        if values is not None:
            condition &= col(column).isin(list(values))
    return condition


def apply_filters(df: DataFrame, **choices: FilterValues) -> DataFrame:
    """Return the rows that match all active filters, e.g. ``event_type=["PushEvent"]``."""
    return df.filter(_build_filter_condition(choices))


def apply_filter_presets(
    mart: DataFrame,
    presets: Mapping[str, Mapping[str, FilterValues]],
    keys: Collection[str],
) -> DataFrame:
    """Return each row once per matching filter preset, with the preset name in ``setting``, in one scan.

    Filters on the mart's ``keys`` also form a separate predicate that can be pushed below its aggregation.
    """
    key_filters = [
        _build_filter_condition({key: choices.get(key) for key in keys})
        for choices in presets.values()
    ]
    matches = array(
        *(
            when(_build_filter_condition(choices), name)
            for name, choices in presets.items()
        )
    )
    return mart.filter(reduce(or_, key_filters, lit(False))).withColumn(
        "setting", explode(array_compact(matches))
    )


def lookup_events(
    events: DataFrame,
    first: date,
    last: date,
    *,
    repo_name: str | None = None,
    actor_login: str | None = None,
    event_type: str | None = None,
    columns: Sequence[str] = EVENT_COLUMNS,
) -> DataFrame:
    """Look up events by date range and, optionally, by the fact table's clustering keys.

    Both dates are required to prevent an accidental full table scan.
    """
    if first is None or last is None:
        raise ValueError("A lookup needs a first and a last date.")
    keys = {
        "repo_name": repo_name,
        "actor_login": actor_login,
        "event_type": event_type,
    }
    choices = {column: [value] for column, value in keys.items() if value is not None}
    return apply_filters(
        filter_date_range(events, "event_date", first, last), **choices
    ).select(*columns)


def filter_values(events: DataFrame) -> DataFrame:
    """Return the distinct values for the event type, repository and owner filters, in one scan."""
    repo = col("repo_name")
    owner = when(repo.contains("/"), owner_segment(repo))
    return (
        events.select("event_type", repo, owner.alias("repo_owner"))
        .unpivot([], None, "control", "filter_value")
        .filter(col("filter_value").isNotNull())
        .distinct()
    )
