"""Volume and freshness checks that detect bad or late loads, which row-level assertions cannot catch."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    dayofweek,
    percentile,
    unix_date,
    unix_seconds,
    when,
)

from forgepulse.functions.calendar import SECONDS_PER_DAY, SECONDS_PER_HOUR, date_spine
from forgepulse.operators.controls import filter_date_range

# Load SLA in hours after the event date ends: the daily run starts at noon and may take four hours.
LOAD_DEADLINE_HOURS = 16


def volume_anomalies(
    events: DataFrame,
    start_date: date,
    end_date: date,
    lookback_weeks: int = 4,
    factor: float = 1.5,
) -> DataFrame:
    """Compare daily row counts with ``usual_events``, the median for the same weekday in prior weeks.

    Dates that deviate by more than ``factor`` are flagged ``low`` or ``high``, e.g. after a partial or
    duplicate load. Dates without rows are flagged ``missing`` and excluded from the baseline.
    """
    day = col("event_date")
    row_count = col("events")
    baseline = col("usual_events")
    lookback_start = start_date - timedelta(weeks=lookback_weeks)
    counts = (
        filter_date_range(events, "event_date", lookback_start, end_date)
        .groupBy(day)
        .agg(count("*").alias("events"))
    )
    baseline_window = (
        Window.partitionBy(dayofweek(day)).orderBy(day).rowsBetween(-lookback_weeks, -1)
    )
    finding = (
        when(row_count == 0, "missing")
        .when(baseline.isNull(), "no_baseline")
        .when(row_count * factor < baseline, "low")
        .when(row_count > baseline * factor, "high")
        .otherwise("ok")
    )
    return (
        date_spine(events.sparkSession, lookback_start, end_date, "event_date")
        .join(counts, "event_date", "left")
        .withColumn("usual_events", percentile(row_count, 0.5).over(baseline_window))
        .filter(day >= start_date)
        .fillna(0, "events")
        .withColumns({"ratio": row_count / baseline, "finding": finding})
    )


def load_delays(
    events: DataFrame, deadline_hours: float = LOAD_DEADLINE_HOURS
) -> DataFrame:
    """Report each date's load delay in hours after the end of the day, and count rows past the deadline."""
    end_of_day = (unix_date("event_date") + 1).cast("bigint") * SECONDS_PER_DAY
    delay_hours = (unix_seconds("loaded_at") - end_of_day) / SECONDS_PER_HOUR
    row_count = count("*")
    late_count = count_if(delay_hours > deadline_hours)
    return events.groupBy("event_date").agg(
        row_count.alias("events"),
        F.min(delay_hours).alias("first_load_hours"),
        F.max(delay_hours).alias("last_load_hours"),
        late_count.alias("late_events"),
        (late_count / row_count).alias("late_share"),
    )
