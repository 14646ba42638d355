"""Window helpers for rankings, percentages and averages in reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, desc, expr, row_number, unix_date

from forgepulse.functions.numbers import percentage


def top_k(df: DataFrame, name: str, metric: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``metric``, ranked in ``rank_no``, breaking ties by ``name``.

    Each task keeps only its local top ``k`` rows, which avoids a global sort.
    """
    sort_order = [desc(metric), asc(name)]
    other_columns = [column for column in df.columns if column != name]
    rank_no = row_number().over(Window.orderBy(*sort_order)).alias("rank_no")
    return df.orderBy(*sort_order).limit(k).select(name, rank_no, *other_columns)


def percent_of_total(count_col: str) -> Column:
    """Return each row's count as a percentage of the total. Intended for one row per category."""
    return percentage(col(count_col), F.sum(count_col).over(Window.partitionBy()))


def period_average(daily_total: Column) -> Column:
    """Return the overall mean on every row. Intended for a few rows per date, one of which is non-null."""
    return avg(daily_total).over(Window.partitionBy())


def trailing_days_window(
    partition_cols: Sequence[str], date_col: str, days: int
) -> Window:
    """Return a range window of ``days`` calendar days, ending on the current row's date."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(unix_date(date_col))
        .rangeBetween(1 - days, 0)
    )


def moving_average(
    value_col: str, partition_cols: Sequence[str], date_col: str, days: int = 7
) -> Column:
    """Return the mean over the trailing calendar days. Missing days are skipped, not counted as zero."""
    return avg(value_col).over(trailing_days_window(partition_cols, date_col, days))


def hour_heatmap(cleaned: DataFrame, group_col: str) -> DataFrame:
    """Pivot event counts per ``group_col`` into the 24 columns ``hour_0`` to ``hour_23``."""
    hourly_counts = cleaned.groupBy(group_col, "event_hour").count()
    hour_columns = [
        expr(f"sum(if(event_hour = {hour}, count, 0)) AS hour_{hour}")
        for hour in range(24)
    ]
    return hourly_counts.groupBy(group_col).agg(*hour_columns)
