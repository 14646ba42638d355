"""Fit a linear trend to the daily AI share and forecast it."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, datediff, dayofweek, lit, try_divide, when

from forgepulse.functions.calendar import date_spine, is_weekend


def forecast_ai_share(
    timeline_df: DataFrame, start_date: date, end_date: date, days_ahead: int = 30
) -> DataFrame:
    """Forecast the daily AI share using a linear trend with a weekend offset.

    The model is fitted by least squares from ``start_date`` to ``end_date``, with a pooled slope and
    separate weekday and weekend intercepts. The window functions process only one row per date.
    Predictions are null if the fit is not unique: either day type is missing, or each has just one date.
    """
    event_date = col("event_date")
    actual = col("actual_percentage")
    actuals_df = timeline_df.selectExpr(
        "event_date", "100 * ai_events / total_events AS actual_percentage"
    )
    is_training = actual.isNotNull() & (event_date <= end_date)
    x = datediff(event_date, lit(start_date))
    day_type_window = Window.partitionBy(is_weekend(dayofweek(event_date)))
    global_window = Window.partitionBy()
    centred_df = (
        date_spine(
            timeline_df.sparkSession,
            start_date,
            end_date + timedelta(days_ahead),
            "event_date",
        )
        .join(actuals_df, "event_date", "left")
        .withColumn("dx", x - avg(when(is_training, x)).over(day_type_window))
        .withColumn("level", avg(when(is_training, actual)).over(day_type_window))
    )
    dx, level = col("dx"), col("level")
    slope = try_divide(
        F.sum(when(is_training, dx * (actual - level))).over(global_window),
        F.sum(when(is_training, dx * dx)).over(global_window),
    )
    is_training_weekend = when(is_training, is_weekend(dayofweek(event_date)))
    has_both_day_types = F.min(is_training_weekend).over(global_window) != F.max(
        is_training_weekend
    ).over(global_window)
    predicted = when(has_both_day_types, level + slope * dx).alias(
        "predicted_percentage"
    )
    return centred_df.select(
        event_date, (event_date > end_date).alias("is_forecast"), actual, predicted
    )
