"""Daily repository health scores, each ranging from 0 to 100."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide, when

from forgepulse.functions.numbers import round_hundredths

# (minimum event count, score) and (minimum overall score, status), in descending threshold order.
ACTIVITY_BANDS = ((500, 100), (100, 80), (50, 60), (10, 40), (1, 20))
STATUS_BANDS = ((80, "Healthy"), (50, "Moderate"), (20, "At Risk"))

# Weights of the three component scores in the overall score.
ACTIVITY_WEIGHT = 0.4
DIVERSITY_WEIGHT = 0.3
CONSISTENCY_WEIGHT = 0.3


def _map_to_band(
    value: Column, bands: Sequence[tuple[int, int | str]], default: int | str
) -> Column:
    cases = [when(value >= threshold, result) for threshold, result in bands]
    return coalesce(*cases, lit(default))


def activity_score(total_events: Column) -> Column:
    """Map the total event count to an activity score."""
    return _map_to_band(total_events, ACTIVITY_BANDS, 0).cast("bigint")


def diversity_score(
    pushes: Column,
    pull_requests: Column,
    comments: Column,
    stars: Column,
    forks: Column,
) -> Column:
    """Score 20 points per event type present. Stars and forks alone show no development activity and score 0."""
    num_event_types = sum(
        (n > 0).cast("int") for n in (pushes, pull_requests, comments, stars, forks)
    )
    return when(
        pushes + pull_requests + comments > 0, num_event_types * 20.0
    ).otherwise(0.0)


def consistency_score(stddev: Column, mean: Column) -> Column:
    """Return 100 minus the coefficient of variation in percent, floored at 0; null if ``stddev`` is null."""
    score = 100 - try_divide(stddev, mean) * 100
    return when((mean == 0) | (score < 0), 0.0).otherwise(score)


def overall_health_score(
    activity: Column, diversity: Column, consistency: Column
) -> Column:
    """Return the weighted mean of the three scores, rounded to two decimals; null if any score is null."""
    return round_hundredths(
        activity * ACTIVITY_WEIGHT
        + diversity * DIVERSITY_WEIGHT
        + consistency * CONSISTENCY_WEIGHT
    )


def health_status(overall_score: Column) -> Column:
    """Map an overall score to a status label. A null score maps to ``Critical``."""
    return _map_to_band(overall_score, STATUS_BANDS, "Critical")
