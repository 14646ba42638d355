"""Jobs that store sketches or samples of the events and compute estimates from them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forgepulse.operators import sampling, sketches
from forgepulse.operators.actors import ActorRules
from forgepulse.operators.staging import filter_identified_events, stage_events
from forgepulse.plans import tables
from forgepulse.sources.warehouse import Warehouse


def update_rolling_reach(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Store reach summaries for the dates in ``staged``, then compute rolling reach from all stored summaries.

    The update is incremental: a daily run needs to pass only the new date, not the full 30-day window.
    """
    summaries = warehouse.table(tables.REACH_SUMMARIES)
    summaries.replace_partitions(sketches.reach_summaries(staged))
    return sketches.rolling_reach(summaries.read())


def refresh_event_sample(
    warehouse: Warehouse,
    events: DataFrame,
    rules: ActorRules,
    rate: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Overwrite the ``event_sample`` table and estimate each date's AI share from it."""
    sample = warehouse.table(tables.EVENT_SAMPLE)
    sample.replace_all(
        sampling.sample_events(filter_identified_events(events), rate, seed)
    )
    return sampling.estimate_ai_share(
        filter_identified_events(events), stage_events(sample.read(), rules)
    )
