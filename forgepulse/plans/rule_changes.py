"""Apply new actor classification rules to a warehouse whose models are already built."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from forgepulse.operators import marts
from forgepulse.operators.actors import ACTOR_TYPES, ActorRules
from forgepulse.operators.rule_reviews import count_reclassified_events
from forgepulse.operators.staging import stage_events
from forgepulse.plans import models, tables
from forgepulse.session import cut_lineage, temporary_steps
from forgepulse.sources.warehouse import Warehouse

_METRIC_COLUMNS = ("agent_types", "ai_events", "ai_percentage")


def _get_ai_metrics(warehouse: Warehouse, suffix: str) -> DataFrame:
    """Return daily AI metrics from the timeline view and agent mart, adding ``suffix`` to their names."""
    agent_metrics = (
        warehouse.table(tables.AI_AGENT_STATS)
        .read()
        .groupBy(col("stats_date").alias("event_date"))
        .agg(
            count("*").alias("agent_types"),
            F.sum("total_events").alias("ai_events"),
            count_if(~col("actor_type").isin(*ACTOR_TYPES)).alias("unaccepted_rows"),
        )
    )
    timeline = warehouse.read("ai_ratio_timeline").select("event_date", "ai_percentage")
    metrics = timeline.join(agent_metrics, "event_date", "left").fillna(0)
    return metrics.withColumnsRenamed(
        {name: f"{name}_{suffix}" for name in _METRIC_COLUMNS}
    )


@temporary_steps()
def apply_rule_change(
    warehouse: Warehouse, rules: ActorRules
) -> tuple[DataFrame, models.ModelCheckResults]:
    """Reclassify all events with ``rules`` and return the ``rule_change`` report and model check results.

    The agent mart is the only materialized model that depends on the rules. It is rebuilt only for
    dates where an account that is AI under the old or new rules is reclassified. The rules are activated
    after the rebuild, so an interrupted run is safe to retry. Reapplying the active rules rebuilds nothing.
    """
    events_table = warehouse.table(tables.EVENTS)
    changes = (
        count_reclassified_events(
            events_table.read(), models.get_active_rules(warehouse), rules
        )
        .groupBy("event_date")
        .agg(
            F.sum("count").alias("reclassified_events"),
            expr("max(old_is_ai OR new_is_ai) AS rebuilt"),
        )
    )
    baseline = cut_lineage(
        _get_ai_metrics(warehouse, "before")
        .drop("unaccepted_rows")
        .join(changes, "event_date", "left")
        .fillna({"reclassified_events": 0, "rebuilt": False})
    )
    if dates := [
        day for (day,) in baseline.filter("rebuilt").select("event_date").collect()
    ]:
        agent_stats = marts.ai_agent_stats(
            stage_events(events_table.read(dates), rules)
        )
        warehouse.table(tables.AI_AGENT_STATS).replace_partitions(
            agent_stats, covering=dates
        )
    models.publish_views(warehouse, rules)

    metric_cols = [
        f"{name}_{suffix}" for name in _METRIC_COLUMNS for suffix in ("before", "after")
    ]
    comparison = baseline.join(_get_ai_metrics(warehouse, "after"), "event_date")
    report = warehouse.publish_report(
        "rule_change",
        comparison.select(
            "event_date",
            "reclassified_events",
            "rebuilt",
            *metric_cols,
            "unaccepted_rows",
        ),
    )
    return report, models.check_models(warehouse, models.read_models(warehouse))
