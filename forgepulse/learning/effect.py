"""Estimate the effect of AI agent adoption on repositories with matched difference-in-differences.

An adopter's change from the weeks before its first AI event to the weeks after is compared with the
change, over the same calendar weeks, in repositories that had not yet adopted (risk-set matching).
Matching is stratified, so no pairwise join between repositories is needed.

An adopter is by definition active in its adoption week, and so more likely than others to stay active.
Controls are therefore matched on human activity in and before that week, and have a regular bot event
in place of the agent event. Control selection uses no later information. Some controls adopt later,
so the estimate is the effect of adopting now versus later or never.

The estimate is observational and relies on the parallel trends assumption.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    date_sub,
    explode,
    expr,
    floor,
    inline,
    isnotnull,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from forgepulse.functions.calendar import week_start
from forgepulse.functions.names import repo_full_name
from forgepulse.functions.numbers import total
from forgepulse.operators import marts
from forgepulse.operators.actors import HUMAN
from forgepulse.session import cut_lineage

# Standard normal critical value for a two-sided 95% confidence interval.
Z_95 = 1.96

_STRATUM_COLUMNS = [
    "outcome",
    "cohort_week",
    "humans_before",
    "bots_before",
    "humans_that_week",
]


def build_weekly_panel(staged_df: DataFrame) -> DataFrame:
    """Aggregate activity and health by repository and week, and add each repository's ``first_ai_week``.

    AI agent events are excluded from the health score because they would inflate it.
    """
    join_keys = ["repo_full_name", "snapshot_date"]
    health_df = marts.repo_health(staged_df.filter("NOT is_ai_agent")).select(
        *join_keys, "overall_health_score"
    )
    daily_df = (
        staged_df.filter(col("repo_name").contains("/"))
        .groupBy(
            repo_full_name(col("repo_name")).alias(join_keys[0]),
            col("event_date").alias(join_keys[1]),
        )
        .agg(
            F.count("*").alias("events"),
            count_if(col("actor_type") == HUMAN).alias("human_events"),
            F.max("is_ai_agent").alias("has_ai"),
        )
    )
    first_ai_week = F.min(when(col("has_ai"), col("week"))).over(
        Window.partitionBy(join_keys[0])
    )
    return (
        daily_df.join(health_df, join_keys, "left")
        .groupBy("repo_full_name", week_start(col("snapshot_date")).alias("week"))
        .agg(
            F.sum("events").alias("events"),
            F.sum("human_events").alias("human_events"),
            count_if(col("human_events") > 0).alias("human_days"),
            F.sum("overall_health_score").alias("summed_scores"),
            F.count("overall_health_score").alias("scored_days"),
            F.max("has_ai").alias("has_ai"),
        )
        .withColumn("first_ai_week", first_ai_week)
    )


def _sum_in_period(column: str, in_period: Column) -> Column:
    return total(when(in_period, col(column)))


def _outcome_aggregates(in_period: Column, weeks: int) -> dict[str, Column]:
    return {
        "human_events_per_week": _sum_in_period("human_events", in_period) / weeks,
        "human_active_days_per_week": _sum_in_period("human_days", in_period) / weeks,
        "health_score": try_divide(
            _sum_in_period("summed_scores", in_period),
            _sum_in_period("scored_days", in_period),
        ),
    }


def _bucket_count(count: Column) -> Column:
    """Bucket a count on a base-1.5 log scale. The smallest counts each get their own bucket."""
    return floor(log(1.5, count + 1))


def _build_observations(panel_df: DataFrame, cohorts: Column, weeks: int) -> DataFrame:
    """Compute pre- and post-period outcomes for each week a repository was active and eligible to adopt."""
    offset = col("offset")
    cohort_week = col("cohort_week")
    first_ai_week = col("first_ai_week")
    before = _outcome_aggregates(offset < 0, weeks)
    after = _outcome_aggregates(offset > 0, weeks)
    outcome_structs = [
        struct(
            lit(name).alias("outcome"),
            before[name].alias("before"),
            after[name].alias("after"),
        )
        for name in before
    ]
    human_events_before = _sum_in_period("human_events", offset < 0)
    return (
        panel_df.withColumn("offset", explode(sequence(lit(-weeks), lit(weeks))))
        .withColumn("cohort_week", date_sub("week", offset * 7))
        .filter(cohorts & (first_ai_week.isNull() | (first_ai_week >= cohort_week)))
        .groupBy(
            "repo_full_name",
            cohort_week,
            first_ai_week.eqNullSafe(cohort_week).alias("adopts"),
        )
        .agg(
            _bucket_count(human_events_before).alias("humans_before"),
            _bucket_count(
                _sum_in_period("events", offset < 0) - human_events_before
            ).alias("bots_before"),
            _bucket_count(_sum_in_period("human_events", offset == 0)).alias(
                "humans_that_week"
            ),
            F.max(when(offset == 0, col("events") > col("human_events"))).alias(
                "has_automation"
            ),
            array(*outcome_structs).alias("outcomes"),
        )
        .filter("has_automation IS NOT NULL")
        .select("*", inline("outcomes"))
        .drop("outcomes")
    )


def _filter_comparable(observations_df: DataFrame) -> DataFrame:
    """Keep observations with an automated event in the cohort week, since every adopter has one.

    The filter is skipped for weeks in which no control has an automated event.
    """
    weeks_df = observations_df.groupBy("cohort_week").agg(
        expr("max(has_automation AND NOT adopts) AS has_bots")
    )
    return observations_df.join(weeks_df, "cohort_week").filter(
        "has_automation OR NOT has_bots"
    )


def _standard_errors(
    observations_df: DataFrame, matched_strata_df: DataFrame
) -> DataFrame:
    """Compute the standard error (``spread``) of each outcome's summed effect.

    Errors are clustered by repository because one repository can appear in many cohort weeks.
    """
    residual = expr(
        """if(adopts, after - before - (adopters_after - adopters_before),
              (comparison_after - comparison_before - (after - before)) * adopters / comparisons)"""
    )
    # Apply Bessel's correction: subtracting the group mean shrinks residuals, to zero in a single-row group.
    group_size = when(col("adopts"), col("adopters")).otherwise(col("comparisons"))
    singleton_residual = when(col("adopts"), col("difference")).otherwise(0)
    corrected = when(
        group_size > 1, residual * sqrt(group_size / (group_size - 1))
    ).otherwise(singleton_residual)
    return (
        observations_df.filter("after - before IS NOT NULL")
        .join(matched_strata_df, _STRATUM_COLUMNS)
        .groupBy("outcome", "repo_full_name")
        .agg(F.sum(corrected).alias("influence"))
        .groupBy("outcome")
        .agg(sqrt(F.sum(col("influence") ** 2)).alias("spread"))
    )


def ai_adoption_effect(
    panel_df: DataFrame,
    start_date: date,
    end_date: date,
    weeks: int = 3,
    cohorts: Column | None = None,
) -> DataFrame:
    """Estimate each outcome's ``effect``, with its confidence interval and both groups' pre/post means.

    ``start_date`` and ``end_date`` bound the observed history, and ``cohorts`` optionally filters on
    ``cohort_week``. The adoption week itself is excluded from the outcomes. ``unmatched_adopters`` counts
    adopters that are too close to either end of the history, lack a pre or post value, or have no control.
    """
    cohorts = lit(True) if cohorts is None else cohorts
    observations_df = _filter_comparable(
        cut_lineage(_build_observations(panel_df, cohorts, weeks))
    )
    cohort_range = start_date + timedelta(weeks=weeks), end_date - timedelta(
        weeks=weeks, days=6
    )
    is_eligible = col("cohort_week").between(*cohort_range) & expr(
        "after - before IS NOT NULL"
    )
    group_filters = {
        "adopters": is_eligible & col("adopts"),
        "comparison": is_eligible & ~col("adopts"),
    }
    means = {
        f"{group}_{period}": avg(when(in_group, col(period)))
        for group, in_group in group_filters.items()
        for period in ("before", "after")
    }
    strata_df = cut_lineage(
        observations_df.groupBy(_STRATUM_COLUMNS)
        .agg(
            count_if("adopts").alias("all_adopters"),
            count_if(group_filters["adopters"]).alias("adopters"),
            count_if(group_filters["comparison"]).alias("comparisons"),
            *[mean.alias(name) for name, mean in means.items()],
        )
        .selectExpr(
            "*",
            "adopters_after - adopters_before - (comparison_after - comparison_before) AS difference",
        )
    )
    is_matched = isnotnull("difference")
    weight = when(is_matched, col("adopters"))
    effect = col("effect")
    margin = Z_95 * col("std_error")
    return (
        strata_df.groupBy("outcome")
        .agg(
            total(weight).alias("matched_adopters"),
            (F.sum("all_adopters") - total(weight)).alias("unmatched_adopters"),
            total(when(is_matched, col("comparisons"))).alias("comparisons"),
            *[
                (F.sum(weight * col(name)) / F.sum(weight)).alias(name)
                for name in means
            ],
            (F.sum(weight * col("difference")) / F.sum(weight)).alias("effect"),
        )
        .join(
            _standard_errors(observations_df, strata_df.filter(is_matched)),
            "outcome",
            "left",
        )
        .withColumn("std_error", try_divide("spread", "matched_adopters"))
        .withColumns({"effect_low": effect - margin, "effect_high": effect + margin})
        .drop("spread")
    )
