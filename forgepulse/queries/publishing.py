"""Consumer-facing warehouse queries: catalog, ad-hoc SQL, report exports and rule changes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, octet_length

from forgepulse.functions.numbers import total
from forgepulse.operators.actors import ACTOR_TYPES
from forgepulse.plans import adhoc, models, reports, rule_changes
from forgepulse.queries import activity_dashboard, ai_dashboard, quality
from forgepulse.queries.inputs import AS_OF, Sandbox
from forgepulse.queries.models import (
    FIRST_MATCH_SQL,
    LOGINS_SQL,
    REPO_HEALTH_SQL,
    STAGE_EVENTS_SQL,
)
from forgepulse.session import create_small_df


def _create_published_sandbox(spark: SparkSession, data_dir: str) -> Sandbox:
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore_events()
    models.publish_models(sandbox.warehouse, sandbox.rules())
    return sandbox


def publish_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table and the models, then list their columns from a new session."""
    return models.describe_catalog(
        _create_published_sandbox(spark, data_dir).warehouse.new_session()
    )


# Examples of statements that the partition filter check accepts and rejects.
SAMPLE_STATEMENTS = (
    "SELECT * FROM fact_events WHERE event_date >= '2024-01-01'",
    "SELECT * FROM fact_events",
    "SELECT * FROM fact_events WHERE created_at >= '2024-04-01'",
    "SELECT * FROM fact_events WHERE event_date = '2024-04-04' OR event_type = 'PushEvent'",
    "SELECT * FROM stage_events WHERE event_date >= '2024-03-11' AND is_ai_agent",
    "SELECT * FROM stage_events WHERE is_ai_agent",
    """SELECT * FROM fact_events WHERE event_date = '2024-04-04'
       AND repo_name IN (SELECT repo_name FROM fact_events WHERE event_type = 'ForkEvent')""",
    "SELECT * FROM repo_health",
)


def adhoc_sql(
    spark: SparkSession, data_dir: str, statements: Sequence[str] = SAMPLE_STATEMENTS
) -> DataFrame:
    """Export each statement's full result, rejecting any that scan the fact table without a date filter."""
    sandbox = _create_published_sandbox(spark, data_dir)
    results = []
    for statement_id, statement in enumerate(statements, start=1):
        output_path = f"{sandbox.root}/answers/{statement_id}"
        try:
            adhoc.export_query_result(sandbox.warehouse, statement, output_path)
        except adhoc.QueryRejectedError:
            results.append({"statement_id": statement_id, "status": "refused"})
        else:
            row_count = spark.read.parquet(output_path).count()
            results.append(
                {
                    "statement_id": statement_id,
                    "status": "answered",
                    "row_count": row_count,
                }
            )
    return create_small_df(
        spark, results, "statement_id int, status string, row_count bigint"
    )


ADHOC_SQL_SQL = f"""
SELECT 1 AS statement_id, 'answered' AS status, count(*) AS row_count
FROM fact_events WHERE event_date >= '2024-01-01'
UNION ALL SELECT 5, 'answered', count(*) FROM ({STAGE_EVENTS_SQL})
WHERE event_date >= '2024-03-11' AND is_ai_agent
UNION ALL SELECT 8, 'answered', count(*) FROM ({REPO_HEALTH_SQL})
UNION ALL SELECT unnest([2, 3, 4, 6, 7]), 'refused', NULL"""

# Maps each exported report to its event count column, if it has one.
REPORT_EVENT_COUNT_EXPRS = {
    "agent_summary": "total_events",
    "adoption_detail": "ai_events",
    "actor_type_share": "events",
    "top_ai_repos": "ai_events",
    "filter_values": None,
    "duplicate_events": "dup_count",
}


def export_reports(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Export the standard reports as CSV and return control totals computed from the exported files."""

    def compute_control_totals(name: str, report_df: DataFrame) -> DataFrame:
        event_count = (
            total(REPORT_EVENT_COUNT_EXPRS[name])
            if REPORT_EVENT_COUNT_EXPRS[name]
            else lit(None)
        )
        byte_counts = (
            total(octet_length(column))
            for column, dtype in report_df.dtypes
            if dtype == "string"
        )
        return report_df.agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            event_count.cast("bigint").alias("event_count"),
            sum(byte_counts, lit(0)).cast("bigint").alias("text_bytes"),
        )

    sandbox = Sandbox(spark, data_dir)
    sandbox.restore_events()
    models.build_models(sandbox.warehouse, sandbox.rules())
    exports = reports.export_reports(
        sandbox.warehouse, REPORT_EVENT_COUNT_EXPRS, as_of, f"{sandbox.root}/reports"
    )
    return reduce(
        DataFrame.unionByName,
        (compute_control_totals(*report) for report in exports.items()),
    )


EXPORT_REPORTS_SQL = "\nUNION ALL".join(
    f"""
    SELECT '{name}' AS report, count(*) AS row_count, ({event_count_expr})::BIGINT AS event_count,
           coalesce(sum(strlen({text_expr})), 0)::BIGINT AS text_bytes
    FROM ({sql})"""
    for name, sql, event_count_expr, text_expr in (
        (
            "agent_summary",
            ai_dashboard.AGENT_SUMMARY_SQL,
            "coalesce(sum(total_events), 0)",
            "actor_type",
        ),
        (
            "adoption_detail",
            ai_dashboard.ADOPTION_DETAIL_SQL,
            "coalesce(sum(ai_events), 0)",
            "''",
        ),
        (
            "actor_type_share",
            ai_dashboard.ACTOR_TYPE_SHARE_SQL,
            "coalesce(sum(events), 0)",
            "actor_type",
        ),
        (
            "top_ai_repos",
            ai_dashboard.TOP_AI_REPOS_SQL,
            "coalesce(sum(ai_events), 0)",
            "repo_name",
        ),
        (
            "filter_values",
            activity_dashboard.FILTER_VALUES_SQL,
            "NULL",
            "control || filter_value",
        ),
        (
            "duplicate_events",
            quality.DUPLICATE_EVENTS_SQL,
            "coalesce(sum(dup_count), 0)",
            "event_id",
        ),
    )
)


def apply_rule_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the draft rules to the published models and report the impact per date."""
    sandbox = _create_published_sandbox(spark, data_dir)
    return rule_changes.apply_rule_change(
        sandbox.warehouse, sandbox.rules("draft_rules")
    )[0]


APPLY_RULE_CHANGE_SQL = f"""
WITH both_classes AS (
    SELECT event_date, old.actor_type AS old_type, old.is_ai_agent AS was_ai,
           new.actor_type AS new_type, new.is_ai_agent AS is_ai, (old_type, was_ai) <> (new_type, is_ai) AS moves
    FROM ({STAGE_EVENTS_SQL}) old
    JOIN ({FIRST_MATCH_SQL.format(logins=LOGINS_SQL, rules="draft_rules")}) new ON login = actor_login)
SELECT event_date, count(*) FILTER (moves) AS reclassified_events,
       bool_or(moves AND (was_ai OR is_ai)) AS rebuilt,
       count(DISTINCT old_type) FILTER (was_ai) AS agent_types_before,
       count(DISTINCT new_type) FILTER (is_ai) AS agent_types_after,
       count(*) FILTER (was_ai) AS ai_events_before, count(*) FILTER (is_ai) AS ai_events_after,
       round(10000 * ai_events_before / count(*)) / 100 AS ai_percentage_before,
       round(10000 * ai_events_after / count(*)) / 100 AS ai_percentage_after,
       count(DISTINCT new_type) FILTER (is_ai AND new_type NOT IN {ACTOR_TYPES}) AS unaccepted_rows
FROM both_classes GROUP BY 1"""
