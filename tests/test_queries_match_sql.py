"""Tests that every query with an SQL equivalent returns the same rows as that SQL."""

import pytest

from forgepulse.operators import adoption, marts
from forgepulse.queries.inputs import Snapshot
from forgepulse.queries.insights import HEALTH_BY_AI_USE_SQL
from forgepulse.queries.listing import all_queries, equivalent_sql
from tests.comparing import assert_same_rows, run_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if equivalent_sql(query)
}


@pytest.mark.parametrize("query", QUERIES_WITH_SQL.values(), ids=QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(spark, snapshot, query):
    assert_same_rows(
        query(spark, snapshot).toArrow(), run_sql(equivalent_sql(query), snapshot)
    )


def test_flag_ai_days_on_prebuilt_health_mart_matches_sql(spark, snapshot):
    staged_df = Snapshot(spark, snapshot).staged()
    report_df = adoption.health_by_ai_use(
        adoption.flag_ai_days(marts.repo_health(staged_df), staged_df)
    )
    assert_same_rows(report_df.toArrow(), run_sql(HEALTH_BY_AI_USE_SQL, snapshot))


@pytest.mark.parametrize(
    "name",
    [
        "ai_scorecards",
        "ai_ratio_gauge",
        "weekday_vs_weekend",
        "ingest_counts",
        "hour_coverage",
        "build_models",
    ],
)
def test_summary_returns_rows_for_empty_input(spark, empty_snapshot, name):
    result = QUERIES_WITH_SQL[name](spark, empty_snapshot).toArrow()
    assert result.num_rows > 0
    assert_same_rows(
        result, run_sql(equivalent_sql(QUERIES_WITH_SQL[name]), empty_snapshot)
    )
