import gzip
from itertools import pairwise
from operator import itemgetter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, md5, raise_error, sha2, when

from forgepulse.operators.controls import apply_filters, lookup_events
from forgepulse.plans import tables
from forgepulse.queries.storage import write_clustered_table
from forgepulse.schemas import EVENT_COLUMNS, EVENT_KEY
from forgepulse.sources import ndjson
from forgepulse.sources.warehouse import Warehouse
from tests.building import (
    EDGE_CASE_PAYLOADS,
    day,
    event,
    create_events_df,
    exact_value,
    records,
    collect_sorted_tuples,
    write_files,
)
from tests.comparing import assert_same_rows, run_sql

MONDAY = "2024-01-08"
TUESDAY = "2024-01-09"
WEDNESDAY = "2024-01-10"


@pytest.fixture
def table(spark, warehouse):
    events_table = warehouse.table(tables.EVENTS)
    events_table.replace_all(
        create_events_df(spark, [event(1, when=MONDAY), event(2, when=TUESDAY)])
    )
    return events_table


def test_replace_partitions_drops_targeted_partitions_and_preserves_others(
    spark, table
):
    written_dates = table.replace_partitions(
        create_events_df(spark, [event(3, when=WEDNESDAY)]), [day(TUESDAY)]
    )
    assert written_dates == [day(WEDNESDAY)]
    assert collect_sorted_tuples(table.read(), "event_id") == [("1",), ("3",)]
    assert table.partitions() == [MONDAY, WEDNESDAY]


def test_replace_all_with_empty_input_truncates_table(table, tmp_path):
    table.replace_all(table.read().filter("event_id = 'none'"))
    assert table.read().count() == 0
    assert not list(tmp_path.rglob("*.parquet"))


def test_failed_write_preserves_existing_rows(table):
    failing_df = table.read().withColumn(
        "payload", raise_error("event_id").cast("string")
    )
    with pytest.raises(PySparkException):
        table.replace_all(failing_df)
    assert collect_sorted_tuples(table.read(), "event_id") == [("1",), ("2",)]


def test_failed_report_preserves_previous_version(spark, warehouse):
    warehouse.publish_report("figures", spark.range(1))
    with pytest.raises(PySparkException):
        warehouse.publish_report("figures", spark.range(1).selectExpr("1 div id AS id"))
    assert collect_sorted_tuples(spark.table(f"{warehouse.database}.figures")) == [(0,)]
    assert collect_sorted_tuples(
        warehouse.publish_report("figures", spark.range(2))
    ) == [(0,), (1,)]


def test_upsert_replaces_all_rows_with_matching_key(spark, table):
    table.append(
        create_events_df(spark, [event(1, when=MONDAY), event(5, when=MONDAY)])
    )
    table.upsert(
        create_events_df(spark, [event(1, login="new", when=MONDAY)]), EVENT_KEY
    )
    assert collect_sorted_tuples(table.read(), "event_id", "actor_login") == [
        ("1", "new"),
        ("2", "ada"),
        ("5", "ada"),
    ]


def test_table_creation_fails_if_location_contains_unrelated_files(warehouse, tmp_path):
    unrelated_file = tmp_path / "warehouse" / "fact_events" / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep")
    with pytest.raises(PySparkException, match="LOCATION_ALREADY_EXISTS"):
        warehouse.table(tables.EVENTS)
    assert unrelated_file.read_text() == "keep"


def test_database_name_must_be_valid_unquoted_identifier(spark):
    with pytest.raises(ValueError, match="plain SQL name"):
        Warehouse(spark, "two words")


def test_large_partition_is_split_into_sorted_files_with_disjoint_ranges(
    spark, warehouse, tmp_path
):
    """A third of the rows share one clustering key; these skewed rows must not end up in a single file."""
    skewed_key = when(col("id") % 3 != 0, col("id")).otherwise(0).cast("string")
    columns = {name: lit(value) for name, value in event().items()}
    columns |= {
        "repo_name": md5(skewed_key),
        "payload": sha2(col("id").cast("string"), 256),
    }
    warehouse.table(tables.EVENTS).replace_all(
        spark.range(0, 90_000, 1, 16).withColumns(columns)
    )

    keys = list(tables.EVENTS.cluster_by)
    rows_by_file = sorted(
        [
            tuple(row.values())
            for row in pq.ParquetFile(path).read(keys).select(keys).to_pylist()
        ]
        for path in tmp_path.rglob("*.parquet")
    )
    assert sum(map(len, rows_by_file)) == 90_000
    assert max(map(len, rows_by_file)) < 20_000
    assert all(rows == sorted(rows) for rows in rows_by_file)
    assert all(
        prev_rows[-1] <= next_rows[0] for prev_rows, next_rows in pairwise(rows_by_file)
    )


def test_layout_stats_match_source_data(spark, snapshot):
    layout = write_clustered_table(spark, snapshot).toArrow()
    expected_sql = """
        SELECT event_date, count(*) AS row_count, count(DISTINCT repo_name) AS repo_count,
               min(repo_name) AS min_repo, max(repo_name) AS max_repo,
               coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
        FROM fact_events GROUP BY 1"""
    assert_same_rows(layout.drop_columns("file_count"), run_sql(expected_sql, snapshot))
    assert min(layout["file_count"].to_pylist()) >= 1


def test_lookup_requires_valid_date_range(table):
    with pytest.raises(ValueError, match="first and a last date"):
        lookup_events(table.read(), day(MONDAY), None, repo_name="acme/app")
    with pytest.raises(ValueError, match="is after the last date"):
        lookup_events(table.read(), day(TUESDAY), day(MONDAY))


def test_unset_filter_matches_all_rows_and_empty_filter_matches_none(table):
    assert apply_filters(table.read(), event_type=None).count() == 2
    assert apply_filters(table.read(), event_type=[]).count() == 0
    with pytest.raises(TypeError):
        apply_filters(table.read(), event_type="PushEvent")


def test_ndjson_export_nests_payloads_and_round_trips(spark, tmp_path):
    # The malformed payloads are synthetic test data.
    expected = {
        text: exact_value(text)
        for text in ('{"a":\r\n[1,"é"]}', "null", *EDGE_CASE_PAYLOADS)
    }
    expected |= {
        text: text for text in (None, "{cut", "", '{"a":1} {"b":2}', '1, "public": 2')
    }
    events = [
        event(
            f"{n:02}",
            login=' "payload":null\n',
            when="2024-01-08T23:59:59.000001-08:00",
            payload=payload,
        )
        for n, payload in enumerate(expected)
    ]
    ndjson.export_ndjson(create_events_df(spark, events), str(tmp_path / "export"))

    texts = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("export/part-*.gz")
    ]
    exported = sorted(
        (exact_value(line) for text in texts for line in text.splitlines()),
        key=itemgetter("event_id"),
    )
    assert all(list(record) == EVENT_COLUMNS for record in exported)
    assert [record["payload"] for record in exported] == list(expected.values())
    read_back = records(
        ndjson.read_ndjson(spark, str(tmp_path / "export")).orderBy("event_id")
    )
    assert [exact_value(row["payload"] or "null") for row in read_back] == list(
        expected.values()
    )
    assert [row | {"payload": None} for row in read_back] == [
        row | {"payload": None} for row in events
    ]


def test_read_ndjson_fails_on_schema_mismatch(spark, tmp_path):
    folder = write_files(tmp_path, {"made-up.json.gz": ['{"event_date": "soon"}']})
    with pytest.raises(PySparkException, match="does not fit"):
        ndjson.read_ndjson(spark, folder).collect()
