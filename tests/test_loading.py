"""The ingest, backfill and maintenance jobs. The damaged lines are made up for the tests."""

import json
from dataclasses import replace
from datetime import timedelta

import pytest

from forgepulse.operators import flatten
from forgepulse.plans import ingest, maintenance, tables
from forgepulse.plans.loading import LoadError, LoadOptions
from forgepulse.sources.archive import list_archive
from forgepulse.sources.ndjson import export_ndjson
from tests.building import (
    at,
    day,
    event,
    create_events_df,
    line,
    create_lines_df,
    collect_sorted_tuples,
    write_files,
)

OPTIONS = LoadOptions(at("2024-01-20T12:00"))
FIFTH, SIXTH, SEVENTH, EIGHTH = (day(f"2024-01-0{n}") for n in (5, 6, 7, 8))
FILE = "2024-01-06-09.json.gz"


@pytest.fixture
def events(spark, warehouse):
    """Return a fact table seeded with one row each for January 5 and January 6."""
    table = warehouse.table(tables.EVENTS)
    table.replace_all(
        create_events_df(
            spark, [event("old5", when=str(FIFTH)), event("old6", when=str(SIXTH))]
        )
    )
    return table


def get_event_ids(table):
    return [event_id for (event_id,) in collect_sorted_tuples(table.read(), "event_id")]


def get_partition_file_mtimes(tmp_path, date):
    return {
        path: path.stat().st_mtime_ns
        for path in tmp_path.glob(f"warehouse/fact_events/*={date}/*")
    }


def test_daily_ingest_overwrites_only_previous_day_and_is_idempotent(
    warehouse, events, tmp_path
):
    texts = [line(1), line(1), "{cut", line(2, "2024-01-05T23:59:59Z")]
    source_dir = write_files(
        tmp_path / "source", {FILE: texts, "2024-01-07-00.json.gz": [line(3)]}
    )
    mtimes_before = get_partition_file_mtimes(tmp_path, FIFTH)

    for rows_before in (1, 2):
        report_df = ingest.daily_ingest(
            warehouse, SEVENTH, source_dir, str(tmp_path / "raw"), OPTIONS
        )
        assert collect_sorted_tuples(
            report_df, "load_date", "status", "rows_before", "rows_after"
        ) == [(SIXTH, "loaded", rows_before, 2)]
        assert get_event_ids(events) == ["1", "1", "old5"]
        assert collect_sorted_tuples(
            warehouse.table(tables.QUARANTINE).read(), "reason"
        ) == [("malformed",), ("off_date",)]

    assert mtimes_before and get_partition_file_mtimes(tmp_path, FIFTH) == mtimes_before
    assert json.loads(events.read([SIXTH]).first().payload) == {"size": 1}


@pytest.mark.parametrize(
    ("files", "status", "stored"),
    [
        ({FILE: [line(), *["{}"] * 100, *["{cut"] * 200]}, "loaded", "1"),
        ({FILE: [line(), *["{}"] * 101]}, "too_many_bad", "old6"),
        ({FILE: ["{cut"]}, "no_rows", "old6"),
        ({FILE: []}, "no_files", "old6"),
        ({}, "no_files", "old6"),
    ],
)
def test_failed_load_preserves_existing_partition(
    warehouse, events, tmp_path, files, status, stored
):
    source_dir = write_files(tmp_path / "source", files)
    report_df = ingest.daily_ingest(
        warehouse, SEVENTH, source_dir, str(tmp_path / "raw"), OPTIONS
    )
    assert collect_sorted_tuples(report_df, "status") == [(status,)]
    assert set(get_event_ids(events)) == {"old5", stored}


def test_batches_dates_within_size_and_count_limits(spark):
    options = replace(OPTIONS, dates_per_step=3, step_bytes_per_core=10)
    sizes = [4, 6, 1, 50, 0, 0, 0, 0]
    bytes_by_date = {
        FIFTH + timedelta(n): size * spark.sparkContext.defaultParallelism
        for n, size in enumerate(sizes)
    }
    assert [len(batch) for batch in options.steps(spark, bytes_by_date)] == [
        2,
        1,
        1,
        3,
        1,
    ]


def test_transform_rerun_overwrites_only_requested_dates(warehouse, tmp_path):
    other_day_file = "2024-01-07-01.json.gz"
    renamed_file = "2024-01-06-9.json.gz"
    ingest.transform_archive(
        warehouse,
        write_files(tmp_path / "a", {FILE: [line()], other_day_file: [line()]}),
    )
    ingest.transform_archive(
        warehouse, write_files(tmp_path / "b", {renamed_file: [line()]}), [SIXTH]
    )
    assert collect_sorted_tuples(ingest.read_transformed(warehouse), "file_name") == [
        (renamed_file,),
        (other_day_file,),
    ]
    with pytest.raises(LoadError, match="no hourly files"):
        ingest.transform_archive(warehouse, str(tmp_path / "b"), [EIGHTH])


def test_quarantine_lines_is_idempotent(spark, warehouse):
    lines_df = create_lines_df(spark, {FILE: ["{cut", "{cut", line()]})
    assert [ingest.quarantine_lines(warehouse, lines_df).count() for _ in range(2)] == [
        2,
        2,
    ]


def test_upsert_writes_latest_record_to_event_date_partition(
    warehouse, events, tmp_path
):
    files = {
        "2024-01-07-9.json.gz": [line("old6", type="early"), line(""), "{cut"],
        "2024-01-07-10.json.gz": [
            line("old6", type="later"),
            line("old6", type="last"),
            line("new"),
        ],
    }
    raw_dir = write_files(tmp_path / "raw", files)
    mtimes_before = get_partition_file_mtimes(tmp_path, FIFTH)
    for _ in range(2):
        maintenance.upsert_events(warehouse, raw_dir, options=OPTIONS)
        merged = collect_sorted_tuples(events.read([SIXTH]), "event_id", "event_type")
        assert merged == [("new", "PushEvent"), ("old6", "last")]
        quarantined = collect_sorted_tuples(
            warehouse.table(tables.QUARANTINE).read(), "line_id", "reason"
        )
        assert quarantined == [(2, "missing_id"), (3, "malformed")]
    assert get_partition_file_mtimes(tmp_path, FIFTH) == mtimes_before


def test_batched_upsert_handles_calendar_boundary_timestamps(warehouse, tmp_path):
    timestamps = [
        "0000-01-01T00:00:00Z",
        "0001-01-01T00:00:00+08:00",
        "1582-10-10T00:00:00Z",
        "9999-12-31T23:59:59-08:00",
    ]
    files = {
        FILE: [
            line("again", type="first"),
            *(line(timestamp[:4], timestamp) for timestamp in timestamps),
        ],
        "2024-01-07-0.json.gz": [line("again", type="second")],
    }
    options = replace(OPTIONS, dates_per_step=1)
    maintenance.upsert_events(
        warehouse, write_files(tmp_path / "raw", files), options=options
    )
    stored = dict(
        collect_sorted_tuples(
            warehouse.table(tables.EVENTS).read(), "event_id", "event_type"
        )
    )
    assert stored == {
        "0001": "PushEvent",
        "1582": "PushEvent",
        "9999": "PushEvent",
        "again": "second",
    }
    assert collect_sorted_tuples(
        warehouse.table(tables.QUARANTINE).read(), "line_id", "reason"
    ) == [(2, "bad_timestamp")]


def test_restore_overwrites_only_exported_dates(spark, warehouse, events, tmp_path):
    exported = [
        event(1, when=str(SIXTH)),
        event(1, when=str(SIXTH)),
        event("", when=str(SEVENTH), payload=None),
    ]
    export_ndjson(
        create_events_df(spark, exported), export_dir := str(tmp_path / "export")
    )
    write_files(
        tmp_path / "export",
        {"damaged.json.gz": ["{cut", json.dumps({"event_date": str(SIXTH)})]},
    )
    for rows_before in (1, 2):
        report_df = ingest.restore_from_export(warehouse, export_dir)
        assert collect_sorted_tuples(
            report_df, "load_date", "status", "bad_rows", "rows_before"
        )[0] == (SIXTH, "loaded", 1, rows_before)
        assert collect_sorted_tuples(events.read()) == collect_sorted_tuples(
            create_events_df(spark, [*exported, event("old5", when=str(FIFTH))])
        )
    assert collect_sorted_tuples(
        warehouse.table(tables.QUARANTINE).read(), "line_id", "reason"
    ) == [(2, "missing_value")]
    assert collect_sorted_tuples(
        warehouse.read("undated_records"), "line_id", "reason"
    ) == [(1, "malformed")]


@pytest.mark.parametrize(
    "damaged",
    ["{cut", json.dumps({"event_date": str(SIXTH)})],
    ids=["undated", "dated"],
)
def test_restore_aborts_when_bad_records_exceed_threshold(
    spark, warehouse, events, tmp_path, damaged
):
    export_ndjson(
        create_events_df(spark, [event(1, when=str(SIXTH))]),
        export_dir := str(tmp_path / "export"),
    )
    write_files(tmp_path / "export", {"damaged.json.gz": [damaged] * 101})
    assert collect_sorted_tuples(
        ingest.restore_from_export(warehouse, export_dir), "status"
    ) == [("too_many_bad",)]
    assert get_event_ids(events) == ["old5", "old6"]


def test_dedupe_keeps_latest_record_and_all_rows_without_id(spark, warehouse, events):
    latest_event = event(
        "old6", when=str(SIXTH), payload="[2]", loaded_at=at("2024-02-01")
    )
    events.append(
        create_events_df(
            spark,
            [latest_event, event("", when=str(SIXTH)), event("", when=str(SIXTH))],
        )
    )
    assert maintenance.dedupe_events(warehouse) == [SIXTH]
    assert collect_sorted_tuples(events.read([SIXTH]), "event_id", "payload") == [
        ("", "{}"),
        ("", "{}"),
        ("old6", "[2]"),
    ]
    assert maintenance.dedupe_events(warehouse) == []


def test_retention_deletes_only_expired_partition_files(warehouse, events, tmp_path):
    mtimes_before = get_partition_file_mtimes(tmp_path, SIXTH)
    report_df = maintenance.expire_old_dates(warehouse, as_of=EIGHTH, retention_days=3)
    assert collect_sorted_tuples(report_df) == [
        (FIFTH, True, 1, 0),
        (SIXTH, False, 1, 1),
    ]
    assert (
        get_partition_file_mtimes(tmp_path, FIFTH),
        get_partition_file_mtimes(tmp_path, SIXTH),
    ) == ({}, mtimes_before)
    assert collect_sorted_tuples(
        maintenance.expire_old_dates(warehouse, EIGHTH, 3)
    ) == [(SIXTH, False, 1, 1)]
