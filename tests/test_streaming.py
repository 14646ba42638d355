"""Tests that streaming results match batch results despite out-of-order input and micro-batch replays."""

import random
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forgepulse import schemas
from forgepulse.operators.actors import ActorRules
from forgepulse.operators.staging import stage_events
from forgepulse.plans import tables
from forgepulse.session import scratch_folder
from forgepulse.streaming import ai_activity, ingest, jobs
from forgepulse.streaming.jobs import event_stream, read_line_stream
from tests.building import (
    at,
    day,
    event,
    create_events_df,
    line,
    collect_sorted_tuples,
    write_files,
    write_parquet,
)
from tests.comparing import run_sql
from tests.messy_snapshot import RULES as RULE_ROWS

RULES = ActorRules(RULE_ROWS)


def catch_up_with_batch_replay(job, checkpoint):
    """Fail the next micro-batch after its writes but before its commit, then restart to replay it."""

    def write_and_fail(batch_df, batch_id):
        job.apply_batch(batch_df, batch_id)
        raise OSError("made up for the test")

    with pytest.raises(StreamingQueryException, match="made up for the test"):
        replace(job, apply_batch=write_and_fail).catch_up(checkpoint)
    job.catch_up(checkpoint)


def run_with_shuffled_input(spark, tmp_path, snapshot, make_job):
    events = pq.read_table(f"{snapshot}/fact_events.parquet").to_pylist()
    random.Random(2).shuffle(events)
    source_dir = tmp_path / "feed"
    checkpoint = str(tmp_path / "progress")
    write_parquet(source_dir / "first.parquet", events[:1500], schemas.EVENTS)
    job = make_job(event_stream(spark, str(source_dir)))
    job.catch_up(checkpoint)
    write_parquet(source_dir / "second.parquet", events[1500:], schemas.EVENTS)
    catch_up_with_batch_replay(job, checkpoint)
    write_parquet(source_dir / "nothing-usable.parquet", [event("")], schemas.EVENTS)
    job.catch_up(checkpoint)
    return job.table.read()


def assert_one_input_row_per_key(result_df, snapshot):
    sql = f"SELECT {', '.join(result_df.columns)} FROM fact_events WHERE event_id <> ''"
    input_rows = {tuple(row.values()) for row in run_sql(sql, snapshot).to_pylist()}
    rows = collect_sorted_tuples(result_df)
    assert set(rows) <= input_rows
    assert [row[:2] for row in rows] == sorted({row[:2] for row in input_rows})


def test_dedupe_handles_out_of_order_input_and_batch_replay(
    spark, warehouse, tmp_path, messy_snapshot
):
    result_df = run_with_shuffled_input(
        spark, tmp_path, messy_snapshot, lambda df: ingest.dedupe_events(warehouse, df)
    )
    assert_one_input_row_per_key(
        result_df.select(*schemas.EVENT_KEY, "actor_login", "payload"), messy_snapshot
    )


def test_batch_writes_one_file_per_date_regardless_of_state_partitions(
    spark, warehouse, tmp_path
):
    events = [event(n, when=f"2024-01-0{1 + n % 3}") for n in range(300)]
    write_parquet(tmp_path / "feed" / "first.parquet", events, schemas.EVENTS)
    job = ingest.dedupe_events(warehouse, event_stream(spark, str(tmp_path / "feed")))
    job.catch_up(str(tmp_path / "progress"))
    assert [
        pq.read_metadata(path).num_rows
        for path in tmp_path.glob("warehouse/**/*.parquet")
    ] == [100] * 3


def test_dedupe_uses_rocksdb_state_store_and_preserves_session_config(
    spark, warehouse, tmp_path
):
    write_parquet(tmp_path / "feed" / "first.parquet", [event(1)], schemas.EVENTS)
    original_conf = spark.conf.getAll
    ingest.dedupe_events(
        warehouse, event_stream(spark, str(tmp_path / "feed"))
    ).catch_up(str(tmp_path / "progress"))
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "progress" / "offsets" / "0").read_text()
    )
    assert spark.conf.getAll == original_conf


def test_backlog_is_split_into_batches_sized_by_state_partition_count(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    batch_sizes = []
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    for file_index in range(2 * num_partitions):
        write_parquet(
            tmp_path / "feed" / f"{file_index}.parquet", [event(1)], schemas.EVENTS
        )
    monkeypatch.setattr(
        jobs, "BATCH_BYTES_PER_TASK", (tmp_path / "feed" / "0.parquet").stat().st_size
    )
    writer = event_stream(session, str(tmp_path / "feed")).writeStream.trigger(
        availableNow=True
    )
    count_writer = writer.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    count_writer.start(checkpointLocation=str(tmp_path / "progress")).awaitTermination()
    assert batch_sizes == [num_partitions] * 2


def test_each_line_is_stored_or_quarantined_exactly_once(spark, warehouse, tmp_path):
    # The malformed lines are synthetic test data.
    landing_dir = tmp_path / "landing"
    checkpoint = str(tmp_path / "progress")
    write_files(
        landing_dir,
        {
            "2024-01-06-09.json.gz": [line(1), "{cut"],
            "2024-01-06-10.json.gz": [line(1)],
        },
    )
    job = ingest.ingest_archive(
        warehouse, read_line_stream(spark, str(landing_dir), files_per_batch=1)
    )
    job.catch_up(checkpoint)
    write_files(
        landing_dir,
        {
            "2024-01-09-01.json.gz": [
                line("late"),
                "{}",
                line(when="0000-01-01T00:00:00Z"),
            ]
        },
    )
    catch_up_with_batch_replay(job, checkpoint)

    assert collect_sorted_tuples(job.table.read(), "event_id") == [
        ("1",),
        ("1",),
        ("late",),
    ]
    assert job.table.partitions() == ["2024-01-06"]
    quarantine_df = warehouse.table(ingest.STREAMED_QUARANTINE).read()
    assert collect_sorted_tuples(quarantine_df, "line_id", "reason") == [
        (2, "bad_timestamp"),
        (2, "malformed"),
        (3, "bad_timestamp"),
    ]


def test_publish_dates_does_not_lose_previously_loaded_events(
    spark, warehouse, tmp_path
):
    def stream_and_publish(files):
        landing_dir = write_files(tmp_path / "landing", files)
        ingest.ingest_archive(warehouse, read_line_stream(spark, landing_dir)).catch_up(
            str(tmp_path / "progress")
        )
        (outcome,) = collect_sorted_tuples(
            ingest.publish_dates(warehouse, [day("2024-01-06")]), "status", "rows_after"
        )
        assert warehouse.table(tables.EVENTS).read().count() == outcome[1]
        return outcome

    warehouse.table(tables.EVENTS).append(
        create_events_df(spark, [event(n, when="2024-01-06") for n in range(1_000)])
    )
    assert stream_and_publish({"2024-01-09-01.json.gz": [line("late")]}) == (
        "no_files",
        1_000,
    )
    assert stream_and_publish({"2024-01-06-01.json.gz": [line(0)]}) == (
        "incomplete",
        1_000,
    )
    assert stream_and_publish(
        {"2024-01-06-02.json.gz": map(line, range(1, 1_000))}
    ) == ("loaded", 1_001)


def test_new_checkpoint_cannot_overwrite_output_of_another_checkpoint(
    spark, warehouse, tmp_path
):
    def create_ingest_job(folder, event_id):
        landing_dir = write_files(
            tmp_path / folder, {"2024-01-06-09.json.gz": [line(event_id)]}
        )
        return ingest.ingest_archive(warehouse, read_line_stream(spark, landing_dir))

    create_ingest_job("old", "kept").catch_up(str(tmp_path / "old-progress"))
    new_job = create_ingest_job("new", "refused")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        new_job.catch_up(str(tmp_path / "new-progress"))
    assert collect_sorted_tuples(new_job.table.read(), "event_id") == [("kept",)]


@pytest.mark.parametrize(
    "make_job", [ai_activity.first_ai_touch, ai_activity.trending_repos]
)
def test_batch_cleans_up_scratch_files(spark, warehouse, tmp_path, make_job):
    scratch_dir = Path(urlparse(scratch_folder(spark, "unused")).path).parent
    before = set(scratch_dir.iterdir())
    write_parquet(
        tmp_path / "feed" / "first.parquet", [event(login="Scribe")], schemas.EVENTS
    )
    job = make_job(
        warehouse, stage_events(event_stream(spark, str(tmp_path / "feed")), RULES)
    )
    job.catch_up(str(tmp_path / "progress"))
    assert not job.table.read().isEmpty()
    assert set(scratch_dir.iterdir()) == before


def test_hourly_windows_accept_arbitrarily_late_events(spark, warehouse, tmp_path):
    source_dir = tmp_path / "feed"
    source_dir.mkdir()
    job = ai_activity.hourly_ai_share(
        warehouse, stage_events(event_stream(spark, str(source_dir)), RULES)
    )
    for file_index, timestamps in enumerate(
        [["2024-01-08T12:00", "2034-02-08T12:00"], ["2024-01-08T12:30"]]
    ):
        write_parquet(
            source_dir / f"{file_index}.parquet",
            [event(when=ts) for ts in timestamps],
            schemas.EVENTS,
        )
        job.catch_up(str(tmp_path / "progress"))
    assert collect_sorted_tuples(job.table.read(), "window_start", "total_events")[
        0
    ] == (at("2024-01-08T12:00"), 2)


def test_trending_repos_updates_top_repo_while_stream_runs(spark, warehouse, tmp_path):
    def add_input_file(name, *repos):
        events = [event(login="Scribe", repo=repo) for repo in repos]
        write_parquet(tmp_path / name, events, schemas.EVENTS)
        (tmp_path / "feed" / name).hardlink_to(tmp_path / name)

    (tmp_path / "feed").mkdir()
    staged_df = stage_events(event_stream(spark, str(tmp_path / "feed")), RULES)
    job = ai_activity.trending_repos(warehouse, staged_df, k=1)
    query = job.start(str(tmp_path / "progress"), interval="1 second")
    try:
        add_input_file("first.parquet", "a/x", "a/x", "b/y")
        query.processAllAvailable()
        assert (
            collect_sorted_tuples(job.table.read(), "repo_name", "ai_events")
            == [("a/x", 2)] * 4
        )
        add_input_file("second.parquet", "b/y", "b/y")
        query.processAllAvailable()
        assert (
            collect_sorted_tuples(job.table.read(), "repo_name", "ai_events")
            == [("b/y", 3)] * 4
        )
    finally:
        query.stop()
