import shlex

import pytest

from forgepulse.cli import main
from forgepulse.plans import tables
from forgepulse.queries import quality
from forgepulse.sources.ndjson import read_ndjson
from forgepulse.sources.snapshot import read_dataset
from tests.building import (
    event,
    create_events_df,
    line,
    collect_sorted_tuples,
    write_files,
)


@pytest.fixture
def run(spark, warehouse):
    return lambda command: main(
        ["--database", warehouse.database, *shlex.split(command)], spark
    )


def test_daily_pipeline_runs_end_to_end(spark, warehouse, run, tmp_path, capsys):
    lines = [line(1, actor={"login": "Copilot"}), line(2), line(2)]
    source_dir = write_files(tmp_path / "source", {"2024-01-06-9.json.gz": lines})
    for command in (
        f"ingest --execution-date 2024-01-07 --source {source_dir} --raw {tmp_path}/raw",
        "dedupe",
        "build-models",
        "ai-dashboard --first 2024-01-01",
        "activity-dashboard --first 2024-01-01 --owners acme",
        "report --names owner_adoption load_delays --first 2024-01-01 --last 2024-01-06",
    ):
        assert run(command) == 0
    assert collect_sorted_tuples(
        spark.table(f"{warehouse.database}.tile_ai_ratio_gauge")
    ) == [(1, 1, 50.0)]
    assert collect_sorted_tuples(
        spark.table(f"{warehouse.database}.owner_adoption"), "ai_event_share"
    ) == [(0.5,)]
    agents_sql = "SELECT upper(actor_type) FROM stage_events WHERE is_ai_agent"
    assert run(f'sql --statement "{agents_sql}"') == 1
    assert run(f"sql --statement \"{agents_sql} AND event_date > '2024-01-01'\"") == 0
    assert "COPILOT" in capsys.readouterr().out
    assert run("expire --as-of 2024-06-01") == 0
    assert warehouse.table(tables.EVENTS).read().isEmpty()


def test_backfill_fails_when_date_has_no_files(run, tmp_path, capsys):
    raw_dir = write_files(tmp_path / "raw", {"2024-01-06-09.json.gz": [line()]})
    assert (
        run(
            f"backfill --raw {raw_dir} --first 2024-01-06 --last 2024-01-07 --resume-as winter"
        )
        == 1
    )
    assert "no_files" in capsys.readouterr().out


def test_audits_fail_until_table_matches_raw_files(spark, run, tmp_path):
    raw_dir = write_files(
        tmp_path / "raw", {"2024-01-06-09.json.gz": [line(1), line(2)]}
    )
    date_args = "--first 2024-01-06 --last 2024-01-06"
    assert run(f"inventory --raw {raw_dir} {date_args}") == 0
    assert run(f"inventory --raw {raw_dir} --first 2024-01-05 --last 2024-01-06") == 1
    assert run(f"reconcile --raw {raw_dir} {date_args}") == 1
    assert run(f"backfill --raw {raw_dir} {date_args}") == 0
    assert run(f"reconcile --raw {raw_dir} {date_args}") == 0
    assert run(f"export {date_args} --output {tmp_path}/export") == 0
    assert collect_sorted_tuples(
        read_ndjson(spark, f"{tmp_path}/export"), "event_id"
    ) == [("1",), ("2",)]


def test_stream_processes_available_files_and_stops(spark, warehouse, run, tmp_path):
    raw_dir = write_files(tmp_path / "raw", {"2024-01-06-09.json.gz": [line()]})
    assert (
        run(f"stream --job ingest --folder {raw_dir} --checkpoint {tmp_path}/progress")
        == 0
    )
    assert spark.table(f"{warehouse.database}.streamed_events").count() == 1
    assert run("publish-streamed --dates 2024-01-06") == 0
    assert run("publish-streamed --dates 2024-01-06 2024-01-07") == 1
    assert run("expire --as-of 2024-06-01 --table streamed_events") == 0
    assert spark.table(f"{warehouse.database}.streamed_events").isEmpty()
    assert collect_sorted_tuples(warehouse.table(tables.EVENTS).read(), "event_id") == [
        ("1",)
    ]


def test_warehouse_snapshot_is_queryable(spark, run, tmp_path):
    files = {
        "2024-01-06-09.json.gz": [line(1, actor={"login": "Copilot"}), line(2)],
        "2024-01-07-09.json.gz": [line(3, "2024-01-07T09:00:00Z")],
    }
    raw_dir = write_files(tmp_path / "raw", files)
    snapshot_dir = str(tmp_path / "snapshot")
    for command in (
        f"transform --raw {raw_dir}",
        "load-transformed",
        f"snapshot --raw {raw_dir} --first 2024-01-05 --last 2024-01-06 --data-dir {snapshot_dir}",
    ):
        assert run(command) == 0
    reconciled_df = quality.reconcile_archive_with_table(spark, snapshot_dir)
    assert collect_sorted_tuples(reconciled_df, "matched_ids", "in_sync") == [(2, True)]
    assert collect_sorted_tuples(
        quality.classify_actors(spark, snapshot_dir), "actor_type"
    ) == [("Copilot",), ("Human",)]
    assert read_dataset(spark, snapshot_dir, "transformed_events").count() == 2


def test_lookup_and_sql_write_all_rows_to_output(spark, warehouse, run, tmp_path):
    warehouse.table(tables.EVENTS).append(
        create_events_df(spark, [event(n) for n in range(1_000)])
    )
    assert (
        run(f"lookup --first 2024-01-08 --last 2024-01-08 --output {tmp_path}/lookup")
        == 0
    )
    statement = "SELECT * FROM fact_events WHERE event_date = '2024-01-08'"
    assert run(f'sql --statement "{statement}" --output {tmp_path}/sql') == 0
    assert spark.read.parquet(f"{tmp_path}/lookup", f"{tmp_path}/sql").count() == 2_000


def test_query_writes_result_to_parquet(spark, run, messy_snapshot, tmp_path):
    assert (
        run(
            f"query --name top_repos --data-dir {messy_snapshot} --output {tmp_path}/out"
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 10


def test_missing_argument_exits_with_usage_error(run):
    with pytest.raises(SystemExit) as exc_info:
        run("lookup --first 2024-01-01")
    assert exc_info.value.code == 2
