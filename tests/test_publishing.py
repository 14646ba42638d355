"""Tests for the warehouse catalog, ad-hoc SQL, CSV reports, rule changes and compaction."""

import csv
import random
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from forgepulse.operators.actors import ActorRules, ActorRule, get_default_rules
from forgepulse.plans import adhoc, compaction, models, reports, rule_changes, tables
from forgepulse.queries import publishing
from forgepulse.queries.inputs import Snapshot
from forgepulse.session import create_small_df
from forgepulse.sources.csv_reports import CsvFolder
from forgepulse.sources.warehouse import Warehouse
from tests.building import day, event, create_events_df, records, collect_sorted_tuples

MONDAY = "2024-01-08"
TUESDAY = "2024-01-09"
WEDNESDAY = "2024-01-10"
EVENTS = [
    event(1, login="Copilot", when=MONDAY),
    event(1, login="imgbot", when=MONDAY),
    event(2, login="cursor[bot]", when=TUESDAY),
    event(2, login="ada", when=TUESDAY),
    event(3, login="newcomer", when=WEDNESDAY),
]


def publish(warehouse):
    warehouse.table(tables.EVENTS).replace_all(
        create_events_df(warehouse.spark, EVENTS)
    )
    models.publish_models(warehouse, get_default_rules())
    return warehouse


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    return publish(
        Warehouse(
            spark, f"test_{uuid.uuid4().hex}", str(tmp_path_factory.mktemp("published"))
        )
    )


def test_catalog_describes_every_column_across_sessions(spark, messy_snapshot):
    catalog = records(publishing.publish_catalog(spark, messy_snapshot))
    snapshot = Snapshot(spark, messy_snapshot)
    for model, df in models.define_models(snapshot.events(), snapshot.rules()).items():
        entries, table = [row for row in catalog if row["model"] == model], df.toArrow()
        kind = "view" if model in ("stage_events", "ai_ratio_timeline") else "table"
        assert len(
            {row.pop("description") for row in entries} - {None, "", *df.columns}
        ) == len(entries)
        assert {tuple(row.values()) for row in entries} == {
            (model, name, data_type, kind, len(table), table[name].null_count)
            for name, data_type in df.dtypes
        }


def test_views_reflect_appended_events_in_new_session(spark, warehouse):
    publish(warehouse).table(tables.EVENTS).append(
        create_events_df(spark, [event(9, login="Copilot", when=MONDAY)])
    )
    timeline_df = spark.newSession().table(f"{warehouse.database}.ai_ratio_timeline")
    assert collect_sorted_tuples(timeline_df, "ai_percentage") == [
        (0,),
        (50,),
        (66.67,),
    ]


ONE_DAY = f"event_date = '{MONDAY}'"
MANY_DAYS = ", ".join(f"'2024-01-{n:02}'" for n in range(1, 32))


@pytest.mark.parametrize(
    ("statement", "rows"),
    [
        (f"select * /* note */ from FACT_EVENTS e where e.{ONE_DAY} -- note", 2),
        (f"SELECT * FROM stage_events WHERE '{TUESDAY}' <= event_date", 3),
        (
            f"SELECT * FROM fact_events WHERE event_date IN ('{MONDAY}', '{WEDNESDAY}')",
            3,
        ),
        (f"SELECT * FROM fact_events WHERE event_date IN ({MANY_DAYS})", 5),
        (
            f"SELECT * FROM fact_events WHERE {ONE_DAY} AND public OR event_date > '{TUESDAY}'",
            3,
        ),
        ("SELECT * FROM ai_ratio_timeline WHERE event_date < current_date() - 7", 3),
        (
            f"WITH d AS (SELECT event_date AS day FROM fact_events) SELECT * FROM d WHERE day = '{MONDAY}'",
            2,
        ),
        ("SELECT 'fact_events' FROM daily_stats", 3),
    ],
)
def test_guarded_query_accepts_constant_date_bounds(published, statement, rows):
    assert adhoc.guarded_query(published, statement).count() == rows


@pytest.mark.parametrize(
    "statement",
    [
        f"SELECT * FROM fact_events -- WHERE {ONE_DAY}",
        "SELECT * FROM ai_ratio_timeline LIMIT 1",
        f"SELECT * FROM fact_events WHERE NOT {ONE_DAY}",
        f"SELECT * FROM fact_events WHERE event_date NOT IN ({MANY_DAYS})",
        f"SELECT * FROM fact_events WHERE {ONE_DAY} OR dayofweek(event_date) = 1",
        "SELECT * FROM fact_events WHERE event_date = (SELECT max(stats_date) FROM daily_stats)",
        f"SELECT (SELECT count(*) FROM fact_events) FROM fact_events WHERE {ONE_DAY}",
        f"SELECT * FROM fact_events a JOIN fact_events b USING (event_id) WHERE a.{ONE_DAY}",
        f"SELECT * FROM (SELECT date(created_at) AS event_date FROM fact_events) WHERE {ONE_DAY}",
        "DROP TABLE daily_stats",
    ],
)
def test_guarded_query_rejects_unbounded_scans_and_ddl(published, statement):
    with pytest.raises(adhoc.QueryRejectedError):
        adhoc.guarded_query(published, statement)


def test_csv_export_preserves_special_characters_and_overwrites_previous_version(
    spark, warehouse, tmp_path
):
    texts = [
        "",
        " pad ",
        "a,b",
        'say "hi"',
        "two\nlines",
        "cr\r",
        "\r\n",
        "back\\",
        "#note",
        "é😀",
        '""',
        "\t",
    ]
    rows = [{"text": text, "n": n or None} for n, text in enumerate(texts)]
    folder = CsvFolder(warehouse, str(tmp_path / "out"))
    for report_rows in (rows[:2], rows):
        report_df = create_small_df(spark, report_rows, "text string, n bigint")
        assert collect_sorted_tuples(
            folder.deliver("awkward", report_df)
        ) == collect_sorted_tuples(report_df)
    (path,) = tmp_path.glob("out/awkward/*.csv")
    with path.open(encoding="utf-8", newline="") as file:
        assert sorted(row["text"] for row in csv.DictReader(file)) == sorted(texts)


def test_report_export_does_not_overwrite_unrelated_files(published, tmp_path):
    (existing_dir := tmp_path / "agent_summary").mkdir()
    (existing_dir / "notes.csv").write_text("mine")
    with pytest.raises(PySparkException, match="already exists"):
        reports.export_reports(published, ["agent_summary"], day(MONDAY), str(tmp_path))
    assert (existing_dir / "notes.csv").read_text() == "mine"
    (exported_df,) = reports.export_reports(
        published, ["duplicates_of_date"], day(MONDAY), str(tmp_path)
    ).values()
    assert collect_sorted_tuples(exported_df) == [(day(MONDAY), "1", 2)]


def test_rule_change_rewrites_only_affected_ai_partitions(warehouse, tmp_path):
    def list_data_files():
        return set(tmp_path.glob("warehouse/*/*_date=*/*.parquet"))

    draft = ActorRules(
        [
            ActorRule(1, "exact", "Copilot", "Copilot", True),
            ActorRule(2, "prefix", "new", "Novel", True),
        ]
    )
    publish(warehouse)
    before = list_data_files()
    report_df, validation = rule_changes.apply_rule_change(warehouse, draft)
    assert [row[1:] for row in collect_sorted_tuples(report_df)] == [
        (1, False, 1, 1, 1, 1, 50, 50, 0),
        (1, True, 1, 0, 1, 0, 50, 0, 0),
        (1, True, 0, 1, 0, 1, 0, 100, 1),
    ]
    assert collect_sorted_tuples(
        validation.results.filter("NOT passed"), "column_name"
    ) == [("actor_type",)]
    changed = {
        path.parent.relative_to(tmp_path / "warehouse").as_posix()
        for path in before ^ list_data_files()
    }
    assert changed == {
        f"ai_agent_stats/stats_date={date}" for date in (TUESDAY, WEDNESDAY)
    }
    assert models.get_active_rules(warehouse).rules == draft.rules

    after = list_data_files()
    assert (
        rule_changes.apply_rule_change(warehouse, draft)[0].filter("rebuilt").isEmpty()
    )
    assert list_data_files() == after


@pytest.fixture
def fragmented(spark, warehouse):
    """Build an events table from six appends of incompressible rows for Monday and one for Tuesday."""
    rng = random.Random(1)
    table = warehouse.table(tables.EVENTS)
    for when in [MONDAY] * 6 + [TUESDAY]:
        rows = [
            event(repo=f"o/{rng.random()}", when=when, payload=rng.randbytes(200).hex())
            for _ in range(200)
        ]
        create_events_df(spark, rows).select(spark.table(table.name).columns).coalesce(
            1
        ).write.insertInto(table.name)
    return table


def test_compaction_rewrites_partition_into_clustered_files_of_target_size(
    warehouse, fragmented, tmp_path
):
    rows = collect_sorted_tuples(fragmented.read())
    tuesday_files = set(tmp_path.glob(f"warehouse/*/*={TUESDAY}/*"))
    assert compaction.compact_events(warehouse, target_bytes=400_000) == [day(MONDAY)]
    monday_files = tmp_path.glob(f"warehouse/*/*={MONDAY}/*.parquet")
    lower_range, upper_range = sorted(
        pq.read_table(path)["repo_name"].to_pylist() for path in monday_files
    )
    assert lower_range + upper_range == sorted(lower_range + upper_range)
    assert (
        collect_sorted_tuples(fragmented.read()),
        set(tmp_path.glob(f"warehouse/*/*={TUESDAY}/*")),
    ) == (rows, tuesday_files)
    assert compaction.compact_events(warehouse, target_bytes=400_000) == []


@pytest.mark.parametrize("rows_left", [0, 5])
def test_compaction_recovers_all_rows_after_failed_swap(
    spark, warehouse, fragmented, monkeypatch, rows_left
):
    def fail_during_swap(compacted_df):
        spark.sql(
            f"TRUNCATE TABLE {fragmented.name} PARTITION (event_date = '{MONDAY}')"
        )
        fragmented.append(compacted_df.limit(rows_left))
        raise OSError("made up for the test")

    rows = collect_sorted_tuples(fragmented.read())
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(fragmented, "replace_as_laid_out", fail_during_swap)
        compaction.compact_events(warehouse)
    compaction.compact_events(warehouse)
    assert collect_sorted_tuples(fragmented.read()) == rows
    assert collect_sorted_tuples(compaction.get_file_stats(fragmented), "files") == [
        (1,),
        (1,),
    ]
