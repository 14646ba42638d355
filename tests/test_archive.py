"""Tests for landing, reading and writing hourly archive files."""

import gzip
import io
import urllib.error
import urllib.request

import pytest
from pyspark.sql.functions import spark_partition_id
from forgepulse.plans import ingest
from forgepulse.queries.archive import OFFERED_FILES_SQL, file_inventory
from forgepulse.session import create_small_df
from forgepulse.sources import archive, transfer
from tests.building import (
    day,
    line,
    create_lines_df,
    records,
    collect_sorted_tuples,
    write_files,
)
from tests.comparing import run_sql

DAY = day("2024-01-06")

# A two-member gzip file, which is still valid gzip when truncated after the first member.
FIRST_HALF = gzip.compress(b"one\n")
SECOND_HALF = gzip.compress(b"two\n")
FULL_DAY = FIRST_HALF + SECOND_HALF


def create_listing_df(spark, file_names):
    return create_small_df(
        spark, [{"file_name": name} for name in file_names], "file_name string"
    )


def test_landing_is_idempotent_and_zero_pads_file_names(warehouse, tmp_path):
    files = {
        "2024-01-06-3.json.gz": [line()],
        "2024-01-06-11.json.gz": [],
        "2024-01-07-00.json.gz": ["x"],
    }
    source_dir = write_files(tmp_path / "source", files)
    raw_dir = tmp_path / "raw zone"

    status_df = ingest.land_archive(warehouse, source_dir, str(raw_dir), DAY, DAY)

    assert collect_sorted_tuples(
        status_df.filter("status = 'landed'"), "file_hour"
    ) == [(3,), (11,)]
    assert status_df.filter("status = 'missing'").count() == 22
    landed_path = raw_dir / "2024-01-06-03.json.gz"
    assert (
        landed_path.read_bytes()
        == (tmp_path / "source/2024-01-06-3.json.gz").read_bytes()
    )
    original_mtimes = {path.name: path.stat().st_mtime_ns for path in raw_dir.iterdir()}
    assert len(original_mtimes) == 2
    rerun_df = ingest.land_archive(warehouse, source_dir, str(raw_dir), DAY, DAY)
    assert collect_sorted_tuples(
        rerun_df, "file_hour", "status"
    ) == collect_sorted_tuples(status_df, "file_hour", "status")
    assert {
        path.name: path.stat().st_mtime_ns for path in raw_dir.iterdir()
    } == original_mtimes


class FakeResponse(io.BytesIO):
    """Fake HTTP response where ``length`` is the number of bytes still expected at EOF."""

    length = 0


def mock_web_source(monkeypatch, *responses):
    """Mock an HTTP source that serves ``responses`` in order: error codes or ``(body, missing_bytes)`` pairs."""
    pending = list(responses)

    def fake_urlopen(url, timeout):
        response_spec = pending.pop(0)
        if isinstance(response_spec, int):
            raise urllib.error.HTTPError(url, response_spec, "made up", {}, None)
        response = FakeResponse(response_spec[0])
        response.length = response_spec[1]
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    return transfer.open_source("https://archive.example/")


@pytest.mark.parametrize(
    ("answers", "status", "stored"),
    [
        ([404, (FULL_DAY, 0)], "landed", [FULL_DAY]),
        ([503, (FIRST_HALF, len(SECOND_HALF)), (FULL_DAY, 0)], "landed", [FULL_DAY]),
        ([(FULL_DAY[:-3], 0), (b"<html>", 0), (FULL_DAY, 0)], "landed", [FULL_DAY]),
        ([404, 404], "missing", []),
        ([500, 500, (FIRST_HALF, len(SECOND_HALF)), (FULL_DAY, 0)], "failed", []),
    ],
)
def test_land_file_makes_up_to_three_attempts_and_leaves_no_partial_file(
    monkeypatch, tmp_path, answers, status, stored
):
    source = mock_web_source(monkeypatch, *answers)
    destination = transfer.Folder(str(tmp_path))
    actual_status, error = transfer.land_file(
        source, ["01.gz", "1.gz"], destination, "01.gz", wait_seconds=0
    )
    assert (actual_status, error is not None) == (status, status == "failed")
    assert [path.read_bytes() for path in tmp_path.iterdir()] == stored


def test_folder_rejects_path_traversal(tmp_path):
    with pytest.raises(ValueError, match="plain file name"):
        transfer.Folder(str(tmp_path)).size("../elsewhere")


def test_path_without_scheme_resolves_to_default_filesystem(spark):
    assert archive.qualify_path(spark, "/data/raw") == "file:///data/raw"
    cluster_session = spark.newSession()
    cluster_session.conf.set("fs.defaultFS", "hdfs://namenode.example:8020")
    assert (
        archive.qualify_path(cluster_session, "/data/raw")
        == "hdfs://namenode.example:8020/data/raw"
    )
    assert (
        archive.qualify_path(cluster_session, "https://archive.example")
        == "https://archive.example"
    )
    with pytest.raises(ValueError, match="absolute path"):
        archive.qualify_path(cluster_session, "raw")


def test_local_path_requires_explicit_scheme_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(archive, "is_single_machine", lambda _: False)
    assert archive.qualify_path(spark, "file:///mount/raw") == "file:///mount/raw"
    with pytest.raises(ValueError, match="needs a scheme"):
        archive.qualify_path(spark, "/data/raw")


def test_write_archive_preserves_line_order(spark, tmp_path):
    files = {
        "2024-01-06-1.json.gz": [f"line {n} é" for n in range(30_000)],
        "2024-01-06-02.json.gz": ["", "same", "same", " "],
        "2024-01-06-03.json.gz": [],
    }
    lines_df = create_lines_df(
        spark, {**files, "2024-01-06-04.json.gz": ["unlisted"]}
    ).repartition(5)

    archive.write_archive(lines_df, str(tmp_path), create_listing_df(spark, files))

    decompressed = {
        path.name: gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()
    }
    assert {
        name: data.decode().splitlines() for name, data in decompressed.items()
    } == files
    actual_rows = records(
        archive.read_archive(spark, str(tmp_path), [DAY]).orderBy("line_id")
    )
    for name, texts in files.items():
        assert [
            row["line_text"] for row in actual_rows if row["file_name"] == name
        ] == texts


def test_read_archive_opens_only_requested_dates(spark, tmp_path):
    raw_dir = write_files(
        tmp_path, {"2024-01-06-1.json.gz": ["a"], "2024-01-08-01.json.gz": ["b"]}
    )
    (tmp_path / "2024-01-07-01.json.gz").write_bytes(
        b"made up: not gzip, so reading it would fail"
    )
    lines_df = archive.read_archive(
        spark, raw_dir, [DAY, day("2024-01-08"), day("2024-01-09")]
    )
    assert collect_sorted_tuples(lines_df, "line_text") == [("a",), ("b",)]


def test_oversized_file_is_split_across_partitions(spark, tmp_path, monkeypatch):
    raw_dir = write_files(
        tmp_path, {"2024-01-06-01.json.gz": [str(n) for n in range(200_000)]}
    )
    files = archive.find_files(spark, raw_dir)
    assert (
        archive.read_files(spark, files).select(spark_partition_id()).distinct().count()
        == 1
    )

    monkeypatch.setattr(archive, "MIN_TASK_BYTES", 1000)
    partition_counts_df = (
        archive.read_files(spark, files).groupBy(spark_partition_id()).count()
    )
    partition_sizes = [size for _, size in collect_sorted_tuples(partition_counts_df)]
    assert sum(partition_sizes) == 200_000
    assert max(partition_sizes) < 200_000 / 3


def test_inventory_matches_available_files(spark, snapshot):
    available_files = run_sql(OFFERED_FILES_SQL, snapshot).to_pylist()
    inventory = records(file_inventory(spark, snapshot))
    assert len({row["file_date"] for row in inventory}) == len(inventory) == 25
    for row in inventory:
        files = [
            file for file in available_files if file["file_date"] == row["file_date"]
        ]
        assert row["file_count"] == len(files)
        assert row["empty_files"] == sum(file["line_count"] == 0 for file in files)
        assert row["text_bytes"] == sum(file["text_bytes"] for file in files)
        assert row["valid"] == (row["total_size_bytes"] > 0) == bool(files)
        assert row["reason"] == (None if files else "No files found")
