import mmap
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from forgepulse.session import (
    cut_lineage,
    release_checkpoints,
    return_freed_memory,
    run_concurrently,
    scratch_folder,
)


class FakeClusterContext:
    """Test double for a SparkContext running on a cluster."""

    master, folder = "yarn", None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


def test_explicit_config_overrides_defaults(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "Pacific/Marquesas"
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "TIMESTAMP_MICROS"


def test_scratch_folder_uses_checkpoint_dir_on_cluster():
    cluster = SimpleNamespace(
        sparkContext=FakeClusterContext(),
        conf={"spark.checkpoint.dir": "hdfs:///shared"},
    )
    first, second = (scratch_folder(cluster, "step") for _ in range(2))
    assert first != second
    assert first.startswith("hdfs:///shared/step-")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(
            SimpleNamespace(sparkContext=FakeClusterContext(), conf={}), "step"
        )


def test_cut_lineage_reads_from_checkpoint_dir(spark):
    checkpointed_df = cut_lineage(spark.range(3))
    checkpoint_dir = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    assert checkpointed_df.count() == 3
    assert checkpointed_df.inputFiles() and all(
        checkpoint_dir in path for path in checkpointed_df.inputFiles()
    )


def test_cut_lineage_returns_freed_jvm_native_memory_to_os(spark, monkeypatch):
    jvm = spark.sparkContext._jvm
    block_bytes = 96 << 10
    released_bytes = []
    platform = jvm.org.apache.spark.unsafe.Platform
    statm = Path(f"/proc/{jvm.ProcessHandle.current().pid()}/statm")
    blocks = sorted(platform.allocateMemory(block_bytes) for _ in range(1_024))
    for block in blocks:
        platform.setMemory(block, 1, block_bytes)
    in_use = set(blocks[::-16])

    def free_and_measure(session):
        for block in set(blocks) - in_use:
            platform.freeMemory(block)
        rss_pages = int(statm.read_text().split()[1])
        return_freed_memory(session)
        released_bytes.append(
            (rss_pages - int(statm.read_text().split()[1])) * mmap.PAGESIZE
        )

    monkeypatch.setattr("forgepulse.session.return_freed_memory", free_and_measure)
    assert cut_lineage(spark.range(3)).count() == 3
    for block in in_use:
        platform.freeMemory(block)
    assert sum(released_bytes) > len(blocks) * block_bytes / 2


def test_release_checkpoints_accepts_only_cut_lineage_results(spark, tmp_path):
    checkpointed_df = cut_lineage(spark.range(3))
    checkpoint_dir = Path(urlparse(checkpointed_df.inputFiles()[0]).path).parent
    with pytest.raises(KeyError):
        release_checkpoints(spark.read.parquet(str(checkpoint_dir)))
    assert checkpoint_dir.exists()
    release_checkpoints(checkpointed_df)
    assert not checkpoint_dir.exists()


def test_run_concurrently_raises_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(2).count())
        )
    assert results == [2]
