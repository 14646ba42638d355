"""Streaming sources and a job runner with processing-time and available-now triggers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from forgepulse import schemas
from forgepulse.sources.warehouse import Table
from forgepulse.streaming.batches import BatchTable

# Limits the micro-batch size when processing a backlog. Remaining files are deferred to the next batch.
BATCH_BYTES_PER_TASK = 8 << 20

# State keys never expire, and Spark's default state store holds them all on the heap and copies them every batch.
# RocksDB keeps them on disk instead. Session settings take precedence over these defaults.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Share one memory limit for buffers and caches across all partitions on an executor.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Tracking the row count for progress metrics would cost an extra lookup per new key.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Local property set by Spark during a batch. The query ID is created with the checkpoint and survives restarts.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None, state_partitions: int = 0
) -> DataStreamReader:
    if files_per_batch is not None:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    max_bytes = BATCH_BYTES_PER_TASK * max(
        spark.sparkContext.defaultParallelism, state_partitions
    )
    return spark.readStream.option("maxBytesPerTrigger", max_bytes)


def event_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream event fact rows from the Parquet files in ``folder``.

    Every micro-batch opens and commits all state partitions, so batches are sized to amortize that overhead.
    """
    state_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        _create_stream_reader(spark, files_per_batch, state_partitions)
        .schema(schemas.EVENTS)
        .parquet(folder)
    )


def read_line_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``file_name`` and ``line_text`` from the hourly archive files in ``folder``."""
    lines_df = (
        _create_stream_reader(spark, files_per_batch)
        .option("pathGlobFilter", "*.json.gz")
        .text(folder)
    )
    return lines_df.selectExpr("_metadata.file_name", "value AS line_text")


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and target table.

    A job's tables are tied to its checkpoint. A new checkpoint would reset batch IDs and running
    totals and overwrite the stored values, so the job raises an error instead of writing.
    """

    stream: DataFrame
    apply_batch: Callable[[DataFrame, int], object]
    table: Table | BatchTable

    def start(self, checkpoint: str, interval: str = "1 minute") -> StreamingQuery:
        """Start a query that triggers every ``interval`` until stopped."""
        return self._start(checkpoint, processingTime=interval)

    def catch_up(self, checkpoint: str) -> None:
        """Process all input available since the last checkpointed batch, then stop."""
        self._start(checkpoint, availableNow=True).awaitTermination()

    def _start(self, checkpoint: str, **trigger_options: str | bool) -> StreamingQuery:
        spark = self.stream.sparkSession
        writer = self.stream.writeStream.outputMode("update").foreachBatch(
            self._apply_to_own_table
        )
        # The query copies the session config at startup, so the defaults only need to be set temporarily.
        with _temporary_conf(
            spark,
            {key: spark.conf.get(key, value) for key, value in STATE_DEFAULTS.items()},
        ):
            return (
                writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger_options)
                .start()
            )

    def _apply_to_own_table(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.table.stored if isinstance(self.table, BatchTable) else self.table
        if not table.claim(
            table.spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
        ):
            raise RuntimeError(
                f"{table.name} was written under another checkpoint. Use that one, or a new database."
            )
        # Spark disables AQE for stateful streams and then ignores rebalance hints, so each state partition would
        # write one file per date. Re-enabling it is safe because the stateful operator is already planned.
        with _temporary_conf(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            self.apply_batch(batch_df, batch_id)
