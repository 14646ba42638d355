"""Compact the small files that repeated appends leave in the fact table, and restore its clustering."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, spark_partition_id, unix_micros

from forgepulse.plans import tables
from forgepulse.plans.loading import LoadError, LoadOptions, count_stored_rows
from forgepulse.sources.warehouse import Layout, Table, Warehouse

TARGET_FILE_BYTES = 128 << 20

COMPACTION_BACKUP = replace(
    tables.EVENTS,
    name="compaction_backup",
    comment="The dates that are being compacted.",
    layout=Layout.AS_IS,
)


def get_file_stats(events: Table, dates: Iterable[date] | None = None) -> DataFrame:
    """Return the number of data ``files`` and total ``bytes`` per date, without reading any data columns."""
    files = (
        events.read(dates)
        .select("event_date", "_metadata.file_path", "_metadata.file_size")
        .distinct()
    )
    return files.groupBy("event_date").agg(
        count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


def _find_fragmented_dates(
    events: Table, dates: Iterable[date] | None, target_bytes: int
) -> dict[date, int]:
    """Return the size in bytes of each date partition that has more files than its size requires."""
    fragmented = get_file_stats(events, dates).filter(
        col("files") > ceil(col("bytes") / target_bytes)
    )
    return dict(fragmented.select("event_date", "bytes").collect())


def _verify_row_counts(table: Table, expected_counts: Mapping[date, int]) -> None:
    if count_stored_rows(table, expected_counts) != expected_counts:
        raise LoadError(f"{table.name} does not hold the rows that were written to it.")


def _rewrite_partitions(
    events: Table, backup: Table, sizes: Mapping[date, int], target_bytes: int
) -> None:
    expected_counts = count_stored_rows(events, sizes)
    backup.replace_partitions(events.read(sizes))
    _verify_row_counts(backup, expected_counts)

    num_files = {day: -(-size // target_bytes) for day, size in sizes.items()}
    parallelism = events.spark.sparkContext.defaultParallelism
    small_df = backup.read(day for day in num_files if num_files[day] == 1).repartition(
        parallelism, "event_date"
    )
    keys = (*events.spec.cluster_by, spark_partition_id())
    large_dfs = [
        backup.read([d]).repartitionByRange(num_files[d], *keys)
        for d in num_files
        if num_files[d] > 1
    ]
    events.replace_as_laid_out(reduce(DataFrame.unionByName, large_dfs, small_df))
    _verify_row_counts(events, expected_counts)
    backup.drop_partitions(sizes)


def _restore_from_backup(events: Table, backup: Table) -> None:
    """Restore partitions left incomplete by an interrupted run, then clear the backup.

    Partitions that have since been dropped or reloaded are not restored.
    """
    backup_dates = backup.partitions()
    for day in set(backup_dates) & set(events.partitions()):
        (row_count, loaded_at), (backup_row_count, backup_loaded_at) = (
            table.read([day]).agg(count("*"), F.max(unix_micros("loaded_at"))).first()
            for table in (events, backup)
        )
        if row_count == 0 or (
            row_count < backup_row_count and loaded_at <= backup_loaded_at
        ):
            events.replace_partitions(backup.read([day]))
    backup.drop_partitions(backup_dates)


def compact_events(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> list[date]:
    """Compact partitions with more files than their size requires, and return their dates. Rows are unchanged.

    Partition overwrite is not atomic: Spark deletes the old directory and then renames the new one.
    A verified backup is kept until the rewrite is also verified, so the next run can recover from it.
    """
    events = warehouse.table(tables.EVENTS)
    backup = warehouse.table(COMPACTION_BACKUP)
    _restore_from_backup(events, backup)
    rewritten = sizes = _find_fragmented_dates(events, None, target_bytes)
    # Clustered rows compress better, so a rewritten partition may fit in even fewer files.
    while sizes:
        for batch in LoadOptions().steps(warehouse.spark, sizes):
            _rewrite_partitions(
                events, backup, {day: sizes[day] for day in batch}, target_bytes
            )
        still_fragmented = _find_fragmented_dates(events, sizes, target_bytes)
        sizes = {
            day: size for day, size in still_fragmented.items() if size < sizes[day]
        }
    return sorted(rewritten)
