"""The hourly archive: a folder of ``YYYY-MM-DD-H.json.gz`` files with one JSON event per line."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    explode,
    expr,
    format_string,
    lit,
    pmod,
    sequence,
)

from forgepulse.functions.calendar import date_spine
from forgepulse.functions.names import file_date
from forgepulse.session import is_single_machine
from forgepulse.sources import transfer

HOURS = range(24)

# Bounds on the compressed bytes parsed per task, and the chunk size in lines used to
# repartition larger files.
MIN_TASK_BYTES = 512 << 10
MAX_TASK_BYTES = 32 << 20
LINES_PER_RUN = 10_000


class HourlyFile(NamedTuple):
    """Metadata for an archive file. With 24 per date, a listing grows with the date range, not data volume."""

    folder: str
    name: str
    day: date | None
    size_bytes: int


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return a fully qualified URI for ``folder``, using Spark's default file system if it has no scheme.

    Python code on an executor would otherwise resolve the path against its local disk. On a cluster that
    defaults to the local file system, an explicit ``file://`` is required to confirm the path is a shared mount.
    """
    if urlparse(folder).scheme:
        return folder
    default_fs = spark.sql("SET fs.defaultFS").first().value
    if not os.path.isabs(folder) and urlparse(default_fs).scheme != "file":
        raise ValueError(f"{folder!r} must be an absolute path on {default_fs}.")
    if urlparse(default_fs).scheme == "file" and not is_single_machine(spark):
        raise ValueError(
            f"On a cluster, {folder!r} needs a scheme, such as hdfs:// or file://."
        )
    return default_fs.removesuffix("/") + os.path.abspath(folder)


def archive_manifest(spark: SparkSession, first: date, last: date) -> DataFrame:
    """Build a manifest of the 24 files expected for each date.

    ``file_name`` has a zero-padded hour; ``source_names`` lists the name variants a source may use.
    """
    hours = explode(sequence(lit(HOURS[0]), lit(HOURS[-1])))
    date_str = col("file_date").cast("string")
    padded = format_string("%s-%02d.json.gz", date_str, "file_hour")
    unpadded = format_string("%s-%d.json.gz", date_str, "file_hour")
    return (
        date_spine(spark, first, last, "file_date")
        .withColumn("file_hour", hours)
        .withColumns(
            {
                "file_name": padded,
                "source_names": array_distinct(array(padded, unpadded)),
            }
        )
    )


def land_files(
    manifest: DataFrame, source: str, raw: str, wait_seconds: float = 10
) -> DataFrame:
    """Copy the manifest's files unchanged from a folder or URL into the ``raw`` folder.

    The copy runs lazily on the executors when the result is evaluated. Returns the manifest rows with a
    ``status`` of landed, missing or failed. Files that have already landed are skipped.
    """
    spark = manifest.sparkSession
    source = qualify_path(spark, source)
    raw = qualify_path(spark, raw)
    transfer.Folder(raw).make()
    copy_files = partial(
        transfer.land_batches, source=source, raw=raw, wait_seconds=wait_seconds
    )
    num_partitions = spark.sparkContext.defaultParallelism
    return manifest.repartition(num_partitions, "file_name").mapInArrow(
        copy_files,
        f"{manifest.schema.toDDL()}, status string, size_bytes bigint, error string",
    )


def _scan_archive(
    spark: SparkSession, kind: str, folder: str, dates: Iterable[date] | None
) -> DataFrame:
    stem = "*" if dates is None else "{" + ",".join(map(str, dates)) + "}-*"
    return (
        spark.read.format(kind).option("pathGlobFilter", f"{stem}.json.gz").load(folder)
    )


def list_archive(
    spark: SparkSession, folder: str, dates: Iterable[date] | None = None
) -> DataFrame:
    """List the name, compressed size and modification time of the files for ``dates``, without opening them."""
    return _scan_archive(spark, "binaryFile", folder, dates).selectExpr(
        "_metadata.file_name",
        "length AS size_bytes",
        "modificationTime AS published_at",
    )


def find_files(
    spark: SparkSession, folder: str, dates: Iterable[date] | None = None
) -> list[HourlyFile]:
    """Collect file metadata for ``dates`` (default: all) to the driver, for reuse across multiple passes."""
    listing = list_archive(spark, folder, dates).select(
        "file_name", file_date(col("file_name")), "size_bytes"
    )
    return [HourlyFile(folder, *row) for row in listing.collect()]


def bytes_per_date(
    files: Sequence[HourlyFile], dates: Iterable[date] | None = None
) -> dict[date, int]:
    """Return the total file size for each of ``dates`` (default: every date that has files)."""
    dates = {file.day for file in files} - {None} if dates is None else dates
    return {
        day: sum(file.size_bytes for file in files if file.day == day) for day in dates
    }


def _lines(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "monotonically_increasing_id() AS line_id",
        "_metadata.file_name",
        "value AS line_text",
    )


def read_archive(
    spark: SparkSession, folder: str, dates: Iterable[date] | None = None
) -> DataFrame:
    """Read the archive lines for ``dates`` (default: all). ``line_id`` increases within each file."""
    return _lines(_scan_archive(spark, "text", folder, dates))


def _read_text_files(spark: SparkSession, files: Sequence[HourlyFile]) -> DataFrame:
    return spark.read.text([f"{file.folder}/{file.name}" for file in files])


def read_files(spark: SparkSession, files: Sequence[HourlyFile]) -> DataFrame:
    """Read the lines of ``files`` as in :func:`read_archive`, balanced across tasks for parsing.

    Gzip is not splittable, so a single task decompresses each file. Parsing is far more expensive,
    which justifies a shuffle if a file exceeds the target size per core.
    """
    lines = _lines(_read_text_files(spark, files))
    sizes = [file.size_bytes for file in files]
    bytes_per_core = max(
        sum(sizes) / spark.sparkContext.defaultParallelism, MIN_TASK_BYTES
    )
    if max(sizes, default=0) <= bytes_per_core:
        return lines
    return repartition_lines(
        lines, tasks=math.ceil(sum(sizes) / min(bytes_per_core, MAX_TASK_BYTES))
    )


def find_corrupt_dates(spark: SparkSession, files: Sequence[HourlyFile]) -> set[date]:
    """Return the dates with a file that fails to decompress, without parsing any JSON."""
    try:
        _read_text_files(spark, files).count()
    except (Py4JJavaError, PySparkException) as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        dates = {file.day for file in files}
        if len(dates) == 1:
            return dates
        return {
            day
            for day in dates
            if find_corrupt_dates(spark, [file for file in files if file.day == day])
        }
    return set()


def repartition_lines(
    lines: DataFrame, position_col: str = "line_id", tasks: int | None = None
) -> DataFrame:
    """Repartition lines round-robin in chunks, which distributes large files evenly but not small ones."""
    tasks = tasks or lines.sparkSession.sparkContext.defaultParallelism
    chunk_key = F.hash("file_name") + expr(f"{position_col} div {LINES_PER_RUN}")
    return lines.repartitionById(tasks, pmod(chunk_key, tasks).cast("int"))


def rebalance_large_files(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Repartition the lines for parsing if a file in ``listing`` exceeds the target size per core.

    Gzip is not splittable, so a single task decompresses each file. Parsing is far more expensive,
    which justifies a shuffle when a straggler task would otherwise delay the stage.
    """
    max_file_bytes, total_bytes = listing.agg(
        F.max("size_bytes"), F.sum("size_bytes")
    ).first()
    if max_file_bytes is None:
        return lines
    bytes_per_core = max(
        total_bytes / lines.sparkSession.sparkContext.defaultParallelism, MIN_TASK_BYTES
    )
    if max_file_bytes <= bytes_per_core:
        return lines
    return repartition_lines(
        lines, tasks=math.ceil(total_bytes / min(bytes_per_core, MAX_TASK_BYTES))
    )


def write_archive(
    lines: DataFrame, folder: str, listing: DataFrame | None = None
) -> None:
    """Write lines back into their hourly files, in ``line_id`` order.

    If ``listing`` is given, exactly those files are written, including empty ones. Line ranges
    are compressed in parallel, so the task that assembles a large file only copies bytes.
    """
    sort_cols = ("file_name", "line_id")
    text_df = lines.select(*sort_cols, concat("line_text", lit("\n")).alias("text"))
    if listing is not None:
        placeholders = listing.select("file_name", lit("").alias("text"))
        text_df = text_df.join(placeholders, "file_name", "left_semi").unionByName(
            placeholders, allowMissingColumns=True
        )
    folder = qualify_path(lines.sparkSession, folder)
    transfer.Folder(folder).make()
    (
        text_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(
            transfer.compress_runs, "file_name string, line_id bigint, member binary"
        )
        .repartition("file_name")
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(partial(transfer.write_members, folder=folder), "file_name string")
        .write.format("noop")
        .mode("append")
        .save()
    )
