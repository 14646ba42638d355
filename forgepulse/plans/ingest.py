"""The daily ingest, and its stages (land, transform, load) as standalone jobs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit, substring

from forgepulse.functions.calendar import date_range
from forgepulse.operators import audits, flatten
from forgepulse.plans import tables
from forgepulse.plans.loading import (
    TOO_MANY_BAD,
    LoadError,
    LoadOptions,
    LoadRun,
    next_run_no,
)
from forgepulse.session import (
    cut_lineage,
    release_checkpoints,
    create_small_df,
    temporary_steps,
)
from forgepulse.sources import archive, ndjson
from forgepulse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def land_archive(
    warehouse: Warehouse, source: str, raw: str, first: date, last: date
) -> DataFrame:
    """Copy each expected hourly file into the raw directory once, and log its status.

    A missing or failed hour is logged without failing the job, and no other hour is substituted.
    Returns this run's landing log rows.
    """
    landing_log = warehouse.table(tables.LANDING_LOG)
    run_no = next_run_no(landing_log)
    manifest = archive.archive_manifest(warehouse.spark, first, last)
    landing_log.append(
        archive.land_files(manifest, source, raw).withColumn("run_no", lit(run_no))
    )
    return landing_log.read().filter(col("run_no") == run_no)


def summarize_raw_files(
    spark: SparkSession, raw: str, first: date, last: date
) -> DataFrame:
    """Return raw file counts and sizes per date. Files outside the date range are not opened."""
    dates = date_range(first, last)
    listing = archive.list_archive(spark, raw, dates)
    lines = archive.read_archive(spark, raw, dates)
    return audits.file_inventory(listing, lines, first, last)


def get_load_date(execution_date: date) -> date:
    """Return the date a daily run loads: the previous day, which the archive has had time to publish."""
    return execution_date - timedelta(days=1)


def _file_names_df(
    spark: SparkSession, files: Sequence[archive.HourlyFile]
) -> DataFrame:
    return create_small_df(
        spark, [{"file_name": file.name} for file in files], "file_name string"
    )


def daily_ingest(
    warehouse: Warehouse,
    execution_date: date,
    source: str,
    raw: str,
    options: LoadOptions | None = None,
) -> DataFrame:
    """Land and load the day before ``execution_date``.

    Returns the load log row for that date. If its status is not ``loaded`` (for example, when no
    files landed), the fact table is unchanged.
    """
    load_date = get_load_date(execution_date)
    land_archive(warehouse, source, raw, load_date, load_date)
    files = archive.find_files(warehouse.spark, raw, [load_date])
    coverage = audits.hour_coverage(
        _file_names_df(warehouse.spark, files), load_date, load_date
    ).first()
    if coverage.is_warning:
        level = logging.ERROR if coverage.is_error else logging.WARNING
        log.log(level, "%s lacks the hours %s.", load_date, coverage.missing_hours)
    return LoadRun(warehouse, "daily_ingest", options).load_files(files, [load_date])


def _filter_files_by_date(
    file_names: Sequence[str], dates: Sequence[date] | None
) -> list[str]:
    prefixes = ("",) if dates is None else tuple(map(str, dates))
    return [name for name in file_names if name.startswith(prefixes)]


def read_transformed(
    warehouse: Warehouse, dates: Sequence[date] | None = None
) -> DataFrame:
    """Read the flattened records for ``dates`` (default: all), including their source file names."""
    records = warehouse.table(tables.TRANSFORMED).read()
    if dates is None:
        return records
    return records.filter(
        substring("file_name", 1, 10).isin([str(day) for day in dates])
    )


def write_transformed(
    warehouse: Warehouse, records: DataFrame, dates: Sequence[date] | None = None
) -> None:
    """Write flattened records as gzip JSON Lines partitioned by source file, overwriting those for ``dates``."""
    transformed = warehouse.table(tables.TRANSFORMED)
    existing_partitions = _filter_files_by_date(transformed.partitions(), dates)
    transformed.replace_partitions(records, covering=existing_partitions)


def transform_archive(
    warehouse: Warehouse,
    raw: str,
    dates: Sequence[date] | None = None,
    options: LoadOptions | None = None,
) -> DataFrame:
    """Flatten the hourly files for ``dates`` (default: all) into transformed files.

    Returns the ``transform_counts`` report: the number of ``records`` written per source file and in total.
    """
    spark = warehouse.spark
    options = options or LoadOptions()
    if not (files := archive.find_files(spark, raw, dates)):
        raise LoadError(f"There are no hourly files to transform in {raw}.")
    records = flatten.transform_lines(
        archive.read_files(spark, files), options.loaded_at
    )
    write_transformed(warehouse, records, dates)
    stored_counts = (
        read_transformed(warehouse, dates)
        .groupBy("file_name")
        .agg(count("*").alias("records"))
    )
    counts_per_file = stored_counts.unionByName(
        _file_names_df(spark, files), allowMissingColumns=True
    )
    return warehouse.publish_report(
        "transform_counts", flatten.with_total_row(counts_per_file)
    )


def load_transformed(
    warehouse: Warehouse,
    dates: Sequence[date] | None = None,
    options: LoadOptions | None = None,
) -> DataFrame:
    """Load the transformed files for ``dates`` (default: all) and return the run's load log rows."""
    if dates is None:
        file_names = warehouse.table(tables.TRANSFORMED).partitions()
        dates = [date.fromisoformat(name[:10]) for name in file_names]
    run = LoadRun(warehouse, "load_transformed", options)
    for batch in run.options.steps(warehouse.spark, dict.fromkeys(dates, 0)):
        validated = cut_lineage(
            flatten.validate_records(read_transformed(warehouse, batch))
        )
        run.settle(validated, batch)
        release_checkpoints(validated)
    return run.report()


@temporary_steps()
def restore_from_export(
    warehouse: Warehouse, folder: str, options: LoadOptions | None = None
) -> DataFrame:
    """Overwrite each date partition present in the export in ``folder``, and return the run's load log rows.

    Records are written unchanged, including their load timestamps. Invalid records are quarantined by
    date. Records with an unparseable date go to the ``undated_records`` report. Since they could belong
    to any date, the whole restore is rejected if their count exceeds ``max_bad_records``.
    """
    run = LoadRun(warehouse, "restore_from_export", options)
    validated = cut_lineage(
        flatten.validate_export(ndjson.read_records(warehouse.spark, folder))
    )
    rejected = flatten.build_quarantine_rows(validated, isnotnull("reason")).select(
        tables.QUARANTINE.columns
    )
    undated = warehouse.publish_report(
        "undated_records", rejected.filter("file_date IS NULL")
    )
    dates = [
        day for (day,) in validated.select("file_date").dropna().distinct().collect()
    ]
    if undated.count() > run.options.max_bad_records:
        run.refuse(dates, TOO_MANY_BAD)
    else:
        for batch in run.options.steps(warehouse.spark, dict.fromkeys(dates, 0)):
            in_batch = col("file_date").isin(batch)
            run.settle(validated.filter(in_batch), batch, rejected.filter(in_batch))
    return run.report()


def quarantine_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Rebuild the quarantine table from archive lines and return it, without loading any events."""
    quarantine = warehouse.table(tables.QUARANTINE)
    validated = flatten.validate_lines(lines, datetime.now(timezone.utc))
    quarantine.replace_all(validated.filter(col("reason").isNotNull()))
    return quarantine.read()


def reconcile(warehouse: Warehouse, raw: str, first: date, last: date) -> DataFrame:
    """Compare the valid raw lines with the fact table and publish the ``reconciliation`` report."""
    spark = warehouse.spark
    dates = date_range(first, last)
    lines = archive.read_files(spark, archive.find_files(spark, raw, dates))
    validated = flatten.validate_lines(lines, datetime.now(timezone.utc))
    report = audits.reconcile(
        validated.filter("reason IS NULL"), warehouse.table(tables.EVENTS).read(dates)
    )
    return warehouse.publish_report("reconciliation", report)
