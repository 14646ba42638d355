"""Extract a warehouse snapshot for testing queries and dry-running jobs."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql.functions import monotonically_increasing_id

from forgepulse.functions.calendar import date_range
from forgepulse.operators.actors import ActorRules
from forgepulse.plans import tables
from forgepulse.plans.ingest import read_transformed
from forgepulse.session import run_concurrently
from forgepulse.sources.archive import list_archive, read_archive
from forgepulse.sources.snapshot import write_dataset
from forgepulse.sources.warehouse import Warehouse


def take_snapshot(
    warehouse: Warehouse,
    raw: str,
    start_date: date,
    end_date: date,
    folder: str,
    rules: ActorRules,
    draft_rules: ActorRules | None = None,
) -> None:
    """Copy the data for a date range from each ingestion stage into a new folder.

    ``draft_rules`` defaults to the active ``rules``.
    """
    spark = warehouse.spark
    dates = date_range(start_date, end_date)
    records = read_transformed(warehouse, dates)
    datasets = {
        "archive_files": list_archive(spark, raw, dates),
        "archive_lines": read_archive(spark, raw, dates),
        "transformed_events": records.withColumn(
            "row_id", monotonically_increasing_id()
        ),
        "fact_events": warehouse.table(tables.EVENTS).read(dates),
        "actor_rules": rules.as_table(spark),
        "draft_rules": (draft_rules or rules).as_table(spark),
    }
    run_concurrently(
        spark,
        *[partial(write_dataset, df, folder, name) for name, df in datasets.items()],
    )
