"""Read and write snapshots: folders with one Parquet extract per dataset, named ``<dataset>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgepulse import schemas

DATASETS = {
    "fact_events": schemas.EVENTS,
    "archive_lines": schemas.ARCHIVE_LINES,
    "archive_files": schemas.ARCHIVE_FILES,
    "transformed_events": f"row_id bigint, file_name string, {schemas.FLAT_RECORDS}",
    "actor_rules": schemas.RULES,
    "draft_rules": schemas.RULES,
}


def read_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(DATASETS[name]).parquet(f"{folder}/{name}.parquet")


def write_dataset(rows: DataFrame, folder: str, name: str) -> None:
    """Write a dataset to the snapshot, failing if it already exists."""
    rows.select(schemas.column_names(DATASETS[name])).write.parquet(
        f"{folder}/{name}.parquet"
    )
