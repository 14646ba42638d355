"""The warehouse: one database of managed tables in Spark's catalog.

Rows are deleted only through table commands (INSERT OVERWRITE, DROP PARTITION), so the catalog
determines which files belong to a table. A partition or report is replaced only after the whole write
succeeds. The final swap is not atomic for readers, and concurrent writes to a table are not supported.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from enum import Enum, auto
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, pmod, spark_partition_id

from forgepulse.functions.sql import identifier, literal
from forgepulse.schemas import column_names

# Identifies a leaf partition by the string value of each partition column.
LeafPartition = tuple[str, ...]

_WRITER_PROPERTY = "forgepulse.writer"


class Layout(Enum):
    """How a write distributes rows across tasks, and therefore across output files.

    ``RANGES`` range-partitions by the cluster keys, which enables file skipping on lookups.
    ``BALANCED`` produces evenly sized files without the sampling pass of range partitioning. ``ONE_FILE``
    suits partitions that stay small regardless of event volume. ``AS_IS`` does not shuffle.
    """

    RANGES = auto()
    BALANCED = auto()
    ONE_FILE = auto()
    AS_IS = auto()


@dataclass(frozen=True)
class TableSpec:
    """A table's name, description, schema and physical layout."""

    name: str
    comment: str
    schema: str
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    layout: Layout = Layout.BALANCED
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    descriptions: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The column names in their declared order."""
        return column_names(self.schema)


def _add_column_comments(
    columns: Iterable[str], descriptions: Mapping[str, str]
) -> str:
    """Build a DDL column list, adding a COMMENT clause to each column that has a description."""
    comments = {
        name: f" COMMENT {literal(text)}" for name, text in descriptions.items()
    }
    return ", ".join(column + comments.get(column.split()[0], "") for column in columns)


class Table:
    """A managed table, created on first use.

    A partition is identified by the first partition column's value, and a leaf partition by all of them.
    """

    def __init__(self, spark: SparkSession, database: str, spec: TableSpec):
        self.spark, self.spec = spark, spec
        self.name = f"{database}.{identifier(spec.name)}"
        options = {"partitionOverwriteMode": "dynamic", **spec.options}
        options_sql = ", ".join(
            f"{literal(key)} = {literal(value)}" for key, value in options.items()
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(spec.partition_by)})"
            if spec.partition_by
            else ""
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({_add_column_comments(spec.schema.split(','), spec.descriptions)}) "
            f"USING {spec.file_format} OPTIONS ({options_sql}) {partition_clause} COMMENT {literal(spec.comment)}"
        )

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the table, or only the given partitions."""
        df = self.spark.table(self.name).selectExpr(*self.spec.columns)
        if partitions is None:
            return df
        partition_col = self.spec.partition_by[0]
        data_type = df.schema[partition_col].dataType.simpleString()
        values = ", ".join(
            f"CAST({literal(str(value))} AS {data_type})" for value in partitions
        )
        return df.filter(f"{partition_col} IN ({values})" if values else "false")

    def partitions(self) -> list[str]:
        """Return the existing partition values as strings, using only catalog metadata."""
        return sorted({leaf[0] for leaf in self.leaves()})

    def partitions_of(self, df: DataFrame) -> list[Any]:
        """Return the sorted distinct partition values in ``df``."""
        return sorted(
            value
            for (value,) in df.select(self.spec.partition_by[0]).distinct().collect()
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._insert(self._distribute(df), overwrite=False)

    def replace_partitions(
        self, df: DataFrame, covering: Iterable[object] = ()
    ) -> list[Any]:
        """Overwrite only the partitions present in ``df`` and return their values.

        Partitions listed in ``covering`` are dropped if ``df`` has no rows for them.
        ``df`` may be derived from this table.
        """
        observation = Observation()
        partition_values = collect_set(self.spec.partition_by[0]).alias("values")
        self._insert(
            self._distribute(df).observe(observation, partition_values), overwrite=True
        )
        written_partitions = sorted(observation.get["values"])
        self.drop_partitions(
            set(map(str, covering)) - set(map(str, written_partitions))
        )
        return written_partitions

    def replace_as_laid_out(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` without shuffling, with one file per task in each."""
        self._insert(self._in_table_order(df), overwrite=True)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        if self.spec.partition_by:
            self.replace_partitions(df, covering=self.partitions())
        else:
            self._insert(self._distribute(df), overwrite=True)

    def upsert(
        self, df: DataFrame, key: Sequence[str], unmatchable: Column | None = None
    ) -> None:
        """Upsert ``df`` by ``key``, rewriting only the affected partitions.

        The key must determine the partition. Pass a materialized ``df``: it is read more than once, and
        adaptive query execution can then split the join on keys that are heavily skewed in the table.
        Existing rows that satisfy ``unmatchable``, such as the many with an empty key, bypass the join.
        """
        if affected_partitions := self.partitions_of(df):
            existing = self.read(affected_partitions)
            skip_join = lit(False) if unmatchable is None else unmatchable
            unmatched = existing.filter(~skip_join).join(
                df.select(*key), list(key), "left_anti"
            )
            self.replace_partitions(
                unmatched.unionByName(existing.filter(skip_join)).unionByName(
                    df.selectExpr(*self.spec.columns)
                )
            )

    def claim(self, writer: str) -> bool:
        """Register ``writer`` as the table's sole writer if none is set. Return whether it owns the table."""
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        if _WRITER_PROPERTY in properties:
            return properties[_WRITER_PROPERTY] == writer
        self._alter(f"SET TBLPROPERTIES ({_WRITER_PROPERTY} = {literal(writer)})")
        return True

    def drop_partitions(self, partitions: Iterable[object]) -> None:
        """Drop partitions and their data, ignoring any that do not exist."""
        if to_drop := set(map(str, partitions)):
            self.drop_leaves([leaf for leaf in self.leaves() if leaf[0] in to_drop])

    def leaves(self) -> list[LeafPartition]:
        """Return the leaf partitions, using only catalog metadata."""
        paths = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return [
            tuple(unquote(part.partition("=")[2]) for part in path.split("/"))
            for (path,) in paths
        ]

    def add_leaves(self, leaves: Collection[LeafPartition]) -> None:
        """Create empty leaf partitions if they do not exist."""
        if leaves:
            self._alter(
                f"ADD IF NOT EXISTS {' '.join(map(self._partition_clause, leaves))}"
            )

    def drop_leaves(self, leaves: Collection[LeafPartition]) -> None:
        """Drop leaf partitions and their data."""
        if leaves:
            self._alter(
                f"DROP IF EXISTS {', '.join(map(self._partition_clause, leaves))}"
            )

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")
        self.spark.catalog.refreshTable(self.name)

    def _partition_clause(self, leaf: LeafPartition) -> str:
        pairs = zip(self.spec.partition_by, leaf, strict=True)
        return f"PARTITION ({', '.join(f'{column} = {literal(value)}' for column, value in pairs)})"

    def _in_table_order(self, df: DataFrame) -> DataFrame:
        """Select the table's columns with the partition columns last, as ``insertInto`` requires."""
        data_columns = [
            name for name in self.spec.columns if name not in self.spec.partition_by
        ]
        return df.selectExpr(*data_columns, *self.spec.partition_by)

    def _distribute(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` according to the table's layout."""
        spec, df = self.spec, self._in_table_order(df)
        match spec.layout:
            case Layout.RANGES:
                # The partition ID acts as a salt, so a skewed cluster key can span several ranges.
                keys = (*spec.partition_by, *spec.cluster_by, spark_partition_id())
                return df.repartitionByRange(*keys)
            case Layout.BALANCED:
                return df.hint("rebalance", *spec.partition_by)
            case Layout.ONE_FILE if spec.partition_by:
                # Size-based coalescing would leave a single task writing all these small files sequentially.
                num_partitions = self.spark.sparkContext.defaultParallelism
                return df.repartitionById(
                    num_partitions, pmod(F.hash(*spec.partition_by), num_partitions)
                )
            case Layout.ONE_FILE:
                return df.coalesce(1)
        return df

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        if self.spec.cluster_by:
            df = df.sortWithinPartitions(*self.spec.partition_by, *self.spec.cluster_by)
        df.write.insertInto(self.name, overwrite=overwrite)
        # Streaming writes use a cloned session, which leaves this session's cached file listing stale.
        self.spark.catalog.refreshTable(self.name)


class Warehouse:
    """A database for the fact table, marts and job metadata, created if it does not exist."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = identifier(database)
        self._tables: dict[str, Table] = {}
        location_clause = f"LOCATION {literal(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} {location_clause}")

    def table(self, spec: TableSpec) -> Table:
        """Get or create the table for ``spec``."""
        if spec.name not in self._tables:
            self._tables[spec.name] = Table(self.spark, self.database, spec)
        return self._tables[spec.name]

    def publish_report(self, name: str, df: DataFrame) -> DataFrame:
        """Save a report as an unpartitioned table and return a DataFrame that reads it.

        The previous version stays readable until the new one is fully written, and is dropped only after
        the swap. A crash between the two renames leaves it as ``<name>_previous``.
        """
        table = f"{self.database}.{identifier(name)}"
        df.write.saveAsTable(f"{table}_draft", format="parquet", mode="overwrite")
        if self.spark.catalog.tableExists(table):
            self.spark.sql(f"DROP TABLE IF EXISTS {table}_previous")
            self.spark.sql(f"ALTER TABLE {table} RENAME TO {table}_previous")
        self.spark.sql(f"ALTER TABLE {table}_draft RENAME TO {table}")
        self.spark.sql(f"DROP TABLE IF EXISTS {table}_previous")
        return self.spark.table(table)

    def publish_view(
        self,
        name: str,
        comment: str,
        query: str,
        descriptions: Mapping[str, str] | None = None,
    ) -> None:
        """Create or replace a persistent view for ``query``, which any session can read by name."""
        columns = _add_column_comments(
            self.spark.sql(query).columns, descriptions or {}
        )
        view = f"{self.database}.{identifier(name)}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} ({columns}) COMMENT {literal(comment)} AS {query}"
        )

    def read(self, name: str) -> DataFrame:
        """Read a table, report or view by name."""
        return self.spark.table(f"{self.database}.{identifier(name)}")

    def new_session(self) -> SparkSession:
        """Create a session with the same config in which unqualified names resolve only to this database."""
        session = self.spark.newSession()
        for key, value in self.spark.conf.getAll.items() - session.conf.getAll.items():
            session.conf.set(key, value)
        session.catalog.setCurrentDatabase(self.database)
        return session
