"""SparkSession setup, the shared scratch directory and helpers for running Spark actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Streaming and iterative jobs rerun the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "5000",
}

# These apply unless overridden by the cluster configuration or spark-submit.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the INT96 default, this encoding has the min/max statistics needed for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

CLUSTER_DEFAULTS = {
    # Upload only the state store changes from each micro-batch.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SINGLE_MACHINE_SETTINGS = {
    # Listing a local directory or opening a local file is far cheaper than the defaults assume.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # On small inputs, building and compiling a plan takes longer than running it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
    "spark.ui.showConsoleProgress": "false",
}

_CHECKPOINT_DIRS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_TEMPORARY_CHECKPOINTS: ContextVar[list[DataFrame]] = ContextVar("temporary_steps")


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local session with ``local_cores`` cores, or use the master set by spark-submit."""
    options = dict(STARTUP_SETTINGS)
    if local_cores:
        options |= SINGLE_MACHINE_SETTINGS
        options["spark.master"] = f"local[{local_cores}]"
        options["spark.sql.shuffle.partitions"] = str(local_cores)
    options |= settings or {}
    spark = SparkSession.builder.appName("forgepulse").config(map=options).getOrCreate()
    for key, value in (
        SQL_DEFAULTS if local_cores else SQL_DEFAULTS | CLUSTER_DEFAULTS
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks share the driver's JVM and filesystem."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Name a new folder that every executor can reach, under ``spark.checkpoint.dir``.

    Only a single-machine session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if shared_dir is None and not is_single_machine(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="forgepulse-"))
    return f"{sc.getCheckpointDir()}/{prefix}-{uuid.uuid4().hex}"


def return_freed_memory(spark: SparkSession) -> None:
    """Ask the driver JVM to return freed native memory to the OS, if supported.

    Repeated plan compilation leaves freed memory with the C allocator, where it counts against a container's
    limit. Equivalent to ``jcmd System.trim_native_heap``; memory in use is unaffected.
    """
    jvm = spark.sparkContext._jvm
    with suppress(Py4JError):
        mbean_name = jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        mbean_server = (
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
        )
        # The JDK hides the class of ``mbean_server`` from Py4J, so the call goes through its interface.
        methods = jvm.java.lang.Class.forName(
            "javax.management.MBeanServer"
        ).getMethods()
        invoke_method = next(
            method for method in methods if method.getName() == "invoke"
        )
        invoke_method.invoke(
            mbean_server,
            jvm.java.util.ArrayList(
                [mbean_name, "systemTrimNativeHeap", None, None]
            ).toArray(),
        )


def cut_lineage(frame: DataFrame, keep: bool = False) -> DataFrame:
    """Truncate lineage by writing ``frame`` to the shared scratch directory as Parquet and reading it back.

    The files survive executor loss and give Spark accurate size statistics. ``DataFrame.checkpoint`` would
    propagate the plan's size estimate, which grows without bound in iterative joins. ``keep`` exempts
    the checkpoint from cleanup by :func:`temporary_steps`.
    """
    spark = frame.sparkSession
    checkpoint_dir = scratch_folder(spark, "step")
    frame.write.parquet(checkpoint_dir)
    return_freed_memory(spark)
    checkpoint_df = spark.read.schema(frame.schema).parquet(checkpoint_dir)
    _CHECKPOINT_DIRS[checkpoint_df] = checkpoint_dir
    if not keep:
        _TEMPORARY_CHECKPOINTS.get([]).append(checkpoint_df)
    return checkpoint_df


def release_checkpoints(*checkpoint_dfs: DataFrame) -> None:
    """Delete the files :func:`cut_lineage` wrote for these DataFrames. Call only after their last read.

    Accepts DataFrames rather than paths, so it can only delete directories created by this process.
    """
    for df in checkpoint_dfs:
        sc = df.sparkSession.sparkContext
        checkpoint_dir = sc._jvm.org.apache.hadoop.fs.Path(_CHECKPOINT_DIRS.pop(df))
        checkpoint_dir.getFileSystem(sc._jsc.hadoopConfiguration()).delete(
            checkpoint_dir, True
        )


@contextmanager
def temporary_steps() -> Iterator[None]:
    """On exit, call :func:`release_checkpoints` on the checkpoints this thread created in the block."""
    token = _TEMPORARY_CHECKPOINTS.set(checkpoint_dfs := [])
    try:
        yield
    finally:
        _TEMPORARY_CHECKPOINTS.reset(token)
        release_checkpoints(*(df for df in checkpoint_dfs if df in _CHECKPOINT_DIRS))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle."""
    with_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(with_session(action)) for action in actions]
        return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few control records, such as one per date, without Python workers."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )
