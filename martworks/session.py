"""Spark session setup, shared scratch directories, and helpers for running jobs."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import lru_cache
from typing import TypeVar
from urllib.parse import unquote

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each batch runs the same few hundred generated classes, which the default cache of 100 would recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
CONCURRENT_JOBS = 8
TYPICAL_ROW_BYTES = 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. All jobs also accept a user-provided session."""
    builder = SparkSession.builder.appName("martworks").config(
        map={**SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Like ``changed_settings``, but apply only settings that are not already set on the session."""
    return changed_settings(
        spark,
        {
            name: settings[name]
            for name in settings
            if spark.conf.get(name, None) is None
        },
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.conf.get("spark.master").startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from the input files. Does not trigger a Spark job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_in_bytes(rows: DataFrame, max_bytes: int) -> bool:
    """Return whether ``rows`` fits in ``max_bytes``. Also checks the row count, as duplicates compress very well."""
    if estimate_size_bytes(rows) > max_bytes:
        return False
    files = frozenset(
        unquote(file) for file in rows.inputFiles() if file.endswith(".parquet")
    )
    return (
        not files
        or _count_parquet_rows(rows.sparkSession, files) * TYPICAL_ROW_BYTES
        <= max_bytes
    )


@lru_cache(maxsize=256)
def _count_parquet_rows(spark: SparkSession, parquet_files: frozenset[str]) -> int:
    """Count rows by reading only the Parquet footers."""
    return spark.read.schema(StructType()).parquet(*parquet_files).count()


def get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``, so that Spark may broadcast them."""
    return fits_in_bytes(rows, get_broadcast_threshold(rows.sparkSession))


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach.

    Without that setting a local session makes a temporary folder, which goes when the process ends.
    A cluster has no safe default.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="martworks-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/martworks-{sc.applicationId}/{prefix}-{uuid.uuid4().hex[:12]}"


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """List the names of a directory's immediate children, on any file system that Spark can read."""
    file_system, path = _get_fs_and_path(spark, directory)
    return [entry.getPath().getName() for entry in file_system.listStatus(path)]


def dir_exists(spark: SparkSession, directory: str) -> bool:
    file_system, path = _get_fs_and_path(spark, directory)
    return file_system.exists(path)


def make_dir(spark: SparkSession, directory: str) -> None:
    file_system, path = _get_fs_and_path(spark, directory)
    file_system.mkdirs(path)


def list_subdirs(spark: SparkSession, directory: str) -> list[str]:
    """List the paths of immediate subdirectories, excluding those that Spark's readers treat as hidden."""
    file_system, path = _get_fs_and_path(spark, directory)
    names = [
        entry.getPath().getName()
        for entry in file_system.listStatus(path)
        if entry.isDirectory()
    ]
    return [f"{directory}/{name}" for name in names if not name.startswith(("_", "."))]


class OwnedDirs:
    """Tracks the directories created by a run and restricts deletion to them and their contents."""

    def __init__(self) -> None:
        self._made: set[str] = set()

    def new(self, parent: str) -> str:
        directory = f"{parent}/{uuid.uuid4().hex[:12]}"
        self._made.add(directory)
        return directory

    def remove(self, spark: SparkSession, directory: str) -> bool:
        """Delete the directory if this run owns it, and return whether it was deleted."""
        if not any(
            f"{directory}/".startswith(f"{owned_dir}/")
            for owned_dir in tuple(self._made)
        ):
            return False
        file_system, path = _get_fs_and_path(spark, directory)
        return file_system.delete(path, True)


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move all files from ``source`` to ``target`` on the same file system. Safe to retry if interrupted."""
    file_system, path = _get_fs_and_path(spark, source)
    for entry in file_system.listStatus(path):
        if not file_system.rename(
            entry.getPath(),
            _get_fs_and_path(spark, f"{target}/{entry.getPath().getName()}")[1],
        ):
            raise OSError(
                f"{entry.getPath().toString()} could not be moved to {target}."
            )


def qualify_path(spark: SparkSession, directory: str) -> str:
    """Return the directory's fully qualified path, such as ``file:/data`` or ``hdfs://host/data``."""
    file_system, path = _get_fs_and_path(spark, directory)
    return file_system.makeQualified(path).toString()


def _get_fs_and_path(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch directory and read it back, so it is computed once and survives executor loss."""
    scratch_dir = new_scratch_dir(rows.sparkSession, "rows")
    rows.write.parquet(scratch_dir, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost blocks are recomputed from their lineage."""
    # Let AQE coalesce partitions; otherwise a small batch would stay spread across all shuffle partitions.
    with use_default_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item concurrently, so that small tables don't leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def create_report_df(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from a job's report rows and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    column_values = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(column_values), schema)
