"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, supports column
pruning, and has accurate size statistics for choosing join strategies.
"""

import gc
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from claimsift.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scope: ContextVar[TemporaryFolder | None] = ContextVar("scope", default=None)


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path ending in ``name``, valid until the application or the :func:`scratch_scope` exits."""
    scratch_dir = _scope.get() or _application_folder(spark)
    return f"{scratch_dir.path}/{uuid.uuid4().hex[:16]}-{name}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit. Intended for long-running applications."""
    scratch_dir = TemporaryFolder(spark, _shared_root(spark))
    token = _scope.set(scratch_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        scratch_dir.remove()


def materialize(rows: DataFrame, name: str = "table") -> DataFrame:
    """Write the rows to a scratch Parquet table and return a DataFrame that reads it back."""
    return _write_and_reload(rows, scratch_path(rows.sparkSession, name))


def materialize_at(rows: DataFrame, path: str) -> DataFrame:
    """Materialize the rows at a :func:`scratch_path`. A path allocated before a scope outlives that scope."""
    return _write_and_reload(rows, path)


def materialize_sequentially(
    spark: SparkSession, parts: Iterable[DataFrame], path: str
) -> DataFrame:
    """Like :func:`materialize_at`, but write one or more parts with zstd, releasing shuffle files after each."""
    part_paths = []
    for index, part in enumerate(parts):
        part_paths.append(f"{path}/{index}")
        schema = _write_and_reload(part, part_paths[-1], compression="zstd").schema
        release_shuffles(spark)
    return spark.read.schema(schema).parquet(*part_paths)


def materialize_and_release(
    spark: SparkSession, build: Callable[[], DataFrame], name: str = "table"
) -> DataFrame:
    """Materialize a large result with zstd compression, then release its intermediate tables and shuffle files."""
    path = scratch_path(spark, name)
    with scratch_scope(spark):
        result = _write_and_reload(build(), path, compression="zstd")
    release_shuffles(spark)
    return result


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of shuffle files that no plan references, such as those upstream of materialized tables.

    Spark only removes them after garbage collection on the driver, which an idle driver may delay for 30 minutes.
    """
    # Spark retains the latest query's plan, including its shuffles, until another query runs.
    spark.range(1, numPartitions=1).collect()
    gc.collect()
    spark._jvm.System.gc()


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint the rows, preserving partitioning and order. Use when column pruning is not needed."""
    enable_checkpoints(rows.sparkSession)
    return rows.checkpoint()


def enable_checkpoints(spark: SparkSession) -> None:
    """Set Spark's checkpoint directory unless one is already configured."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_application_folder(spark).path)


def _write_and_reload(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _application_folder(spark: SparkSession) -> TemporaryFolder:
    root = _shared_root(spark)
    cache_key = (spark.conf.get("spark.app.id"), root)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = TemporaryFolder(spark, root)
    return _application_folders[cache_key]


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _local_temp_root().name


@cache
def _local_temp_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="claimsift-", ignore_cleanup_errors=True)
