"""Checkpointing and materialization of intermediate results, so they survive executor loss.

Everything is written to the shared directory set in ``spark.checkpoint.dir``. Only a local session
without that setting falls back to a temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.paths import get_fs_and_path, qualified_path

_current_scope: ContextVar[str | None] = ContextVar("scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not current_dir or not current_dir.startswith(
            f"{qualified_path(spark, configured_dir)}/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gaugeworks-"))
    return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the current temporary scope or the checkpoint directory."""
    return f"{_current_scope.get() or get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Use this for a large result that several later steps read in full.

    Inside :func:`temporary_tables` it is materialized instead, as a checkpoint would outlive the scope.
    """
    if _current_scope.get():
        return materialize(rows)
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(
    rows: DataFrame, compression: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. Use this for lookup tables and loop iterations.

    Unlike a checkpoint, the table has an exact size on disk, so Spark broadcasts it only if it
    really is small and shuffles it otherwise.
    """
    spark = rows.sparkSession
    path = new_checkpoint_path(spark, "table")
    rows.write.partitionBy(*partition_by).parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_alone(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it created."""
    path = new_checkpoint_path(spark, "table")
    with temporary_tables(spark):
        rows = build()
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Write the tables materialized in this context to a new directory that is deleted on exit.

    Without this, a long-running stream would fill the checkpoint directory.
    """
    with temporary_folder(spark) as path:
        token = _current_scope.set(path)
        try:
            yield
        finally:
            _current_scope.reset(token)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique path under the checkpoint directory and delete it recursively on exit."""
    path = new_checkpoint_path(spark, "scope")
    try:
        yield path
    finally:
        file_system, hadoop_path = get_fs_and_path(spark, path)
        file_system.delete(hadoop_path, True)
