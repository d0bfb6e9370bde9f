"""Distributed file listing and reading on executors, using Arrow file systems.

Spark's built-in readers skip empty files and names that start with ``_`` or ``.``, hold the whole
listing on the driver, and cannot open paths stored in a DataFrame. In this module a file's ``name``
is its path relative to the root folder, with a leading slash. The root's own name is empty.
"""

from __future__ import annotations

import os
import re
import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import timedelta
from stat import S_ISDIR, S_ISREG

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeworks.lineage import materialize
from gaugeworks.metrics import write_with_metrics
from gaugeworks.operators.frames import create_local_df, union_all
from gaugeworks.paths import path_exists, qualified_path

# Limits for each batch a task emits. The row limit is strict; the byte limit is approximate.
PAGE_ROWS, PAGE_BYTES = 10_000, 2**23

_FILE, _FOLDER, _MARK = "file", "folder", "mark"
_ENTRY_SCHEMA = "name string, kind string, nanos long, length long"

PathVisitor = Callable[[fs.FileSystem, str, dict], Iterable[dict]]


@dataclass(frozen=True)
class Listing:
    """The ``files`` in the listed folders, and the folder watermarks (``marks``) that changed.

    ``files`` has ``name``, ``length`` and ``modified_at``; ``marks`` has ``name`` and ``stamp``.
    """

    files: DataFrame
    marks: DataFrame
    n_files: int
    n_marks: int


def list_tree(
    spark: SparkSession,
    folder: str,
    marks: DataFrame | None = None,
    quiet_time: timedelta = timedelta(0),
) -> Listing:
    """List a directory tree breadth-first, optionally skipping unchanged folders.

    If given, ``marks`` must hold the watermarks of all known folders. A folder's ``stamp`` is its
    modification time, which changes when a file is added, renamed or removed. It stays null until
    the folder and its files have been unchanged for ``quiet_time``, to avoid missing files that
    are still being written or that arrive within the same clock tick. Object stores have no folder
    modification times, so their folders are always listed.
    """
    if not path_exists(spark, folder):
        raise FileNotFoundError(folder)
    quiet_nanos = quiet_time // timedelta(microseconds=1) * 1000

    def list_if_changed(
        file_system: fs.FileSystem, base_path: str, row: dict
    ) -> Iterator[dict]:
        now = time.time_ns()
        info = file_system.get_file_info(base_path + row["name"])
        mtime = info.mtime_ns
        if info.type != fs.FileType.Directory or (
            mtime is not None and mtime == row["stamp"]
        ):
            return
        is_stable = mtime is not None and mtime <= now - quiet_nanos
        for entry in _list_entries(file_system, base_path, row["name"]):
            is_stable &= entry["kind"] == _FOLDER or entry["nanos"] <= now - quiet_nanos
            yield entry
        mtime = mtime if is_stable else None
        if row["is_new"] or mtime != row["stamp"]:
            yield {"name": row["name"], "kind": _MARK, "nanos": mtime}

    new_folder_columns = {"stamp": F.lit(None).cast("long"), "is_new": F.lit(True)}
    if marks is None:
        pending = create_local_df(spark, [{"name": ""}], "name string").withColumns(
            new_folder_columns
        )
    else:
        pending = marks.select("name", "stamp", F.lit(False).alias("is_new"))
    count_exprs = {
        kind: F.count_if(F.col("kind") == kind) for kind in (_FILE, _FOLDER, _MARK)
    }
    levels, n_files, n_marks = [], 0, 0
    while True:
        entries = flat_map_paths(
            pending, folder, list_if_changed, StructType.fromDDL(_ENTRY_SCHEMA)
        )
        level, observed = write_with_metrics(entries, materialize, **count_exprs)
        levels.append(level)
        n_files = n_files + observed.file
        n_marks = n_marks + observed.mark
        if not observed.folder:
            break
        pending = (
            level.where(F.col("kind") == _FOLDER)
            .select("name")
            .withColumns(new_folder_columns)
        )
        pending = pending if marks is None else pending.join(marks, "name", "left_anti")
    all_entries = union_all(levels)
    files = all_entries.where(F.col("kind") == _FILE).select(
        "name", "length", _modified_at()
    )
    new_marks = all_entries.where(F.col("kind") == _MARK).selectExpr(
        "name", "nanos AS stamp"
    )
    return Listing(files, new_marks, n_files, n_marks)


def stat_files(named: DataFrame, folder: str) -> DataFrame:
    """Return ``length`` and ``modified_at`` for each ``name`` that is a file, without listing."""

    def stat_file(
        file_system: fs.FileSystem, base_path: str, row: dict
    ) -> Iterator[dict]:
        info = file_system.get_file_info(base_path + row["name"])
        if info.is_file:
            yield {**row, "nanos": info.mtime_ns, "length": info.size}

    file_stats = flat_map_paths(
        named.select("name"), folder, stat_file, StructType.fromDDL(_ENTRY_SCHEMA)
    )
    return file_stats.select("name", "length", _modified_at())


def with_bytes(named: DataFrame, folder: str) -> DataFrame:
    """Add a ``content`` column with the bytes of each ``name``, or null if the file is missing.

    Files are read after repartitioning, so their content is not shuffled.
    """

    def read_file(
        file_system: fs.FileSystem, base_path: str, row: dict
    ) -> Iterator[dict]:
        content = None
        with suppress(FileNotFoundError), file_system.open_input_file(
            base_path + row["name"]
        ) as file:
            content = file.read()
        yield {**row, "content": content}

    return flat_map_paths(
        named, folder, read_file, StructType([*named.schema]).add("content", "binary")
    )


def flat_map_paths(
    rows: DataFrame, folder: str, visitor: PathVisitor, schema: StructType
) -> DataFrame:
    """Repartition by ``name`` and flat-map rows with ``visitor(file_system, base_path, row)``."""
    uri = to_arrow_uri(rows.sparkSession, folder)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = fs.FileSystem.from_uri(uri)
        input_rows = (row for batch in batches for row in batch.to_pylist())
        for page in pages(
            result
            for row in input_rows
            for result in visitor(file_system, base_path, row)
        ):
            yield pa.RecordBatch.from_pylist(page, arrow_schema)

    return repartition_by_name(rows).mapInArrow(map_partition, schema)


def repartition_by_name(rows: DataFrame) -> DataFrame:
    """Repartition by ``name`` into the configured number of shuffle partitions."""
    # Set the count explicitly so Spark doesn't coalesce by size: a short path can mean a lot of I/O.
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "name"
    )


def to_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Convert a folder path to the URI format that Arrow file systems expect."""
    return re.sub(r"^s3a:", "s3:", qualified_path(spark, folder)).removeprefix("file:")


def pages(rows: Iterable[dict]) -> Iterator[list[dict]]:
    """Lazily batch rows into size-limited pages, never reading ahead of the current page."""
    page, n_bytes = [], 0
    for row in rows:
        page.append(row)
        n_bytes += len(row.get("content") or b"")
        if len(page) == PAGE_ROWS or n_bytes >= PAGE_BYTES:
            yield page
            page, n_bytes = [], 0
    if page:
        yield page


def _list_entries(
    file_system: fs.FileSystem, base_path: str, name: str
) -> Iterator[dict]:
    """Yield a folder's files and subfolders. Only mounted file systems stream the listing."""

    def make_entry(
        child_name: str, is_folder: bool, mtime_ns: int | None, length: int | None
    ) -> dict:
        kind = _FOLDER if is_folder else _FILE
        return {
            "name": f"{name}/{child_name}",
            "kind": kind,
            "nanos": mtime_ns,
            "length": length,
        }

    if not isinstance(file_system, fs.LocalFileSystem):
        for info in file_system.get_file_info(
            fs.FileSelector(base_path + name, allow_not_found=True)
        ):
            yield make_entry(info.base_name, not info.is_file, info.mtime_ns, info.size)
        return
    with suppress(FileNotFoundError), os.scandir(
        os.fsencode(base_path + name)
    ) as children:
        for child in children:
            with suppress(FileNotFoundError):
                stats, child_name = child.stat(), child.name.decode(errors="replace")
                if S_ISDIR(stats.st_mode) or S_ISREG(stats.st_mode):
                    yield make_entry(
                        child_name,
                        S_ISDIR(stats.st_mode),
                        stats.st_mtime_ns,
                        stats.st_size,
                    )


def _modified_at() -> Column:
    return F.expr("timestamp_millis(nanos div 1000000) AS modified_at")
