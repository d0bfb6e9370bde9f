"""Read large text files in byte-range splits, preserving the original line numbers.

Spark's text source reads each split in its own task but does not expose line numbers. They are
derived from each line's position within its split and a small table of cumulative line counts
per split, ordered by ``file_block_start``. The text itself is not shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.lineage import materialize
from gaugeworks.metrics import materialize_with_count, write_with_metrics
from gaugeworks.operators.joins import broadcast_if_small
from gaugeworks.paths import qualified_path

_MAX_BROADCAST_BYTES = 2**25
# Paths that Spark would skip or treat as globs, and extensions that it reads as plain text.
_UNSUPPORTED_PATH_PATTERN = r"/[_.]|[*?\[\]{}\\:\p{Cntrl}]"
_TEXT_EXTENSION_PATTERN = r"(?i)\.(csv|txt)\z"


def is_splittable(path: Column) -> Column:
    """Return whether Spark's text source can read the file at this folder-relative path."""
    return path.rlike(_TEXT_EXTENSION_PATTERN) & ~path.rlike(_UNSUPPORTED_PATH_PATTERN)


@dataclass(frozen=True)
class SplitTexts:
    """The ``lines`` (``bytes`` and ``line_no``) and ids of uploads that were read in splits.

    Lines end at LF, CRLF or CR. Empty lines are dropped, except for line 1, and Spark strips a
    leading UTF-8 byte-order mark.
    """

    lines: DataFrame
    upload_ids: DataFrame

    @classmethod
    def read(cls, files: DataFrame, folder: str) -> SplitTexts:
        """Read each ``upload_id`` once, resolving its ``name`` relative to ``folder``.

        File names are collected to the driver, so the caller must limit the number of files.
        """
        spark = files.sparkSession
        split_keys = ["uri", "block_start"]
        root = qualified_path(spark, folder)
        text = spark.read.text(
            [root + row.name for row in files.select("name").collect()]
        )
        raw_lines = materialize(
            text.select(
                F.col("_metadata.file_path").alias("uri"),
                F.col("_metadata.file_block_start").alias("block_start"),
                F.monotonically_increasing_id().alias("place"),
                F.col("value").cast("binary").alias("bytes"),
            )
        )
        split_stats = raw_lines.groupBy(*split_keys).agg(
            F.count("*").alias("n"), F.max("place").alias("last")
        )
        cumulative_lines = F.sum("n").over(
            Window.partitionBy("uri").orderBy("block_start")
        )
        path = _strip_scheme_and_host(
            F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B")))
        )
        line_offsets = split_stats.select(
            *split_keys, path, (cumulative_lines - F.col("last")).alias("shift")
        )
        upload_paths = files.select(
            "upload_id", _strip_scheme_and_host(F.concat(F.lit(root), "name"))
        )
        splits, n_splits = materialize_with_count(
            line_offsets.join(upload_paths, "path")
        )
        lines_with_offsets = raw_lines.join(
            broadcast_if_small(splits, n_splits), split_keys
        )
        lines = lines_with_offsets.selectExpr(
            "upload_id", "place + shift AS line_no", "bytes"
        )
        upload_ids = broadcast_if_small(splits.select("upload_id"), n_splits)
        return cls(lines.filter("line_no = 1 OR length(bytes) > 0"), upload_ids)

    def others(self, files: DataFrame) -> DataFrame:
        """Return the files that were not read in splits."""
        return files.join(self.upload_ids, "upload_id", "left_anti")

    def lines_of(self, files: DataFrame, decoded_line: Column) -> DataFrame:
        """Return each decoded ``line`` of the given files, joined with all of its file's columns."""
        row_bytes = F.octet_length(F.to_json(F.struct("*")))
        file_metadata, metrics = write_with_metrics(
            files, materialize, n_bytes=F.zeroifnull(F.sum(row_bytes))
        )
        file_metadata = (
            F.broadcast(file_metadata)
            if metrics.n_bytes <= _MAX_BROADCAST_BYTES
            else file_metadata
        )
        return (
            self.lines.join(file_metadata, "upload_id")
            .withColumn("line", decoded_line)
            .drop("bytes")
        )


def first_matching_line_no(condition: Column) -> Column:
    """Return an aggregate expression for the lowest ``line_no`` that satisfies ``condition``."""
    return F.min(F.when(condition, F.col("line_no")))


def _strip_scheme_and_host(uri: Column) -> Column:
    return F.regexp_replace(uri, r"\A[^/]*+(//[^/]*+)?", "").alias("path")
