"""Executor-side reading and writing of CSV datasets with many small partitions.

Spark's built-in writer commits every partition directory on the driver, and its reader holds the
whole listing there. This module uses the same layout and CSV format, but the driver only accesses
the root folder. File systems that Arrow cannot open fall back to Spark's writer and reader.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv, fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeworks.paths import qualified_path
from gaugeworks.sources import tree
from gaugeworks.sources.tree import PAGE_ROWS

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_UNSAFE_PATH_CHARS = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_BLOCK_BYTES = 2**24


def write_partitioned_csv(
    rows: DataFrame, keys: Sequence[str], folder: str, options: Mapping[str, str]
) -> None:
    """Write ``rows`` as CSV with a header, partitioned by the string columns ``keys``.

    Rows must already be sorted by ``keys`` within each task, and ``folder`` must not exist. Each
    file is written under a hidden temporary name and renamed when complete. Retried tasks produce
    the same final names. The ``_SUCCESS`` marker is written last.
    """
    uri = _arrow_uri(rows.sparkSession, folder)
    if uri is None:
        rows.write.options(**options).partitionBy(*keys).csv(folder, header=True)
        return
    data_columns = [name for name in rows.columns if name not in keys]
    header = f"{','.join(data_columns)}\n".encode()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (file_system, base_path), task = fs.FileSystem.from_uri(uri), TaskContext.get()
        file_name = f"part-{task.partitionId():05d}.csv"
        for partition_values, slices in groupby(
            _iter_partition_slices(batches, keys), itemgetter(0)
        ):
            partition_dir = "/".join(
                [base_path, *map(_format_partition_dir, keys, partition_values)]
            )
            temp_path = f"{partition_dir}/.{task.taskAttemptId()}.tmp"
            file_system.create_dir(partition_dir)
            with file_system.open_output_stream(temp_path) as file:
                file.write(header)
                for _, lines in slices:
                    file.write(lines)
            file_system.move(temp_path, f"{partition_dir}/{file_name}")
        yield from ()

    # An empty write creates the output folder, or fails if it already exists.
    empty_writer = rows.limit(0).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    empty_writer.partitionBy(*keys).csv(folder)
    csv_line = F.concat(
        F.to_csv(F.struct(*data_columns), dict(options)), F.lit("\n")
    ).cast("binary")
    write_plan = rows.select(*keys, csv_line.alias("_line")).mapInArrow(
        write_partition, "nothing int"
    )
    write_plan.write.format("noop").mode("append").save()
    file_system, base_path = fs.FileSystem.from_uri(uri)
    file_system.open_output_stream(f"{base_path}/_SUCCESS").close()


def read_partitioned_csv(
    spark: SparkSession,
    schema: str,
    keys: Sequence[str],
    folder: str,
    options: Mapping[str, str],
) -> DataFrame:
    """Read standard CSV into the numeric and string columns of ``schema``, plus partition ``keys``.

    Empty fields are null unless quoted. ``options`` apply only to the fallback Spark reader and
    should configure the same behavior.
    """
    full_schema = StructType.fromDDL(
        ", ".join([schema, *(f"{key} string" for key in keys)])
    )
    uri = _arrow_uri(spark, folder)
    data_schema = to_arrow_schema(StructType.fromDDL(schema))
    if uri is None:
        return spark.read.schema(full_schema).options(**options).csv(folder)

    def read_files(entries: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = fs.FileSystem.from_uri(uri)
        parse_options = csv.ParseOptions(newlines_in_values=True)
        convert_options = csv.ConvertOptions(
            column_types=data_schema,
            null_values=[""],
            strings_can_be_null=True,
            quoted_strings_can_be_null=False,
            check_utf8=False,
        )
        for entry in entries:
            partition_values = [
                pa.scalar(_parse_partition_value(p), pa.string())
                for p in entry["name"].split("/")[1:-1]
            ]
            block_size = min(entry["length"], _BLOCK_BYTES)
            read_options = csv.ReadOptions(use_threads=False, block_size=block_size)
            with file_system.open_input_file(base_path + entry["name"]) as file:
                if block_size < entry["length"]:
                    batches = csv.open_csv(
                        file, read_options, parse_options, convert_options
                    )
                else:
                    batches = csv.read_csv(
                        file, read_options, parse_options, convert_options
                    ).to_batches()
                for batch in batches:
                    partition_arrays = [
                        pa.repeat(value, len(batch)) for value in partition_values
                    ]
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns, *partition_arrays], full_schema.names
                    )

    def read_partition(listings: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_rows = [], 0
        for batch in read_files(
            entry for listing in listings for entry in listing.to_pylist()
        ):
            buffer.append(batch)
            n_rows += len(batch)
            if n_rows >= PAGE_ROWS:
                yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
                buffer, n_rows = [], 0
        if buffer:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()

    is_data_file = F.col("name").rlike(
        rf"\A{''.join(f'/{key}=[^/]+' for key in keys)}/[^/_.][^/]*\z"
    )
    files = tree.list_tree(spark, folder).files.where(
        is_data_file & (F.col("length") > 0)
    )
    return tree.repartition_by_name(files.select("name", "length")).mapInArrow(
        read_partition, full_schema
    )


def _arrow_uri(spark: SparkSession, folder: str) -> str | None:
    """Return the folder's Arrow URI, or None if Arrow cannot access it.

    Remote folders are probed first because Hadoop may have credentials that Arrow lacks.
    """
    uri = tree.to_arrow_uri(spark, folder)
    if not qualified_path(spark, folder).startswith("file:"):
        try:
            file_system, base_path = fs.FileSystem.from_uri(uri)
            file_system.get_file_info(base_path)
        except (OSError, pa.ArrowException):
            return None
    return uri


def _iter_partition_slices(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple]:
    """Yield the partition values and joined CSV lines for each run of equal keys in a batch."""
    for batch in batches:
        run_ends = {
            stop
            for key in keys
            for stop in pc.run_end_encode(batch[key]).run_ends.tolist()
        }
        lines, start = batch["_line"].to_numpy(zero_copy_only=False), 0
        for stop in sorted(run_ends):
            yield [batch[key][start].as_py() for key in keys], b"".join(
                lines[start:stop]
            )
            start = stop


def _format_partition_dir(key: str, value: str | None) -> str:
    escaped = _UNSAFE_PATH_CHARS.sub(
        lambda match: f"%{ord(match[0]):02X}", value or _NULL_PARTITION_VALUE
    )
    return f"{key}={escaped}"


def _parse_partition_value(folder_name: str) -> str | None:
    escaped = folder_name.partition("=")[2]
    return None if escaped == _NULL_PARTITION_VALUE else unquote(escaped)
