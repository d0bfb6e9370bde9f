"""CSV exports for downstream systems. Both writers fail if the output folder already exists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.catalog.lookups import ID_COLUMNS
from gaugeworks.functions.numbers import parse_number
from gaugeworks.functions.times import parse_time, utc_month
from gaugeworks.lineage import checkpoint
from gaugeworks.operators.frames import with_columns_evaluated_once
from gaugeworks.operators.groups import SkewAwareGroups
from gaugeworks.operators.joins import broadcast_if_small
from gaugeworks.store.csv_folders import read_partitioned_csv, write_partitioned_csv

ROWS_PER_CHUNK = 50_000
UNKNOWN_SEGMENT = "unknown"

# Standard CSV: escape quotes by doubling, keep whitespace, and use UTC in any session time zone.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}
# Without a distinct nullValue, Spark also reads quoted empty strings as null.
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": "true", "nullValue": "\0"}
_TIMESTAMP_FORMAT_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"
_TIMESTAMP_FORMAT_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_ID_SCHEMA = "asset_id long, equipment_id long, tag_id long"
_MONTHLY_PARTITION_COLUMNS = ("job_id", "month")


def write_monthly_csv(staged: DataFrame, tags: DataFrame, folder: str) -> None:
    """Write staged rows with a valid timestamp as CSV, partitioned by job and month."""
    parsed = with_columns_evaluated_once(
        staged, timestamp=parse_time(F.col("ts_text"), apply_offset=False)
    )
    labels = broadcast_if_small(tags.select("tag_id", "signal_label"), tags.count())
    rows = (
        parsed.filter(F.isnotnull("timestamp"))
        .withColumns(
            {
                "value": parse_number(F.col("value_text")),
                "month": utc_month("timestamp"),
            }
        )
        .join(labels, "tag_id", "left")
    )
    # Rebalancing produces one file per partition, but splits skewed partitions across tasks.
    sorted_rows = (
        rows.hint("rebalance", *_MONTHLY_PARTITION_COLUMNS)
        .sortWithinPartitions(*_MONTHLY_PARTITION_COLUMNS, "batch_id", "row_seq")
        .select(
            *_MONTHLY_PARTITION_COLUMNS,
            "timestamp",
            "value",
            *ID_COLUMNS,
            "signal_label",
        )
    )
    write_partitioned_csv(
        sorted_rows,
        _MONTHLY_PARTITION_COLUMNS,
        folder,
        {**_CSV_OPTIONS, "timestampFormat": _TIMESTAMP_FORMAT_SECONDS},
    )


def read_monthly_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read a monthly CSV export, leaving timestamps as strings."""
    schema = f"timestamp string, value double, {_ID_SCHEMA}, signal_label string"
    return read_partitioned_csv(
        spark, schema, _MONTHLY_PARTITION_COLUMNS, folder, _CSV_READ_OPTIONS
    )


def write_chunks(
    store: DataFrame, tags: DataFrame, folder: str, rows_per_chunk: int = ROWS_PER_CHUNK
) -> None:
    """Write the store as one CSV file per segment and ``chunk_no``, sorted by reading id."""
    segment = F.coalesce("segment", F.lit(UNKNOWN_SEGMENT)).alias("segment")
    rows = (
        store.drop("segment")
        .join(tags.select("tag_id", "segment"), "tag_id", "left")
        .withColumnRenamed("ts", "timestamp")
        .select(segment, "reading_id", "timestamp", "value", *ID_COLUMNS, "quality")
    )
    ranked = (
        SkewAwareGroups.of(checkpoint(rows), ["segment"], ["reading_id"])
        .with_position("place")
        .rows
    )
    partition_columns = ("segment", "chunk_no")
    (
        ranked.withColumn("chunk_no", F.ceil(F.col("place") / rows_per_chunk))
        .drop("place")
        .repartition(*partition_columns)
        .sortWithinPartitions(*partition_columns, "reading_id")
        .write.options(
            **_CSV_OPTIONS,
            timestampFormat=_TIMESTAMP_FORMAT_MICROS,
            maxRecordsPerFile=0,
        )
        .partitionBy(*partition_columns)
        .csv(folder)
    )


def read_chunk_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a chunked CSV export."""
    schema = (
        f"reading_id long, timestamp timestamp, value double, {_ID_SCHEMA}, quality string,"
        " segment string, chunk_no long"
    )
    reader = spark.read.schema(schema).options(**_CSV_READ_OPTIONS)
    return reader.csv(folder, timestampFormat=_TIMESTAMP_FORMAT_MICROS)
