"""Compact a warehouse fragmented by many small loads, so that lookups can prune files again.

A small load writes one file per month containing all of its sensors. After a year of streaming,
reading one sensor's history means opening every file in those months. Consolidation reshards each
month according to its total size and sorts it so that file ranges do not overlap.

The output is a new warehouse that replaces the source. The source is not modified.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.times import utc_month
from gaugeworks.lineage import materialize, temporary_tables
from gaugeworks.operators.frames import create_empty_df, create_local_df
from gaugeworks.operators.joins import attach
from gaugeworks.paths import qualified_path, size_on_disk
from gaugeworks.store.readings import choose_write_task_count
from gaugeworks.store.shards import fan_out_expr, with_partition_columns
from gaugeworks.store.tables import (
    CONSOLIDATION_LOG,
    QUARANTINE,
    READINGS,
    SIDE_TABLES,
    TAGS,
    WITHDRAWALS,
    Table,
)
from gaugeworks.store.warehouse import Warehouse

DEFAULT_PORTION_ROWS = 4_000_000_000

_PARTITION_KEYS = ("segment", "month")
_LAYOUT_SCHEMA = """
    segment string, month string, n_rows long, n_files long, n_bytes long, n_shards long,
    fan_out int
"""


def describe_store_layout(warehouse: Warehouse) -> DataFrame:
    """Return on-disk row, file, byte and shard counts per segment and month.

    ``fan_out`` is the number of shards that consolidation would create for the month. Withdrawn
    rows are counted because they remain in their files; inherited rows are not. No data columns
    are read.
    """
    spark = warehouse.spark
    if not warehouse.has_written(READINGS):
        return create_empty_df(spark, _LAYOUT_SCHEMA)
    readings = spark.read.schema(READINGS.schema).parquet(warehouse.path(READINGS.name))
    by_file = readings.groupBy(
        *READINGS.partition_by, "_metadata.file_name", "_metadata.file_size"
    )
    by_partition = by_file.count().groupBy(*_PARTITION_KEYS)
    return by_partition.agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_files"),
        F.sum("file_size").alias("n_bytes"),
        F.count_distinct("shard").alias("n_shards"),
        fan_out_expr(spark, F.sum("count")).alias("fan_out"),
    )


def consolidate(
    source: Warehouse, target: Warehouse, max_batch_rows: int = DEFAULT_PORTION_ROWS
) -> None:
    """Migrate all data from ``source`` to the new warehouse ``target``, preserving ids.

    Inherited rows are copied into the target, and readings without a segment column get their
    sensor's segment. Withdrawn rows are permanently dropped but remain in the audit table. Ledgers
    are also migrated, so loads and streams skip completed work. Live tables are rebuilt by their
    streams.

    Readings are migrated in batches of whole months to bound each shuffle. After a crash, a rerun
    resumes with the unfinished months. The source must not be written to during the migration.
    Raises ``ValueError`` without writing if the source has grown or the target contains other data.
    """
    migration = _MigrationState.resume(source, target)
    with temporary_tables(source.spark):
        _migrate_readings(
            migration, _with_segments(source).read(READINGS), max_batch_rows
        )
    for table in SIDE_TABLES:
        is_in_use = table in source.inherited or source.has_written(table)
        if is_in_use and table.name not in migration.finished:
            _migrate_table(migration, table, source.read(table))


@dataclass(frozen=True)
class _MigrationState:
    """Migration steps (months or side tables) started and finished by previous attempts."""

    target: Warehouse
    origin: Mapping[str, object]
    begun: frozenset[str]
    finished: frozenset[str]

    @classmethod
    def resume(cls, source: Warehouse, target: Warehouse) -> _MigrationState:
        spark = source.spark
        source_path = qualified_path(spark, source.path(""))
        origin = {
            "origin": source_path,
            "origin_bytes": size_on_disk(spark, source_path),
        }
        log = target.read(CONSOLIDATION_LOG).distinct().collect()
        if not log and any(map(target.has_written, (READINGS, *SIDE_TABLES))):
            raise ValueError(f"The warehouse at {target.root} is not empty.")
        if any(entry[name] != value for entry in log for name, value in origin.items()):
            raise ValueError(
                f"{target.root} was filled from another source, or before it changed."
            )
        finished = frozenset(entry.step for entry in log if entry.finished)
        return cls(target, origin, frozenset(entry.step for entry in log), finished)

    def write(self, steps: Sequence[str], table: Table, df: DataFrame) -> None:
        self._log(steps, finished=False)
        self.target.append(table, df)
        self._log(steps, finished=True)

    def _log(self, steps: Sequence[str], finished: bool) -> None:
        entries = [
            {**self.origin, "step": step, "finished": finished} for step in steps
        ]
        log = create_local_df(self.target.spark, entries, CONSOLIDATION_LOG.schema)
        self.target.append(CONSOLIDATION_LOG, log.coalesce(1))


def _with_segments(source: Warehouse) -> Warehouse:
    inherited = source.inherited.get(READINGS)
    if inherited is None or "segment" in inherited.columns:
        return source
    segments = source.read(TAGS).select("tag_id", "segment")
    return source.inheriting({READINGS: attach(inherited, segments, ["tag_id"])})


def _migrate_readings(
    migration: _MigrationState, readings: DataFrame, max_batch_rows: int
) -> None:
    spark = readings.sparkSession
    month = F.coalesce("month", utc_month("ts"))
    partitions = readings.groupBy("segment", month.alias("month")).count()
    partitions = materialize(
        partitions.withColumn("fan_out", fan_out_expr(spark, F.col("count")))
    )
    month_counts = partitions.groupBy("month").sum("count").orderBy("month").collect()
    pending = {
        name: n_rows for name, n_rows in month_counts if name not in migration.finished
    }
    for months in _batch_months(pending, max_batch_rows):
        # Pruning requires a filter on the raw partition column; inherited rows are unpartitioned.
        candidates = readings.filter(F.col("month").isin(months) | F.isnull("month"))
        batch = candidates.withColumn("month", month).filter(_is_in_months(months))
        if migration.begun.intersection(months):
            migrated = migration.target.read(READINGS).filter(_is_in_months(months))
            batch = batch.join(migrated, "reading_id", "left_anti")
        sharded = with_partition_columns(
            attach(batch, partitions, _PARTITION_KEYS), F.col("fan_out")
        )
        sort_keys = [*READINGS.partition_by, *READINGS.key, "reading_id"]
        migration.write(
            months,
            READINGS,
            _range_partition_and_sort(
                sharded, sort_keys, sum(map(pending.get, months))
            ),
        )


def _migrate_table(migration: _MigrationState, table: Table, df: DataFrame) -> None:
    if table == WITHDRAWALS:
        # Prefix the source table name so that reads no longer need to filter out these rows.
        former_table = F.regexp_replace("taken_from", r"\A(?!former_)", "former_")
        df = df.withColumn("taken_from", former_table)
    if table.name in migration.begun:
        df = migration.target.missing_from(table, df)
    # Lookups use these ids, which increase with each load, for file skipping.
    serial_column = "source_id" if table == QUARANTINE else table.serial
    sort_keys = [*table.partition_by, *filter(None, [serial_column]), *table.key]
    migration.write(
        [table.name], table, _range_partition_and_sort(df, sort_keys, df.count())
    )


def _batch_months(
    month_counts: Mapping[str, int], max_rows: int
) -> Iterator[list[str]]:
    """Batch consecutive months up to ``max_rows`` rows. An oversized month gets its own batch."""
    months, n_rows = [], 0
    for month, count in month_counts.items():
        if months and n_rows + count > max_rows:
            yield months
            months, n_rows = [], 0
        months.append(month)
        n_rows += count
    if months:
        yield months


def _is_in_months(months: Sequence[str | None]) -> Column:
    return F.col("month").isin(months) | (F.isnull("month") & F.lit(None in months))


def _range_partition_and_sort(
    df: DataFrame, sort_keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Range-partition and sort on all keys, so high-volume sensors split across tasks by time."""
    n_tasks = choose_write_task_count(df.sparkSession, n_rows)
    return df.repartitionByRange(n_tasks, *sort_keys).sortWithinPartitions(*sort_keys)
