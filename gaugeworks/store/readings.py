"""Write sensor readings to the warehouse."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.lineage import checkpoint
from gaugeworks.metrics import Metrics, compute_metrics, write_with_metrics
from gaugeworks.operators.frames import conform_to_schema
from gaugeworks.operators.numbering import assign_row_numbers
from gaugeworks.schemas import STORED
from gaugeworks.session import run_concurrently
from gaugeworks.store.history import TimeCoverage
from gaugeworks.store.shards import choose_fan_out, with_partition_columns
from gaugeworks.store.tables import QUARANTINE, READING_IDS, READINGS
from gaugeworks.store.warehouse import Warehouse

# Target rows per write task. Tasks get fewer rows when the cluster has idle cores.
_MAX_TASK_ROWS = 4_000_000
_MIN_TASK_ROWS = 25_000
# Upper bound on the ids reserved per reading, regardless of load size.
_MAX_IDS_PER_ROW = 8


def build_outcome_metrics() -> dict[str, Column]:
    """Build the metrics for :func:`route_readings`, collected while writing validated rows."""
    is_stored = F.col("outcome") == STORED
    return {"n_stored": F.count_if(is_stored), "n_held": F.count_if(~is_stored)}


def route_readings(
    warehouse: Warehouse, judged: DataFrame, seen: Metrics, is_retry: bool
) -> None:
    """Store or quarantine each row based on its ``outcome``. Retries append only missing rows."""
    is_stored = F.col("outcome") == STORED

    def write_readings() -> None:
        if is_retry:
            merge_readings(warehouse, judged.filter(is_stored))
        else:
            store_readings(warehouse, judged.filter(is_stored), seen.n_stored)

    def write_quarantine() -> None:
        append = warehouse.append_missing if is_retry else warehouse.append
        if seen.n_held:
            append(QUARANTINE, judged.filter(~is_stored))

    run_concurrently(warehouse.spark, write_readings, write_quarantine)


def store_readings(
    warehouse: Warehouse, readings: DataFrame, count: int | None = None
) -> None:
    """Append readings with new ids, partitioned by segment, month and shard.

    A single sort spreads a skewed month across tasks, clusters rows by sensor so that later scans
    can skip row groups, and gives the earlier of two duplicates the lower id. Ids increase across
    loads but may have gaps.

    ``readings`` is evaluated more than once. Passing ``count`` saves one pass.
    """
    count = readings.count() if count is None else count
    if not count:
        return
    n_tasks = choose_write_task_count(warehouse.spark, count)
    sort_cols = [*READINGS.partition_by, *READINGS.key, "source_id", "source_row"]
    rows = conform_to_schema(
        with_partition_columns(readings, choose_fan_out(warehouse.spark, count)),
        READINGS.schema,
    )
    if n_tasks > _MAX_IDS_PER_ROW:
        numbered, n_ids = assign_row_numbers(rows, sort_cols, "place")
        numbered = numbered.sortWithinPartitions(*sort_cols)
    else:
        # With few tasks, give each an id range that fits all rows to avoid per-partition counts.
        partition_offset = F.monotonically_increasing_id() % 2**33
        id_offset = F.spark_partition_id().cast("long") * count + partition_offset
        sorted_rows = rows.repartitionByRange(n_tasks, *sort_cols).sortWithinPartitions(
            *sort_cols
        )
        numbered = sorted_rows.withColumn("place", id_offset + 1)
        n_ids = n_tasks * count
    last_id = _get_last_id(warehouse)
    _reserve_ids(warehouse, last_id + n_ids)
    warehouse.append(
        READINGS, numbered.withColumn("reading_id", F.col("place") + last_id)
    )


def choose_write_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks to use for writing ``n_rows`` rows."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        math.ceil(n_rows / _MAX_TASK_ROWS), min(cores, n_rows // _MIN_TASK_ROWS), 1
    )


def restore_readings(
    warehouse: Warehouse, readings: DataFrame, fan_out: int | None = None
) -> None:
    """Append readings with their existing ids, skipping any that are already stored.

    ``fan_out`` is the number of shards per month; by default it is derived from the row count.
    """
    if warehouse.has_written(READINGS):
        existing = warehouse.read_near(READINGS, TimeCoverage.of(readings))
        readings = readings.join(existing, ["reading_id", *READINGS.key], "left_anti")
    metrics = compute_metrics(
        readings, highest=F.max("reading_id"), n_rows=F.count("*")
    )
    if metrics.highest is None:
        return
    _reserve_ids(warehouse, max(metrics.highest, _get_last_id(warehouse)))
    partitioned = with_partition_columns(
        readings, fan_out or choose_fan_out(warehouse.spark, metrics.n_rows)
    )
    partitioned = partitioned.hint("rebalance", *READINGS.partition_by)
    warehouse.append(
        READINGS,
        partitioned.sortWithinPartitions(*READINGS.partition_by, *READINGS.key),
    )


def merge_readings(warehouse: Warehouse, readings: DataFrame) -> DataFrame:
    """Insert and return the readings whose ``(tag_id, ts)`` key is not in the warehouse yet."""
    existing = warehouse.read_near(READINGS, TimeCoverage.of(readings))
    missing = new_readings(readings, existing, "source_id", "source_row")
    new_rows, metrics = write_with_metrics(missing, checkpoint, n_rows=F.count("*"))
    store_readings(warehouse, new_rows, metrics.n_rows)
    return new_rows


def new_readings(readings: DataFrame, existing: DataFrame, *order_by: str) -> DataFrame:
    """Return the first row by ``order_by`` for each ``(tag_id, ts)`` key not in ``existing``."""
    key_cols = list(READINGS.key)
    other_cols = [
        name for name in readings.columns if name not in (*key_cols, *order_by)
    ]
    deduplicated = readings.groupBy(*key_cols).agg(
        F.min(F.struct(*order_by, *other_cols)).alias("first")
    )
    existing_keys = (
        existing.groupBy(*key_cols).agg(F.lit(True).alias("is_stored")).hint("merge")
    )
    # Spark would push an anti join below the aggregate, where hot keys are not yet deduplicated.
    return (
        deduplicated.join(existing_keys, key_cols, "left")
        .filter(F.isnull("is_stored"))
        .select(*key_cols, "first.*")
    )


def _get_last_id(warehouse: Warehouse) -> int:
    last_id = None
    if warehouse.has_written(READING_IDS):
        last_id = compute_metrics(
            warehouse.read(READING_IDS), highest=F.max("last_id")
        ).highest
    if last_id is None:
        last_id = (
            compute_metrics(
                warehouse.read(READINGS), highest=F.max("reading_id")
            ).highest
            or 0
        )
    return last_id


def _reserve_ids(warehouse: Warehouse, last_id: int) -> None:
    """Reserve ids up to ``last_id`` before use, so later loads need not scan for the max id."""
    reserved = warehouse.spark.range(1, numPartitions=1).select(
        F.lit(last_id).alias("last_id")
    )
    warehouse.append(READING_IDS, reserved)
