"""Shards: sub-partitions of each month of readings, hash-bucketed by sensor.

A shard id encodes both the month and the sensor bucket, because Spark prunes each partition
column independently. With two columns, a query for all months of one sensor and one month of many
sensors would scan every partition.

Each load chooses its fan-out from its size, so small loads write at most one file per month.
Readers need no metadata about that choice: they look up their sensors under every fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.times import utc_date, utc_month

SHARD_ROWS_SETTING = "spark.gaugeworks.shardRows"
DEFAULT_SHARD_ROWS = 32_000_000

FAN_OUTS = (1, 4, 16, 64, 256)
# Month slots wrap around every ten years, which bounds the slot count for any time range.
N_SLOTS = 120
_SHARDS_PER_SLOT = 1000


def with_partition_columns(readings: DataFrame, fan_out: int | Column) -> DataFrame:
    """Add the ``month`` and ``shard`` partition columns."""
    if not isinstance(fan_out, Column) and fan_out not in FAN_OUTS:
        raise ValueError(f"fan_out must be one of {FAN_OUTS}, not {fan_out!r}")
    shard = _shard_id(month_slot("ts"), F.lit(fan_out))
    return readings.withColumns({"month": utc_month("ts"), "shard": shard})


def choose_fan_out(spark: SparkSession, n_readings: int) -> int:
    """Return the largest fan-out that gives each bucket the configured minimum rows, or 1."""
    min_rows = _get_shard_rows(spark)
    return max(
        (fan_out for fan_out in FAN_OUTS if fan_out * min_rows <= n_readings), default=1
    )


def fan_out_expr(spark: SparkSession, n_readings: Column) -> Column:
    """Return :func:`choose_fan_out` as an expression over a column of row counts."""
    min_rows = _get_shard_rows(spark)
    return F.greatest(
        F.lit(1), *(F.when(n_readings >= n * min_rows, n) for n in FAN_OUTS)
    )


def sensor_bucket(fan_out: Column) -> Column:
    """Hash ``tag_id`` into one of ``fan_out`` zero-based buckets."""
    return F.pmod(F.xxhash64(F.col("tag_id").cast("long")), fan_out)


def month_slot(ts_col: str) -> Column:
    """Return a timestamp's slot: its month number modulo ``N_SLOTS``."""
    return F.pmod(_month_number(ts_col), F.lit(N_SLOTS))


def count_slots(start_col: str, end_col: str) -> Column:
    """Count the slots spanned by the time range from ``start_col`` to ``end_col``, inclusive."""
    return F.least(
        _month_number(end_col) - _month_number(start_col) + 1, F.lit(N_SLOTS)
    )


def explode_sensor_slots(ranges: DataFrame) -> DataFrame:
    """Explode each sensor time range into one ``(tag_id, slot)`` row per month slot."""
    offsets = F.explode(F.sequence(F.lit(0), count_slots("first", "last") - 1)).alias(
        "step"
    )
    exploded = ranges.select("tag_id", month_slot("first").alias("start"), offsets)
    return exploded.selectExpr("tag_id", f"(start + step) % {N_SLOTS} AS slot")


def prune_shards(readings: DataFrame, sensor_slots: DataFrame) -> DataFrame:
    """Filter to the shards that may contain ``sensor_slots``, using dynamic partition pruning.

    See :func:`explode_sensor_slots` for the input format. There are at most
    ``N_SLOTS * sum(FAN_OUTS)`` shards, so their ids can always be broadcast. Rows with a null
    shard, such as inherited rows, are always kept.
    """
    if "shard" not in readings.columns:
        return readings
    exploded = sensor_slots.withColumn("fan_out", F.explode(F.lit(list(FAN_OUTS))))
    shards = exploded.select(
        _shard_id(F.col("slot"), F.col("fan_out")).alias("shard")
    ).distinct()
    # Spark applies dynamic partition pruning only if this side of the join has a filter.
    shards = F.broadcast(shards.filter(F.col("shard") > 0))
    pruned = readings.join(shards, "shard", "left_semi")
    return readings.filter(F.isnull("shard")).unionByName(pruned)


def _get_shard_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(SHARD_ROWS_SETTING, str(DEFAULT_SHARD_ROWS)))


def _shard_id(slot: Column, fan_out: Column) -> Column:
    """Compute the shard id. Buckets are offset by ``fan_out`` so ids are unique across fan-outs."""
    return (slot * _SHARDS_PER_SLOT + fan_out + sensor_bucket(fan_out)).cast("int")


def _month_number(ts_col: str) -> Column:
    return F.year(utc_date(ts_col)) * 12 + F.month(utc_date(ts_col))
