"""Integration of rates, such as flow and power, into daily volume and energy totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY
from gaugeworks.operators.groups import SkewAwareGroups
from gaugeworks.operators.joins import attach
from gaugeworks.series.sampling import filter_valid_readings

# Signals whose values are hourly rates.
RATE_LABELS = ("flow", "flow_rate", "active_power")

_MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
_MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND


def compute_daily_totals(
    store: DataFrame,
    tags: DataFrame,
    labels: Sequence[str] = RATE_LABELS,
    max_gap_seconds: int = 3600,
) -> DataFrame:
    """Compute the time covered, integrated ``total`` and mean rate per rate sensor and UTC day.

    The rate is linearly interpolated between readings. Gaps longer than ``max_gap_seconds`` are
    excluded from both the total and ``covered_seconds``. Among duplicate readings the first one
    stored is used, so reloading data does not change the totals.
    """
    meters = tags.filter(F.col("signal_label").isin(*labels))
    rates = attach(
        filter_valid_readings(store), meters.select("tag_id"), ["tag_id"], "left_semi"
    )
    start = F.col("start")
    stop = F.col("stop")
    day = F.col("day")
    intervals = _with_previous_reading(rates).filter(
        (stop - start).between(1, max_gap_seconds * MICROS_PER_SECOND)
    )
    days = F.sequence(
        _truncate_to_day(start), _truncate_to_day(stop - 1), F.lit(_MICROS_PER_DAY)
    )
    clipped_start = F.greatest(start, day)
    clipped_stop = F.least(stop, day + _MICROS_PER_DAY)
    # The mean of a linear segment equals its value at the midpoint.
    midpoint_fraction = ((clipped_start - start) + (clipped_stop - start)) / (
        2 * (stop - start)
    )
    rate = (
        F.col("start_value") * (1 - midpoint_fraction)
        + F.col("stop_value") * midpoint_fraction
    )
    covered_micros = F.sum(clipped_stop - clipped_start)
    total = F.sum(rate * ((clipped_stop - clipped_start) / _MICROS_PER_HOUR))
    totals = (
        intervals.withColumn("day", F.explode(days))
        .groupBy("tag_id", "day")
        .agg(
            (covered_micros / MICROS_PER_SECOND).alias("covered_seconds"),
            total.alias("total"),
            (total / (covered_micros / _MICROS_PER_HOUR)).alias("mean_rate"),
        )
    )
    return totals.join(meters, "tag_id").select(
        "tag_id",
        F.timestamp_micros(day).alias("day_start"),
        *("signal_label", "equipment_id", "covered_seconds", "total", "mean_rate"),
    )


def _with_previous_reading(rates: DataFrame) -> DataFrame:
    """Pair each reading with the previous one. Later duplicates yield zero-length intervals."""
    sample = F.struct("ts", F.bitwise_not("reading_id").alias("seniority"), "value")
    samples = rates.select("tag_id", "ts", "reading_id", sample.alias("sample"))
    sensor_groups = SkewAwareGroups.of(samples, ["tag_id"], ["ts", "reading_id"])
    return sensor_groups.with_max_before("previous", "sample").rows.selectExpr(
        "tag_id",
        "unix_micros(previous.ts) AS start",
        "unix_micros(ts) AS stop",
        "previous.value AS start_value",
        "sample.value AS stop_value",
    )


def _truncate_to_day(micros: Column) -> Column:
    return micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))
