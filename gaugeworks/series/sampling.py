"""Single-sensor time series: downsampling, resampling, gap detection and long-term ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.numbers import is_finite
from gaugeworks.functions.times import MICROS_PER_SECOND, floor_time, micros_between
from gaugeworks.lineage import materialize
from gaugeworks.operators.groups import (
    SkewAwareGroups,
    HotKeys,
    Transform,
    aggregate_in_one_shuffle,
)
from gaugeworks.operators.joins import attach
from gaugeworks.operators.quantiles import with_lower_median
from gaugeworks.quality.rules import READING_KEY, is_healthy

# A quantile sketch with this accuracy has a rank error of at most 0.1 percent.
_SKETCH_ACCURACY = 1000


def filter_valid_readings(store: DataFrame) -> DataFrame:
    """Return the stored readings with a non-null ``tag_id`` and a finite value."""
    return store.filter(F.isnotnull("tag_id") & is_finite("value"))


def distinct_samples(store: DataFrame, *derived_cols: str) -> DataFrame:
    """Deduplicate to the first valid reading per sensor and timestamp, so reloads have no effect.

    ``derived_cols`` are extra columns to keep, which must depend only on the sensor and timestamp.
    """
    key_groups = filter_valid_readings(store).groupBy(*READING_KEY, *derived_cols)
    return key_groups.agg(
        F.min("reading_id").alias("reading_id"),
        F.min_by("value", "reading_id").alias("value"),
        F.min_by(is_healthy(), "reading_id").alias("is_healthy"),
    )


def aggregate_per_sensor(store: DataFrame, aggregations: Transform) -> DataFrame:
    """Apply a chain of per-sensor aggregations to the valid readings."""
    readings = filter_valid_readings(store)
    return aggregate_in_one_shuffle(
        readings, HotKeys.find(readings, ["tag_id"]), aggregations
    )


def rollup(store: DataFrame, seconds: int = 3600) -> DataFrame:
    """Compute statistics per sensor and UTC-aligned tumbling window starting at ``period_start``."""
    group_keys = ["tag_id", "period_start"]

    def aggregate_by_period(df: DataFrame) -> DataFrame:
        period_groups = distinct_samples(df, "period_start").groupBy(*group_keys)
        return period_groups.agg(
            F.count("*").alias("n_readings"),
            F.count_if("is_healthy").alias("n_healthy"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            F.min_by("value", "ts").alias("first_value"),
            F.max_by("value", "ts").alias("last_value"),
        )

    readings = filter_valid_readings(store).withColumn(
        "period_start", floor_time("ts", seconds)
    )
    return aggregate_in_one_shuffle(
        readings, HotKeys.find(readings, group_keys), aggregate_by_period
    )


def resample(
    store: DataFrame, step_seconds: int = 900, carry_steps: int = 4
) -> DataFrame:
    """Resample each sensor to a grid, forward-filling values less than ``carry_steps`` steps old.

    The last reading of each step is exploded to the next ``carry_steps`` grid points, and each
    point keeps its latest candidate. This avoids sorting the series, and long gaps add no cost.
    """
    step_micros = step_seconds * MICROS_PER_SECOND
    ts_micros = F.unix_micros("ts")
    next_grid_time = (ts_micros + F.pmod(-ts_micros, F.lit(step_micros))).alias("grid")
    fill_times = F.sequence(
        "grid", F.col("grid") + (carry_steps - 1) * step_micros, F.lit(step_micros)
    )
    latest_aggs = [F.max_by("value", "ts").alias("value"), F.max("ts").alias("ts")]

    def forward_fill_grid(df: DataFrame) -> DataFrame:
        last_per_step = (
            distinct_samples(df).groupBy("tag_id", next_grid_time).agg(*latest_aggs)
        )
        candidates = last_per_step.withColumn("grid", F.explode(fill_times))
        return candidates.groupBy(
            "tag_id", F.timestamp_micros("grid").alias("grid_ts")
        ).agg(*latest_aggs)

    return aggregate_per_sensor(store, forward_fill_grid).withColumnRenamed(
        "ts", "source_ts"
    )


def compute_intervals(store: DataFrame) -> DataFrame:
    """Compute the ``micros`` between a sensor's consecutive timestamps and their median, ``usual``."""
    readings = store.filter(F.isnotnull("tag_id")).select(*READING_KEY, "reading_id")
    sensor_groups = SkewAwareGroups.of(
        readings, ["tag_id"], ["ts", "reading_id"]
    ).with_max_before("since", "ts")
    micros = F.nullifzero(micros_between("since", "ts"))
    intervals = with_lower_median(sensor_groups, "usual", micros).rows.withColumn(
        "micros", micros
    )
    return intervals.filter(F.isnotnull("micros")).withColumn(
        "usual", F.col("usual").cast("long")
    )


def find_gaps(store: DataFrame, factor: int = 3) -> DataFrame:
    """Find gaps longer than ``factor`` times the sensor's median interval."""
    outages = compute_intervals(store).filter(F.col("micros") > factor * F.col("usual"))
    return outages.select(
        "tag_id",
        F.col("since").alias("gap_start"),
        F.col("ts").alias("gap_end"),
        (F.col("micros") / MICROS_PER_SECOND).alias("gap_seconds"),
        (F.col("usual") / MICROS_PER_SECOND).alias("usual_seconds"),
    )


def availability(store: DataFrame, factor: int = 3) -> DataFrame:
    """Compute each sensor's lifetime availability and mean uptime between outages.

    Outages are defined as in :func:`find_gaps`. An outage's downtime is its length minus one
    median interval, which would have elapsed anyway.
    """
    is_outage = F.col("micros") > factor * F.col("usual")
    downtime = F.sum(F.when(is_outage, F.col("micros") - F.col("usual")).otherwise(0))
    uptime = F.sum("micros") - downtime
    sensor_groups = compute_intervals(store).groupBy("tag_id")
    return sensor_groups.agg(
        F.min("since").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(is_outage).alias("n_outages"),
        (downtime / MICROS_PER_SECOND).alias("lost_seconds"),
        (uptime / F.sum("micros")).alias("availability"),
        (uptime / MICROS_PER_SECOND / (F.count_if(is_outage) + 1)).alias(
            "mean_uptime_seconds"
        ),
    )


def estimate_value_ranges(store: DataFrame) -> DataFrame:
    """Estimate each sensor's 1st, 50th and 99th percentiles and MAD using quantile sketches."""
    values = filter_valid_readings(store).select("tag_id", "value")
    percentiles = values.groupBy("tag_id").agg(
        F.count("*").alias("n_values"),
        F.percentile_approx("value", [0.01, 0.5, 0.99], _SKETCH_ACCURACY).alias("at"),
    )
    ranges = materialize(
        percentiles.selectExpr(
            "tag_id", "n_values", "at[0] p01", "at[1] median_value", "at[2] p99"
        )
    )
    abs_deviation = F.abs(F.col("value") - F.col("median_value"))
    deviations = (
        attach(values, ranges.select("tag_id", "median_value"), ["tag_id"])
        .groupBy("tag_id")
        .agg(F.percentile_approx(abs_deviation, 0.5, _SKETCH_ACCURACY).alias("mad"))
    )
    return deviations.join(ranges, "tag_id").select(*ranges.columns, "mad")
