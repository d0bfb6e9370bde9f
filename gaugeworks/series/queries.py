"""Time-series queries over a snapshot's stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.series import machines, metering, sampling
from gaugeworks.snapshot import Snapshot


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly statistics per sensor."""
    hourly_stats = sampling.rollup(
        Snapshot(spark, data_dir).table("sensor_readings"), seconds=3600
    )
    return hourly_stats.withColumnRenamed("period_start", "hour_start")


def resample_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor to a 15-minute grid, forward-filling values less than an hour old."""
    return sampling.resample(Snapshot(spark, data_dir).table("sensor_readings"))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages: gaps longer than three times the sensor's median interval."""
    return sampling.find_gaps(Snapshot(spark, data_dir).table("sensor_readings"))


def sensor_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's lifetime availability and outage count."""
    return sampling.availability(Snapshot(spark, data_dir).table("sensor_readings"))


def metered_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flow and power sensor's daily volume or energy, and its time coverage."""
    snapshot = Snapshot(spark, data_dir)
    return metering.compute_daily_totals(
        snapshot.table("sensor_readings"), snapshot.table("sensor_tags")
    )


def approx_robust_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's long-term median, median absolute deviation and operating range."""
    return sampling.estimate_value_ranges(
        Snapshot(spark, data_dir).table("sensor_readings")
    )


def phase_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily imbalance of each transformer's three phase voltages."""
    snapshot = Snapshot(spark, data_dir)
    return machines.compute_daily_imbalance(
        snapshot.table("sensor_readings"), snapshot.table("sensor_tags")
    )


def pressure_drop_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's pressure drop by as-of joining unaligned inlet and outlet readings."""
    snapshot = Snapshot(spark, data_dir)
    return machines.compute_pressure_drops(
        snapshot.table("sensor_readings"), snapshot.table("sensor_tags")
    )
