"""Quality checks and reports on the staged readings of a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.numbers import parse_number
from gaugeworks.functions.times import floor_time, parse_time, utc_month
from gaugeworks.jobs.messages import build_quality_messages
from gaugeworks.lineage import checkpoint
from gaugeworks.quality import clipping, deliveries, faults, findings, reports
from gaugeworks.quality.rules import parse_staged
from gaugeworks.quality.validation import (
    flag_and_group_by_key,
    is_redelivered,
    label_readings,
    validate,
)
from gaugeworks.snapshot import Snapshot
from gaugeworks.sources.delimited import with_chunk_headers
from gaugeworks.store import tables

_ROW_KEY = ("batch_id", "row_seq")


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each staged timestamp to UTC and derive its UTC second, wall-clock second and month."""
    text = F.col("ts_text")
    staged = Snapshot(spark, data_dir).table("staged_readings")
    return staged.withColumn("utc_ts", parse_time(text)).select(
        *_ROW_KEY,
        "utc_ts",
        floor_time("utc_ts").alias("utc_second"),
        floor_time(parse_time(text, apply_offset=False)).alias("wall_second"),
        utc_month("utc_ts").alias("month"),
    )


def parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each staged value using both the decimal-point and decimal-comma conventions."""
    text = F.col("value_text")
    staged = Snapshot(spark, data_dir).table("staged_readings")
    return staged.select(
        *_ROW_KEY,
        parse_number(text).alias("point_value"),
        parse_number(text, ",").alias("comma_value"),
    )


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required columns missing from each load request."""
    chunks = with_chunk_headers(Snapshot(spark, data_dir).table("load_requests"))
    return findings.missing_columns(chunks).select(
        "request_id", "column_name", "file_name", "stage", "reason"
    )


def flag_bad_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose timestamp or value cannot be parsed, with their raw text."""
    readings = _load_readings(Snapshot(spark, data_dir), "ts_text", "value_text")
    return faults.find_unparsed(readings).select(
        *_ROW_KEY, "bad_time", "bad_value", "ts_text", "value_text"
    )


def flag_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with the same sensor and raw timestamp as an earlier row in their batch."""
    staged = (
        Snapshot(spark, data_dir)
        .table("staged_readings")
        .select(*_ROW_KEY, "tag_id", "ts_text")
    )
    duplicates = faults.find_duplicates(staged, "ts_text")
    return duplicates.select(*_ROW_KEY, "tag_id", "first_row_seq", "occurrence")


def flag_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that are implausibly old or later than the as-of time."""
    snapshot = Snapshot(spark, data_dir)
    return faults.find_out_of_range(_load_readings(snapshot), snapshot.rules).select(
        *_ROW_KEY, "ts", "fault"
    )


def tag_robust_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, MAD and spike bounds per sensor and batch."""
    snapshot = Snapshot(spark, data_dir)
    return faults.compute_series_statistics(_load_readings(snapshot), snapshot.rules)


def flag_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings outside their sensor's spike bounds for the batch."""
    snapshot = Snapshot(spark, data_dir)
    return faults.find_spikes(_load_readings(snapshot), snapshot.rules).select(
        *_ROW_KEY, "tag_id", "value", "side"
    )


def flag_frozen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifth and later readings in each run of identical sensor values."""
    snapshot = Snapshot(spark, data_dir)
    frozen_readings = faults.frozen(_load_readings(snapshot).drop("ts"), snapshot.rules)
    return frozen_readings.select(
        *_ROW_KEY, "tag_id", "value", "run_position", "run_start_seq"
    )


def frozen_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frozen sensor run with its value, length and time range."""
    snapshot = Snapshot(spark, data_dir)
    return faults.find_frozen_runs(_load_readings(snapshot), snapshot.rules)


def flag_historical_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose sensor and timestamp already exist in the store."""
    snapshot = Snapshot(spark, data_dir)
    duplicates = faults.find_already_stored(
        _load_readings(snapshot), snapshot.table("sensor_readings")
    )
    return duplicates.select(*_ROW_KEY, "tag_id", "ts", "n_stored", "first_reading_id")


def flag_cross_file_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that duplicate a valid reading from an earlier batch."""
    snapshot = Snapshot(spark, data_dir)
    flagged = flag_and_group_by_key(
        _load_readings(snapshot, "ts_text"), snapshot.rules, "ts_text"
    ).rows
    return flagged.filter(is_redelivered()).select(
        *_ROW_KEY, "tag_id", "ts", "first_batch_id"
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (sensor, timestamp) keys that were delivered with conflicting values."""
    snapshot = Snapshot(spark, data_dir)
    return faults.find_conflicts(
        _load_readings(snapshot), snapshot.table("sensor_readings")
    )


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every staged reading with its flags and label, and write the findings to a table."""
    snapshot = Snapshot(spark, data_dir)
    staged = snapshot.table("staged_readings").selectExpr(
        *_ROW_KEY, "file_name", "tag_id", "ts_text AS timestamp", "value_text AS value"
    )
    result = validate(staged, snapshot.rules, snapshot.table("sensor_readings"))
    snapshot.empty_warehouse().append(tables.BATCH_FINDINGS, result.findings)
    return result.rows.select(
        *_ROW_KEY, "is_outlier", "is_spike", "is_frozen", "is_known", "quality"
    )


def validation_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one finding, with its message, per batch and violated rule."""
    snapshot = Snapshot(spark, data_dir)
    batch_metadata = findings.get_batch_metadata(
        snapshot.table("staged_readings"), "file_name"
    )
    return findings.build_rule_findings(
        _load_labelled_readings(snapshot), batch_metadata, snapshot.rules
    )


def job_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each job's validation outcome to the results table and return it with error reasons."""
    snapshot = Snapshot(spark, data_dir)
    batch_metadata = findings.get_batch_metadata(
        snapshot.table("staged_readings"), "job_id", "tenant", "file_name"
    )
    outcomes = findings.compute_job_outcomes(
        _load_labelled_readings(snapshot), batch_metadata, snapshot.rules
    )
    warehouse = snapshot.empty_warehouse()
    warehouse.append(tables.VALIDATION_RESULTS, outcomes)
    return warehouse.read(tables.VALIDATION_RESULTS).withColumn(
        "errors", F.col("errors.reason")
    )


def quality_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each job's rows by fault type, and publish the counts as one JSON message."""
    snapshot = Snapshot(spark, data_dir)
    labelled = _load_labelled_readings(snapshot, "job_id", "tenant")
    events = checkpoint(
        findings.build_quality_events(labelled, snapshot.table("staged_readings"))
    )
    snapshot.empty_warehouse().append(
        tables.QUALITY_EVENTS, build_quality_messages(events)
    )
    return events


def asset_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming readings by asset and quality label."""
    snapshot = Snapshot(spark, data_dir)
    return reports.count_labels_by_asset(
        _load_labelled_readings(snapshot), snapshot.catalog
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality per equipment, per tenant and overall."""
    labelled = _load_labelled_readings(
        Snapshot(spark, data_dir), "tenant", "equipment_id", "job_id"
    )
    return reports.rollup_quality_counts(labelled)


def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count spike and frozen readings per tenant and day, with seven-day rates."""
    snapshot = Snapshot(spark, data_dir)
    return reports.compute_daily_trend(
        _load_readings(snapshot, "tenant"), snapshot.rules
    )


def worst_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's top ten sensors by number of faulty readings."""
    snapshot = Snapshot(spark, data_dir)
    readings = _load_readings(snapshot, "tenant").drop("ts")
    return reports.find_most_faulty_tags(
        readings, snapshot.table("sensor_tags"), snapshot.rules
    )


def quality_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings per tenant that alternative spike and frozen thresholds would reject."""
    snapshot = Snapshot(spark, data_dir)
    return reports.sweep_thresholds(
        _load_readings(snapshot, "tenant").drop("ts"), snapshot.rules
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays and backfill counts for each tenant."""
    snapshot = Snapshot(spark, data_dir)
    return deliveries.compute_lateness(
        _load_readings(snapshot, "tenant", "received_at"), snapshot.rules
    )


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sensors and readings per tenant, by month and in total."""
    readings = _load_readings(Snapshot(spark, data_dir), "tenant", "received_at")
    return deliveries.estimate_distinct_counts(readings)


def iterative_spike_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each series after iteratively removing spikes until none are detected."""
    snapshot = Snapshot(spark, data_dir)
    return clipping.clip_spikes(_load_readings(snapshot), snapshot.rules)


def _load_readings(snapshot: Snapshot, *extra_columns: str) -> DataFrame:
    parsed = parse_staged(snapshot.table("staged_readings"))
    return parsed.select(*_ROW_KEY, "tag_id", "ts", "value", *extra_columns)


def _load_labelled_readings(snapshot: Snapshot, *extra_columns: str) -> DataFrame:
    readings = _load_readings(snapshot, "ts_text", *extra_columns)
    return label_readings(
        readings, snapshot.rules, snapshot.table("sensor_readings"), "ts_text"
    )
