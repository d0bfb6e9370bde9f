"""Replay snapshot tables through the streaming jobs.

Each table is replayed in full as two micro-batches, with a job restart between them. Results are
read from the job's output tables.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.jobs import messages
from gaugeworks.snapshot import Snapshot
from gaugeworks.store import tables
from gaugeworks.streaming import ingestion, monitors, readings
from gaugeworks.streaming.replay import split_in_two, replay


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploads as they arrive, and aggregate the appended readings by sensor and month."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.new_warehouse()
    replay(
        split_in_two(snapshot.table("uploads"), "upload_id"),
        lambda stream: ingestion.ingest_upload_stream(
            stream, snapshot.tenants, warehouse, snapshot.rules
        ),
    )
    tag_names = warehouse.read(tables.TAGS).selectExpr("tag_id", "name AS tag_name")
    appended = warehouse.written(tables.READINGS).join(tag_names, "tag_id", "left")
    return appended.groupBy("segment", "tag_name", "month").agg(
        F.count("*").alias("n_readings"),
        F.count_distinct("source_id").alias("n_uploads"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def stream_upload_worker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the file referenced by each upload notice, and return each job's result."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.new_warehouse()
    read_uploads = partial(snapshot.table, "uploads")
    replay(
        _queue(snapshot),
        lambda queue: ingestion.ingest_notice_stream(
            queue, read_uploads, snapshot.tenants, warehouse, snapshot.rules
        ),
    )
    return warehouse.read(tables.JOB_RESULTS).selectExpr(
        "job_id",
        "arrival AS message_id",
        "upload_id",
        "problem",
        "records_processed",
        "records_loaded",
        "status",
    )


def stream_quality_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate staged jobs as they arrive, and return their decoded quality events."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.new_warehouse()
    replay(
        split_in_two(snapshot.table("staged_readings"), "batch_id", whole="job_id"),
        lambda stream: readings.publish_quality_events(
            stream, warehouse, snapshot.rules
        ),
    )
    return messages.decode(warehouse.read(tables.QUALITY_EVENTS)).select(
        *messages.EVENT_FIELDS
    )


def stream_new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new staged readings, deduplicated by sensor and timestamp, including late arrivals."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.new_warehouse()
    replay(
        split_in_two(snapshot.table("staged_readings"), "batch_id"),
        lambda stream: readings.append_new_readings(stream, warehouse, snapshot.rules),
    )
    return warehouse.read(readings.NEW_READINGS).drop("month")


def stream_frozen_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's frozen episodes and open run, tracked across files."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.empty_warehouse()
    replay(
        split_in_two(snapshot.table("staged_readings"), "batch_id"),
        lambda stream: readings.track_frozen_sensors(stream, warehouse, snapshot.rules),
    )
    return readings.SENSOR_RUNS.read(warehouse)


def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current and previous healthy value of each sensor."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.empty_warehouse()
    replay(
        split_in_two(snapshot.table("sensor_readings"), "reading_id"),
        lambda stream: readings.track_current_values(stream, warehouse),
    )
    return readings.CURRENT_VALUES.read(warehouse).drop("previous_reading_id")


def stream_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily quality report per tenant, aggregated from quality events."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.empty_warehouse()
    replay(
        _queue(snapshot), lambda queue: monitors.report_daily_quality(queue, warehouse)
    )
    return monitors.DAILY_QUALITY.read(warehouse)


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert history for jobs with too many spikes or frozen readings."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.empty_warehouse()
    profiles = snapshot.table("tenant_profiles")
    replay(
        _queue(snapshot),
        lambda queue: monitors.raise_alerts(queue, profiles, warehouse),
    )
    return warehouse.read(monitors.ALERTS)


def stream_job_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary of jobs by tenant and status, derived from job status events."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.empty_warehouse()
    replay(
        split_in_two(snapshot.table("job_events"), "event_id"),
        lambda stream: monitors.track_jobs(stream, warehouse),
    )
    return monitors.summarise_job_statuses(monitors.JOBS.read(warehouse))


def stream_notice_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload notice with its matching quality event within one hour, if any."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.empty_warehouse()
    replay(_queue(snapshot), lambda queue: monitors.match_notices(queue, warehouse))
    return monitors.NOTICE_ANSWERS.read(warehouse)


def _queue(snapshot: Snapshot) -> tuple[DataFrame, DataFrame]:
    return split_in_two(snapshot.table("queue_messages"), "message_id")
