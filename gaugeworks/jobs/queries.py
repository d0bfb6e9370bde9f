"""Queries over the jobs and queue messages in a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.jobs import messages, reports, state
from gaugeworks.lineage import checkpoint
from gaugeworks.schemas import FAILED
from gaugeworks.snapshot import Snapshot
from gaugeworks.store import tables


def job_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current status and result of every submitted job."""
    events = Snapshot(spark, data_dir).table("job_events")
    jobs = state.current_jobs(events).join(state.count_events(events), "job_id")
    return jobs.select(
        "job_id",
        "tenant",
        "file_name",
        "submitted_at",
        "status",
        "updated_at",
        "n_events",
        "records_processed",
        "batches_loaded",
        "duration_seconds",
        "n_errors",
    )


def list_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List failed jobs across all tenants, newest first."""
    failed_jobs = state.list_newest_first(
        _load_current_jobs(spark, data_dir).drop("errors"), status=FAILED
    )
    return failed_jobs.select(
        "job_id",
        "place",
        "tenant",
        "file_name",
        "submitted_at",
        "records_processed",
        "n_errors",
    )


def lookup_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each job referenced by an upload notice, returning its status and errors if found."""
    notices = messages.filter_by_kind(
        Snapshot(spark, data_dir).table("queue_messages"), messages.NOTICE
    )
    return state.get_job_status(_load_current_jobs(spark, data_dir), notices)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate queue messages and decode them into typed columns.

    Invalid messages are also written to the dead-letter table with their raw body.
    """
    snapshot = Snapshot(spark, data_dir)
    decoded_df = checkpoint(
        messages.decode(snapshot.table("queue_messages").distinct())
    )
    snapshot.empty_warehouse().append(
        tables.BAD_MESSAGES, decoded_df.filter(F.col("kind") == messages.BAD)
    )
    return decoded_df.select(
        "message_id", "kind", *messages.NOTICE_FIELDS, *messages.EVENT_COUNTS
    )


def job_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report job counts, failures, backlog, turnaround and throughput per tenant and month."""
    return reports.summarize_turnaround(_load_current_jobs(spark, data_dir))


def job_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize job errors by tenant, stage and error kind."""
    return reports.summarize_errors(_load_current_jobs(spark, data_dir))


def finding_count_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish each logged job's quality event, counting findings by keywords in their reason."""
    events = checkpoint(
        reports.build_finding_count_events(_load_current_jobs(spark, data_dir))
    )
    warehouse = Snapshot(spark, data_dir).empty_warehouse()
    warehouse.append(tables.QUALITY_EVENTS, messages.build_quality_messages(events))
    return events


def reconcile_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which jobs are finished, waiting, or missing their notice or file."""
    snapshot = Snapshot(spark, data_dir)
    return reports.reconcile_jobs(
        snapshot.table("uploads"), snapshot.table("queue_messages")
    )


def repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that a tenant re-uploaded with identical content."""
    return reports.find_duplicate_uploads(Snapshot(spark, data_dir).table("uploads"))


def _load_current_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.current_jobs(Snapshot(spark, data_dir).table("job_events"))
