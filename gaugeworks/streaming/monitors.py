"""Streaming monitors for queue messages and job status events.

Input may be out of order or duplicated, so none of these jobs sets a watermark. Messages are
persisted to tables, from which each micro-batch reads only its own time range. Job state is also
stored in tables rather than in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugeworks.functions.times import (
    SECONDS_PER_DAY,
    seconds_between,
    utc_date,
    utc_month,
)
from gaugeworks.jobs.messages import EVENT_COUNTS, NOTICE, QUALITY, filter_by_kind
from gaugeworks.jobs.state import derive_job_states, aggregate_milestones
from gaugeworks.lineage import checkpoint
from gaugeworks.operators.asof import join_nearest
from gaugeworks.operators.frames import conform_to_schema
from gaugeworks.operators.joins import attach
from gaugeworks.quality.findings import build_alerts
from gaugeworks.schemas import ERRORS, JOB_OUTCOME
from gaugeworks.store.tables import Table
from gaugeworks.store.warehouse import Warehouse
from gaugeworks.streaming.sinks import UpsertTable, for_each_micro_batch

_COUNTS_SCHEMA = ", ".join(f"{name} long" for name in EVENT_COUNTS)

COUNTED_EVENTS = Table(
    "counted_events",
    f"message_id long, tenant string, published_at timestamp, {_COUNTS_SCHEMA}, month string",
    key=("message_id",),
    partition_by=("month",),
)
DAILY_QUALITY = UpsertTable(
    "daily_quality",
    f"tenant string, report_date date, n_events long, {_COUNTS_SCHEMA}, healthy_share double",
    key=("tenant", "report_date"),
)
ALERTS = Table(
    "alerts",
    """
    message_id long, rule string, job_id string, tenant string, published_at timestamp,
    records_processed long, n_flagged long, threshold_pct int
    """,
    key=("message_id", "rule"),
    serial="message_id",
)
JOBS = UpsertTable(
    "jobs",
    f"""
    job_id string, tenant string, file_name string, submitted_at timestamp, status string,
    updated_at timestamp, records_processed long, batches_loaded long, duration_seconds double,
    n_errors int, errors {ERRORS}
    """,
    key=("job_id",),
)
JOB_MILESTONES = UpsertTable(
    "job_milestones",
    f"""
    job_id string,
    submission struct<event_at: timestamp, event_id: long, tenant: string, file_name: string>,
    latest struct<event_at: timestamp, event_id: long, status: string>,
    result struct<event_at: timestamp, event_id: long, outcome: {JOB_OUTCOME}>
    """,
    key=("job_id",),
)
JOB_MESSAGES = Table(
    "job_messages",
    """
    message_id long, kind string, job_id string, tenant string, published_at timestamp, month string
    """,
    key=("message_id",),
    partition_by=("month",),
)
NOTICE_ANSWERS = UpsertTable(
    "notice_answers",
    "message_id long, job_id string, tenant string, event_message_id long, latency_seconds double",
    key=("message_id",),
)


def report_daily_quality(queue: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain quality event totals per tenant and UTC day.

    Each micro-batch recomputes the affected days from their deduplicated messages, so redelivered
    messages and retried micro-batches are never double-counted.
    """
    key_cols = list(DAILY_QUALITY.key)
    report_date = utc_date("published_at").alias("report_date")

    def upsert_daily_totals(batch_df: DataFrame, version: int) -> None:
        batch_events, logged_events = _log_new_messages(
            warehouse, COUNTED_EVENTS, batch_df, SECONDS_PER_DAY
        )
        affected_keys = batch_events.select("tenant", report_date).distinct()
        events = attach(
            logged_events.select("*", report_date), affected_keys, key_cols, "left_semi"
        ).distinct()
        totals = events.groupBy(*key_cols).agg(
            F.count("*").alias("n_events"),
            *[F.sum(name).alias(name) for name in EVENT_COUNTS],
        )
        healthy_share = F.try_divide("records_healthy", "records_processed")
        DAILY_QUALITY.upsert(
            warehouse, totals.withColumn("healthy_share", healthy_share), version
        )

    return for_each_micro_batch(
        filter_by_kind(queue, QUALITY),
        warehouse,
        DAILY_QUALITY.name,
        upsert_daily_totals,
    )


def raise_alerts(
    queue: DataFrame, profiles: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Append an alert for each event whose spike or frozen share exceeds its tenant's threshold."""
    alerts = build_alerts(filter_by_kind(queue, QUALITY), profiles)

    def append_alerts(batch_df: DataFrame, _: int) -> None:
        warehouse.append_missing(ALERTS, checkpoint(batch_df.distinct()))

    return for_each_micro_batch(
        conform_to_schema(alerts, ALERTS.schema), warehouse, ALERTS.name, append_alerts
    )


def track_jobs(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain the current state of every submitted job."""

    def upsert_job_states(batch_df: DataFrame, version: int) -> None:
        previous_milestones = JOB_MILESTONES.read_before(warehouse, version, batch_df)
        milestones = checkpoint(aggregate_milestones(batch_df, previous_milestones))
        JOB_MILESTONES.upsert(warehouse, milestones, version)
        JOBS.upsert(warehouse, derive_job_states(milestones), version)

    return for_each_micro_batch(
        events, warehouse, JOB_MILESTONES.name, upsert_job_states
    )


def summarise_job_statuses(jobs: DataFrame) -> DataFrame:
    """Aggregate jobs by tenant and current status."""
    return jobs.groupBy("tenant", "status").agg(
        F.count("*").alias("n_jobs"),
        F.min("submitted_at").alias("oldest_submitted_at"),
        F.max("updated_at").alias("last_updated_at"),
        F.zeroifnull(F.sum("records_processed")).alias("records_processed"),
    )


def match_notices(
    queue: DataFrame, warehouse: Warehouse, deadline_seconds: int = 3600
) -> DataStreamWriter:
    """Match each upload notice to its job's first quality event within the deadline.

    A notice is written immediately as unmatched and updated when its event arrives. A stream-stream
    outer join would delay it until the watermark passed and would drop late events.
    """

    def upsert_matches(batch_df: DataFrame, version: int) -> None:
        batch_messages, logged_messages = _log_new_messages(
            warehouse, JOB_MESSAGES, batch_df, deadline_seconds
        )
        jobs = batch_messages.groupBy("job_id").agg(
            F.max("published_at").alias("newest")
        )
        job_messages = attach(logged_messages.drop("month"), jobs, ["job_id"], "inner")
        # Skip later notices: no new message can match them, and their match may not have been read.
        is_affected = (F.col("kind") == NOTICE) & (
            F.col("published_at") <= F.col("newest")
        )
        notices = job_messages.filter(is_affected).distinct()
        events = job_messages.filter(F.col("kind") == QUALITY).drop(
            "kind", "tenant", "newest"
        )
        matches = join_nearest(
            notices,
            events,
            ["job_id"],
            "published_at",
            "message_id",
            0,
            deadline_seconds,
        ).withColumns(
            {
                "event_message_id": F.col("partner.message_id"),
                "latency_seconds": seconds_between(
                    "published_at", "partner.published_at"
                ),
            }
        )
        NOTICE_ANSWERS.upsert(warehouse, matches, version)

    decoded = filter_by_kind(queue, NOTICE, QUALITY)
    return for_each_micro_batch(decoded, warehouse, NOTICE_ANSWERS.name, upsert_matches)


def _log_new_messages(
    warehouse: Warehouse, table: Table, messages: DataFrame, margin_seconds: int
) -> tuple[DataFrame, DataFrame]:
    """Log new messages. Return them and all logged messages within a margin of their time range."""
    conformed = conform_to_schema(
        messages.withColumn("month", utc_month("published_at")), table.schema
    )
    batch_messages = checkpoint(conformed.distinct())
    warehouse.append(table, batch_messages.hint("rebalance", "month"))
    start, end = batch_messages.agg(
        F.unix_seconds(F.min("published_at")) - margin_seconds,
        F.unix_seconds(F.max("published_at")) + margin_seconds + 1,
    ).first()
    bounds = [F.timestamp_seconds(F.lit(bound).cast("long")) for bound in (start, end)]
    in_range = F.col("published_at").between(*bounds) & F.col("month").between(
        *map(utc_month, bounds)
    )
    return batch_messages, warehouse.read(table).filter(in_range)
