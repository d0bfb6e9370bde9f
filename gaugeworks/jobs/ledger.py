"""Track the progress of file ingestion jobs so that interrupted runs can be retried safely."""

from __future__ import annotations

import time
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.jobs.messages import build_notice_messages
from gaugeworks.metrics import compute_metrics, write_with_metrics
from gaugeworks.operators.frames import conform_to_schema, union_all
from gaugeworks.schemas import DONE, FAILED, PENDING, RUNNING
from gaugeworks.store import tables
from gaugeworks.store.warehouse import Warehouse


def submit_jobs(warehouse: Warehouse, files: DataFrame) -> None:
    """Log a pending job for each accepted file without one, then publish its upload notice."""
    warehouse.append_missing(tables.JOB_EVENTS, _build_submission_events(files))
    warehouse.append_missing(tables.NOTICES, build_notice_messages(files))


@dataclass(frozen=True)
class JobAttempt:
    """A single attempt to run a set of unfinished jobs.

    ``RUNNING`` is logged before any other write and the results are written last. A job already
    logged as running was therefore interrupted, and only then do appends need to deduplicate
    against existing rows.
    """

    warehouse: Warehouse
    jobs: DataFrame
    is_retry: bool
    started: float

    @classmethod
    def start(cls, warehouse: Warehouse, jobs: DataFrame, started: float) -> JobAttempt:
        """Log the jobs as running, adding any missing submission events.

        ``started`` is the monotonic time at which processing of their files began.
        """
        running_events = _build_status_events(jobs.withColumn("status", F.lit(RUNNING)))
        events = union_all([_build_submission_events(jobs), running_events])
        append_events = partial(warehouse.append, tables.JOB_EVENTS)
        if not warehouse.has_written(tables.JOB_EVENTS):
            append_events(events)
            return cls(warehouse, jobs, False, started)
        job_metrics = compute_metrics(
            jobs, oldest=F.unix_micros(F.min("submitted_at")), n_jobs=F.count("*")
        )
        # Events never predate their job's submission, so older log entries can be skipped.
        min_submitted_at = F.timestamp_micros(F.lit(job_metrics.oldest).cast("long"))
        is_recent = (F.col("event_at") >= min_submitted_at) | min_submitted_at.isNull()
        existing_events = warehouse.read(tables.JOB_EVENTS).filter(is_recent)
        new_events = events.join(
            existing_events, list(tables.JOB_EVENTS.key), "left_anti"
        )
        _, write_metrics = write_with_metrics(
            new_events, append_events, n_jobs=F.count_if(F.col("status") == RUNNING)
        )
        return cls(warehouse, jobs, write_metrics.n_jobs < job_metrics.n_jobs, started)

    def append(self, table: tables.Table, df: DataFrame) -> None:
        """Append rows for these jobs, skipping any written by a previous attempt."""
        write_fn = (
            self.warehouse.append_missing if self.is_retry else self.warehouse.append
        )
        write_fn(table, df)

    def finish(self, results: DataFrame, n_jobs: int, n_records: int) -> DataFrame:
        """Log each job's final status, then write and return its result.

        Finished jobs are never rerun. Because the jobs ran together, the attempt's elapsed time
        is split between them in proportion to their record counts.
        """
        weight = (
            F.col("records_processed") / n_records if n_records else F.lit(1 / n_jobs)
        )
        elapsed = time.monotonic() - self.started
        timed_results = results.withColumn(
            "duration_seconds", F.round(weight * elapsed, 2)
        )
        outcome = F.struct(
            "records_processed", "batches_loaded", "errors", "duration_seconds"
        )
        self.append(
            tables.JOB_EVENTS,
            _build_status_events(timed_results, outcome.alias("outcome")),
        )
        self.append(tables.JOB_RESULTS, timed_results)
        return conform_to_schema(timed_results, tables.JOB_RESULTS.schema)


def _build_submission_events(jobs: DataFrame) -> DataFrame:
    return jobs.withColumn("status", F.lit(PENDING)).select(
        _event_id(),
        "job_id",
        F.col("submitted_at").alias("event_at"),
        "status",
        "tenant",
        "file_name",
    )


def _build_status_events(jobs: DataFrame, *extra_cols: Column) -> DataFrame:
    # Guard against sender clock skew: an update that predates its submission would be ignored.
    event_at = F.greatest(F.current_timestamp(), "submitted_at")
    return jobs.select(
        _event_id(), "job_id", event_at.alias("event_at"), "status", *extra_cols
    )


def _event_id() -> Column:
    """Build a deterministic id from the job and status that increases with each status change."""
    status_index = (
        F.array_position(F.lit([PENDING, RUNNING, DONE, FAILED]), F.col("status")) - 1
    )
    return (F.shiftleft(F.xxhash64("job_id"), 2) + status_index).alias("event_id")
