"""Derive the current state of jobs from the status event log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.operators.frames import create_local_df
from gaugeworks.operators.joins import attach
from gaugeworks.operators.numbering import assign_row_numbers
from gaugeworks.schemas import PENDING

_EVENT_ORDER = ("event_at", "event_id")


def current_jobs(events: DataFrame) -> DataFrame:
    """Return one row per submitted job, with its latest status and latest outcome.

    A job begins at its first ``PENDING`` event, and earlier events are ignored. An update without
    an outcome preserves the previous outcome.
    """
    return derive_job_states(aggregate_milestones(events))


def aggregate_milestones(
    events: DataFrame, previous_milestones: DataFrame | None = None
) -> DataFrame:
    """Return each job's submission, latest event and latest result.

    Merges in ``previous_milestones`` if given. The aggregation uses only min and max, so it is
    not affected by redelivered or late events.
    """

    def build_event_struct(*fields: str) -> Column:
        return F.struct(*_EVENT_ORDER, *fields)

    candidates = events.select(
        "job_id",
        F.when(
            F.col("status") == PENDING, build_event_struct("tenant", "file_name")
        ).alias("submission"),
        build_event_struct("status").alias("latest"),
        F.when(F.isnotnull("outcome"), build_event_struct("outcome")).alias("result"),
    )
    if previous_milestones is not None:
        candidates = candidates.unionByName(previous_milestones)
    agg_fns = {"submission": F.min, "latest": F.max, "result": F.max}
    return candidates.groupBy("job_id").agg(
        *[agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()]
    )


def derive_job_states(milestones: DataFrame) -> DataFrame:
    """Derive the state of each submitted job from its milestones."""
    outcome = F.when(
        _event_sort_key("result.") >= _event_sort_key("submission."),
        F.col("result.outcome"),
    )
    jobs = milestones.filter(F.isnotnull("submission")).withColumn("outcome", outcome)
    errors = F.when(F.isnotnull("outcome"), F.coalesce("outcome.errors", F.array()))
    return jobs.select(
        "job_id",
        "submission.tenant",
        "submission.file_name",
        F.col("submission.event_at").alias("submitted_at"),
        "latest.status",
        F.col("latest.event_at").alias("updated_at"),
        "outcome.records_processed",
        "outcome.batches_loaded",
        "outcome.duration_seconds",
        F.array_size(errors).alias("n_errors"),
        errors.alias("errors"),
    )


def count_events(events: DataFrame) -> DataFrame:
    """Count each submitted job's distinct events from its submission onward, as ``n_events``."""
    pending_events = events.filter(F.col("status") == PENDING)
    submissions = pending_events.groupBy("job_id").agg(
        F.min(_event_sort_key()).alias("start")
    )
    valid_events = attach(events, submissions, ["job_id"], "inner").filter(
        _event_sort_key() >= F.col("start")
    )
    return valid_events.groupBy("job_id").agg(
        F.count_distinct("event_id").alias("n_events")
    )


def list_newest_first(
    jobs: DataFrame, tenant: str | None = None, status: str | None = None
) -> DataFrame:
    """List jobs newest first, optionally filtered by tenant and current status.

    Adds a 1-based row number as ``place``.
    """
    for col_name, filter_value in (("tenant", tenant), ("status", status)):
        if filter_value is not None:
            jobs = jobs.filter(F.col(col_name) == filter_value)
    return assign_row_numbers(jobs, [F.desc("submitted_at"), "job_id"], "place")[0]


def get_job_status(jobs: DataFrame, job_ids: DataFrame | str) -> DataFrame:
    """Return whether each requested job exists, along with its status and error reasons.

    ``job_ids`` is a single id or a DataFrame with a ``job_id`` column.
    """
    if isinstance(job_ids, str):
        jobs = jobs.filter(F.col("job_id") == job_ids)
        job_ids = create_local_df(
            jobs.sparkSession, [{"job_id": job_ids}], "job_id string"
        )
    requested_ids = job_ids.select("job_id").distinct()
    return requested_ids.join(jobs, "job_id", "left").select(
        "job_id",
        F.isnotnull("status").alias("is_found"),
        "status",
        "records_processed",
        F.col("errors.reason").alias("reasons"),
    )


def _event_sort_key(prefix: str = "") -> Column:
    """Build the sort key that orders a job's events chronologically."""
    return F.struct(*[prefix + name for name in _EVENT_ORDER])
