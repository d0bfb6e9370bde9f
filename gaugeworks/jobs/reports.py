"""Operational reports on job performance, errors, reconciliation and duplicate uploads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.numbers import is_finite
from gaugeworks.functions.text import base_name
from gaugeworks.functions.times import seconds_between, utc_month
from gaugeworks.jobs.messages import NOTICE, QUALITY, filter_by_kind
from gaugeworks.lineage import checkpoint
from gaugeworks.operators.frames import union_all
from gaugeworks.operators.groups import SkewAwareGroups
from gaugeworks.operators.joins import attach
from gaugeworks.operators.quantiles import histogram, order_statistics, percentile_rank
from gaugeworks.schemas import DONE, FAILED

_LEADING_COUNT_PATTERN = r"\A(\d{1,12}) "


def summarize_turnaround(jobs: DataFrame) -> DataFrame:
    """Compute job counts, backlog, exact turnaround percentiles and throughput.

    Results are grouped by tenant and submission month.
    """
    group_cols = ["tenant", "month"]
    is_finished = F.col("status").isin(DONE, FAILED)
    duration = F.col("duration_seconds")
    has_throughput = (
        F.isnotnull("records_processed") & is_finite(duration) & (duration > 0)
    )
    job_metrics = checkpoint(
        jobs.select(
            "tenant",
            utc_month("submitted_at").alias("month"),
            "status",
            F.when(is_finished, seconds_between("submitted_at", "updated_at")).alias(
                "seconds"
            ),
            F.when(has_throughput, F.col("records_processed").cast("double")).alias(
                "records"
            ),
            F.when(has_throughput, duration).alias("duration"),
        )
    )
    monthly_stats = job_metrics.groupBy(*group_cols).agg(
        F.count("*").alias("n_jobs"),
        F.count_if(F.col("status") == DONE).alias("n_done"),
        F.count_if(F.col("status") == FAILED).alias("n_failed"),
        F.count_if(~is_finished).alias("n_open"),
        (F.sum("records") / F.sum("duration")).alias("records_per_second"),
    )
    ranks = {"p50_seconds": percentile_rank(50), "p95_seconds": percentile_rank(95)}
    percentiles = order_statistics(
        histogram(job_metrics, group_cols, "seconds"), group_cols, ranks
    )
    return attach(monthly_stats, percentiles, group_cols).select(
        *group_cols,
        "n_jobs",
        "n_done",
        "n_failed",
        "n_open",
        *ranks,
        "records_per_second",
    )


def summarize_errors(jobs: DataFrame) -> DataFrame:
    """Count errors by tenant, stage and kind (the reason without its leading count and details)."""
    errors = jobs.select(
        "job_id", "tenant", F.explode(F.array_compact("errors")).alias("error")
    )
    kind = F.substring_index(
        F.regexp_replace("error.reason", _LEADING_COUNT_PATTERN, ""), ":", 1
    )
    n_rows = F.regexp_substr("error.reason", F.lit(_LEADING_COUNT_PATTERN)).cast("long")
    return errors.groupBy("tenant", "error.stage", kind.alias("error_kind")).agg(
        F.count("*").alias("n_errors"),
        F.count_distinct("job_id").alias("n_jobs"),
        F.zeroifnull(F.sum(n_rows)).alias("n_rows"),
    )


def reconcile_jobs(uploads: DataFrame, messages: DataFrame) -> DataFrame:
    """Derive the ``state`` of every job referenced by an upload, a notice or a quality event."""
    files = uploads.select("job_id", F.isnotnull("content").alias("has_file"))
    job_messages = (
        filter_by_kind(messages, NOTICE, QUALITY)
        .select("job_id", "kind", "message_id")
        .distinct()
    )

    def count_messages(kind: str) -> Column:
        return F.count_if(F.col("kind") == kind)

    jobs = (
        union_all([files, job_messages])
        .groupBy("job_id")
        .agg(
            count_messages(NOTICE).alias("n_notices"),
            count_messages(QUALITY).alias("n_events"),
            (F.count_if("has_file") > 0).alias("has_file"),
        )
    )
    has_notice = F.col("n_notices") > 0
    state = (
        F.when(F.col("n_events") > 0, "finished")
        .when(has_notice & F.col("has_file"), "waiting")
        .when(has_notice, "file_missing")
        .when(F.col("has_file"), "unannounced")
        .otherwise("discarded")
    )
    return jobs.withColumn("state", state)


def find_duplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Find uploads that are byte-identical to an earlier upload from the same tenant.

    Files are compared by size and SHA-256 digest, so their content is read once and not shuffled.
    """
    files = uploads.select(
        "upload_id",
        "tenant",
        "file_name",
        F.octet_length("content").cast("long").alias("n_bytes"),
        F.unhex(F.sha2("content", 256)).alias("digest"),
    ).filter(F.isnotnull("tenant") & (F.col("n_bytes") > 0))
    content_groups = (
        SkewAwareGroups.of(
            checkpoint(files), ["tenant", "n_bytes", "digest"], ["upload_id"]
        )
        .with_position("copy_no")
        .with_aggregates(
            first_upload_id=F.min("upload_id"),
            first_name=F.min_by("file_name", "upload_id"),
        )
    )
    same_name = (F.col("file_name") == F.col("first_name")).alias("same_name")
    return content_groups.rows.filter(F.col("copy_no") > 1).select(
        "upload_id", "first_upload_id", "copy_no", "n_bytes", same_name
    )


def build_finding_count_events(jobs: DataFrame) -> DataFrame:
    """Build a quality event for each job with an outcome, counting findings instead of rows.

    Legacy consumers expect this format. A finding counts once for each of the keywords 'spike',
    'frozen' and 'duplicate' in its reason. The outlier count is the findings minus the keyword
    matches, and the healthy count is the records minus the findings. The five counts therefore
    sum to ``records_processed``, but the outlier and healthy counts can be negative.
    """

    def count_matches(keyword: str) -> Column:
        matching_reasons = F.filter(
            "errors.reason", lambda reason: F.lower(reason).contains(keyword)
        )
        return F.size(matching_reasons).cast("long")

    keyword_counts = {
        keyword: count_matches(keyword) for keyword in ("spike", "frozen", "duplicate")
    }
    n_processed = F.zeroifnull("records_processed")
    n_findings = F.col("n_errors").cast("long")
    return jobs.filter(F.isnotnull("errors")).select(
        "job_id",
        "tenant",
        base_name("file_name").alias("filename"),
        n_processed.alias("records_processed"),
        (n_processed - n_findings).alias("records_healthy"),
        (n_findings - sum(keyword_counts.values())).alias("records_outlier"),
        *[
            count.alias(f"records_{keyword}")
            for keyword, count in keyword_counts.items()
        ],
    )
