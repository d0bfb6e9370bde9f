"""Build and write per-file ingestion outcomes: findings, quality events and job results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.jobs.ledger import JobAttempt
from gaugeworks.jobs.messages import EVENT_COUNTS, build_quality_messages
from gaugeworks.lineage import checkpoint
from gaugeworks.metrics import write_with_metrics
from gaugeworks.operators.frames import union_all
from gaugeworks.quality import findings
from gaugeworks.quality.rules import QualityRules
from gaugeworks.schemas import PARSE, STORED, UNKNOWN_ID, UPLOAD
from gaugeworks.session import run_concurrently
from gaugeworks.store import tables

_JOB_COLUMNS = (
    "job_id",
    "upload_id",
    "arrival",
    "submitted_at",
    "tenant",
    "file_name",
    "layout",
)
# The finding for healthy rows with unknown ids is numbered after the eight quality checks.
_UNKNOWN_ID_RULE = 9


def build_jobs(
    channels: DataFrame, rejected_jobs: DataFrame | None = None
) -> DataFrame:
    """Build one job per file, setting ``problem`` and ``failure`` if conversion failed.

    No quality event is published for rejected jobs marked ``is_silent``.
    """
    files = channels.filter("is_lead").select(*_JOB_COLUMNS, "failure")
    jobs = files.withColumn("problem", F.when(F.isnotnull("failure"), PARSE))
    jobs = jobs.withColumn("is_silent", F.lit(False))
    return jobs if rejected_jobs is None else union_all([jobs, rejected_jobs])


def failure_findings() -> Column:
    """Return an array with the finding for a file's ``failure``, or an empty array if null."""
    finding = findings.build_finding(
        findings.PRECHECK_RULE_NO, PARSE, F.lit(0), F.col("failure")
    )
    return F.when(F.isnull("failure"), F.array()).otherwise(F.array(finding))


def write_outcomes(
    attempt: JobAttempt, labelled_df: DataFrame, rules: QualityRules
) -> tuple[DataFrame, int, int]:
    """Write the findings and the quality event for each job.

    Returns the job results, the job count and the total record count.
    """
    results, metrics = write_with_metrics(
        _build_job_results(attempt.jobs, labelled_df, rules),
        checkpoint,
        n_jobs=F.count("*"),
        n_records=F.sum("records_processed"),
        n_findings=F.sum(F.size("errors")),
    )

    def write_findings() -> None:
        batches = results.select("job_id", "file_name", F.inline("batches"))
        if metrics.n_findings:
            attempt.append(tables.FINDINGS, batches.select("*", F.inline("findings")))

    def publish_quality_events() -> None:
        publishable_results = results.filter(~F.col("is_silent").eqNullSafe(True))
        events = build_quality_messages(
            publishable_results.withColumnRenamed("file_name", "filename")
        )
        attempt.append(tables.QUALITY_EVENTS, events)

    run_concurrently(labelled_df.sparkSession, write_findings, publish_quality_events)
    return results, metrics.n_jobs, metrics.n_records


def _build_job_results(
    jobs: DataFrame, labelled_df: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return each job with its counts, its ``errors`` and the ``batches`` that have findings."""
    outcome = F.col("outcome")
    count_cols = (*EVENT_COUNTS, "records_loaded", "batches_loaded")
    unknown_id_finding = findings.aggregate_finding(
        _UNKNOWN_ID_RULE,
        UPLOAD,
        outcome == UNKNOWN_ID,
        "rows with ids not in the catalog",
    )
    batch_stats = labelled_df.groupBy(
        F.col("batch_id").alias("arrival"), "batch_month"
    ).agg(
        *findings.quality_event_aggregates(),
        F.count_if(outcome == STORED).alias("records_loaded"),
        F.bool_or(outcome == STORED).cast("long").alias("batches_loaded"),
        findings.batch_findings(rules, unknown_id_finding).alias("findings"),
    )
    batch_with_findings = F.when(
        F.size("findings") > 0, F.struct("batch_month", "findings")
    )
    file_stats = batch_stats.groupBy("arrival").agg(
        *[F.sum(name).alias(name) for name in count_cols],
        F.sort_array(F.collect_list(batch_with_findings)).alias("batches"),
    )
    # A failed file has no batches, so report its failure in a placeholder batch with a null month.
    null_month = F.lit(None).cast("date").alias("batch_month")
    placeholder_batches = F.array(
        F.struct(null_month, failure_findings().alias("findings"))
    )
    filled_counts = {name: F.zeroifnull(name) for name in count_cols}
    results = jobs.join(file_stats, "arrival", "left").withColumns(
        {**filled_counts, "batches": F.coalesce("batches", placeholder_batches)}
    )
    errors = findings.findings_to_errors(F.flatten("batches.findings"))
    return results.withColumn("errors", errors).withColumn(
        "status", findings.job_status()
    )
