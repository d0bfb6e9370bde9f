"""Streaming file ingestion. Each micro-batch is processed in bounded batch runs."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugeworks.functions.text import base_name
from gaugeworks.jobs import messages
from gaugeworks.lineage import materialize
from gaugeworks.operators.ranges import in_ranges, compute_covering_ranges
from gaugeworks.plans.folders import (
    MISSING,
    Discovery,
    ingest_changes,
    ingest_discovered_files,
)
from gaugeworks.plans.ingest import ingest_in_bounded_runs
from gaugeworks.quality.rules import QualityRules
from gaugeworks.sources import landing, spool, tree
from gaugeworks.sources.admission import ACCEPTED, with_admission_status
from gaugeworks.store import tables
from gaugeworks.store.warehouse import Warehouse
from gaugeworks.streaming.sinks import for_each_micro_batch
from gaugeworks.tenants import Tenants

REFUSED = "refused"


def ingest_upload_stream(
    uploads: DataFrame, tenants: Tenants, warehouse: Warehouse, rules: QualityRules
) -> DataStreamWriter:
    """Ingest a stream of upload rows that arrive in ``upload_id`` order."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Materialize so that steps that only need file names do not read the file content.
        files = materialize(batch_df.withColumn("arrival", F.col("upload_id")))
        ingest_in_bounded_runs(files, _rebalance_uploads, tenants, warehouse, rules)

    return for_each_micro_batch(uploads, warehouse, "uploads", process_batch)


def watch_folder(
    folder: str,
    tenants: Tenants,
    warehouse: Warehouse,
    rules: QualityRules,
    discovery: Discovery = Discovery(),
) -> DataStreamWriter:
    """Ingest the files that appear in a landing folder with one sub-folder per tenant.

    Spark's file source would list everything on every trigger and ignore some files. Here each
    trigger lists only changed folders, and every file gets the same verdict as in a batch run.
    """

    def poll_folder(*_: object) -> None:
        ingest_changes(folder, tenants, warehouse, rules, discovery)

    ticks = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return for_each_micro_batch(ticks, warehouse, "landing_ticks", poll_folder)


def watch_manifest(
    manifest: DataFrame,
    folder: str,
    tenants: Tenants,
    warehouse: Warehouse,
    rules: QualityRules,
) -> DataStreamWriter:
    """Ingest each ``path`` in a manifest stream from a landing folder, without listing the folder.

    This suits object stores, where event notifications can populate the manifest. Duplicate
    entries are allowed. A file that does not exist is logged as missing and is retried if it
    appears in the manifest again.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        ingest_discovered_files(
            landing.resolve_manifest_files(batch_df, folder),
            folder,
            tenants,
            warehouse,
            rules,
        )

    return for_each_micro_batch(manifest, warehouse, "manifest", process_batch)


def ingest_notice_stream(
    queue: DataFrame,
    read_uploads: Callable[[], DataFrame],
    tenants: Tenants,
    warehouse: Warehouse,
    rules: QualityRules,
) -> DataStreamWriter:
    """Ingest the upload row for each notice in a message stream, in notice order.

    ``read_uploads`` is called for each micro-batch, so it picks up newly landed files. Only the
    first notice per job is processed. A job whose file is missing or refused is marked as failed,
    and invalid messages go to the ``BAD_MESSAGES`` dead-letter table.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        notices = _get_pending_notices(batch_df, warehouse)
        uploads = read_uploads()
        upload = F.struct(
            "upload_id", "submitted_at", "tenant", "file_name", "size_bytes"
        )
        matched = uploads.select("job_id", upload.alias("upload")).join(
            notices, "job_id"
        )
        first_uploads = matched.groupBy("job_id", "arrival").agg(
            F.min("upload").alias("upload")
        )
        files = materialize(first_uploads.select("job_id", "arrival", "upload.*"))

        def fetch_content(run_files: DataFrame) -> DataFrame:
            return _rebalance_uploads(with_uploaded_content(run_files, uploads))

        rejected = _get_rejected_jobs(notices, files, tenants)
        ingest_in_bounded_runs(
            files, fetch_content, tenants, warehouse, rules, rejected
        )

    return for_each_micro_batch(queue, warehouse, "notices", process_batch)


def ingest_spool_stream(
    queue: DataFrame,
    root: str,
    tenants: Tenants,
    warehouse: Warehouse,
    rules: QualityRules,
) -> DataStreamWriter:
    """Like :func:`ingest_notice_stream`, but read each notice's ``file_path`` under ``root``.

    The file is attributed to the notice's tenant. A path outside the job's own spool folder is
    treated as missing, so a notice cannot access other files. Quality events are emitted only for
    files that were opened.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        notices = _get_pending_notices(batch_df, warehouse)
        path = F.col("notice.file_path")
        is_in_job_spool = (
            path == spool.spool_path("job_id", "notice.file_path")
        ) & spool.is_valid_path(path)
        valid_notices = notices.filter(is_in_job_spool).withColumn("name", path)
        existing_files = valid_notices.join(
            tree.stat_files(valid_notices, root), "name"
        ).select(
            "job_id",
            "arrival",
            "name",
            "notice.tenant",
            F.col("arrival").alias("upload_id"),
            F.col("notice.published_at").alias("submitted_at"),
            base_name("name").alias("file_name"),
            F.col("length").alias("size_bytes"),
        )
        files = materialize(existing_files)
        fetch_content = partial(landing.fetch, folder=root)
        rejected = _get_rejected_jobs(notices, files, tenants).withColumn(
            "is_silent", F.lit(True)
        )
        ingest_in_bounded_runs(
            files, fetch_content, tenants, warehouse, rules, rejected
        )

    return for_each_micro_batch(queue, warehouse, "spool", process_batch)


def with_uploaded_content(files: DataFrame, uploads: DataFrame) -> DataFrame:
    """Join upload ``content`` onto ``files``, skipping row groups with no matching upload id."""
    candidates = uploads.filter(
        in_ranges("upload_id", compute_covering_ranges(files, "upload_id"))
    )
    return candidates.select("upload_id", "content").join(files, "upload_id")


def _rebalance_uploads(uploads: DataFrame) -> DataFrame:
    """Rebalance a run's uploads, which often span too few Parquet files to parse on all cores."""
    return materialize(uploads.hint("rebalance", "upload_id"))


def _get_pending_notices(batch_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return each unfinished job's first ``notice`` and its ``arrival``. Log invalid messages."""
    decoded = materialize(messages.decode(batch_df.distinct()))
    warehouse.append_missing(
        tables.BAD_MESSAGES, decoded.filter(F.col("kind") == messages.BAD)
    )
    notice = F.struct("message_id", "published_at", "tenant", "filename", "file_path")
    notices_by_job = decoded.filter(F.col("kind") == messages.NOTICE).groupBy("job_id")
    first_notices = notices_by_job.agg(
        F.min("message_id").alias("arrival"), F.min(notice).alias("notice")
    )
    return materialize(
        warehouse.missing_from(tables.JOB_RESULTS, first_notices, ["job_id"])
    )


def _get_rejected_jobs(
    notices: DataFrame, files: DataFrame, tenants: Tenants
) -> DataFrame:
    """Return the jobs in ``notices`` whose file is missing or failed admission."""
    jobs = notices.join(
        with_admission_status(files, tenants.profiles).drop("arrival"), "job_id", "left"
    )
    failure = F.coalesce(
        F.concat(F.lit("File refused: "), "verdict"), F.lit("File not found")
    )
    rejected = jobs.filter(~F.col("verdict").eqNullSafe(ACCEPTED)).select(
        "job_id",
        "upload_id",
        "arrival",
        F.coalesce("submitted_at", "notice.published_at").alias("submitted_at"),
        F.coalesce("tenant", "notice.tenant").alias("tenant"),
        F.coalesce("file_name", "notice.filename").alias("file_name"),
        F.when(F.isnull("verdict"), MISSING).otherwise(REFUSED).alias("problem"),
        failure.alias("failure"),
    )
    return materialize(rejected)
