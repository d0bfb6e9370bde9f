"""Ingest a landing folder that has one subfolder per tenant."""

from __future__ import annotations

import time
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.lineage import materialize
from gaugeworks.metrics import compute_metrics, write_with_metrics
from gaugeworks.operators.numbering import assign_row_numbers
from gaugeworks.paths import path_exists, qualified_path
from gaugeworks.plans.ingest import IngestionResult, ingest, ingest_in_bounded_runs
from gaugeworks.quality.rules import QualityRules
from gaugeworks.sources import landing, tree
from gaugeworks.sources.admission import get_accepted_uploads, with_admission_status
from gaugeworks.store.tables import FOLDER_MARKS, JOB_RESULTS, LANDED_FILES
from gaugeworks.store.warehouse import Warehouse
from gaugeworks.tenants import Tenants

# Admission status of a file that is listed in a manifest but missing from the folder.
MISSING = "missing"


@dataclass(frozen=True)
class Discovery:
    """File discovery settings for a watched folder.

    A folder is no longer listed once it has been unchanged for ``quiet_time``. Overwriting a file
    in place does not modify its folder, so all folders are listed once per ``full_listing``.
    Set ``unlisted=False`` to ignore empty files and names that start with ``_`` or ``.``, which
    senders can then use for in-progress transfers.
    """

    unlisted: bool = True
    quiet_time: timedelta = timedelta(minutes=1)
    full_listing: timedelta = timedelta(days=1)


def ingest_folder(
    folder: str,
    tenants: Tenants,
    warehouse_path: str,
    environment: str = "dev",
    as_of: datetime | None = None,
    unlisted: bool = True,
    manifest: DataFrame | None = None,
) -> IngestionResult:
    """Ingest the files in a landing folder into the warehouse at ``warehouse_path``.

    If a ``manifest`` is given, use exactly the files in its ``path`` column without listing the
    folder. Otherwise, set ``unlisted=False`` to ignore empty files and names that start with
    ``_`` or ``.``.
    """
    started = time.monotonic()
    warehouse = Warehouse(tenants.profiles.sparkSession, warehouse_path, environment)
    if manifest is None:
        files = tree.list_tree(warehouse.spark, folder).files
        files = files if unlisted else landing.filter_visible_files(files)
    else:
        files = landing.resolve_manifest_files(manifest, folder)
    contents = landing.fetch(get_pending_files(files, tenants, warehouse), folder)
    return ingest(contents, tenants, warehouse, QualityRules(as_of), started=started)


def ingest_discovered_files(
    files: DataFrame,
    folder: str,
    tenants: Tenants,
    warehouse: Warehouse,
    rules: QualityRules,
) -> None:
    """Ingest files from listings or notifications in bounded runs, reading content per run."""
    pending = get_pending_files(files, tenants, warehouse).withColumn(
        "arrival", F.col("upload_id")
    )
    ingest_in_bounded_runs(
        pending, partial(landing.fetch, folder=folder), tenants, warehouse, rules
    )


def ingest_changes(
    folder: str,
    tenants: Tenants,
    warehouse: Warehouse,
    rules: QualityRules,
    discovery: Discovery = Discovery(),
) -> None:
    """Incrementally ingest a landing folder, listing only the subfolders that have changed.

    Folder markers are written after the files are processed, so a crash only causes a relisting.
    """
    period = _listing_period_key(folder, tenants, discovery)
    markers = None
    if path_exists(
        warehouse.spark, warehouse.path(f"{FOLDER_MARKS.name}/period={period}")
    ):
        by_folder = (
            warehouse.read(FOLDER_MARKS)
            .filter(F.col("period") == period)
            .groupBy("name")
        )
        markers = by_folder.agg(F.max_by("stamp", "marked_at").alias("stamp"))
    listing = tree.list_tree(warehouse.spark, folder, markers, discovery.quiet_time)
    if listing.n_files:
        files = (
            listing.files
            if discovery.unlisted
            else landing.filter_visible_files(listing.files)
        )
        ingest_discovered_files(files, folder, tenants, warehouse, rules)
    if listing.n_marks:
        marker_columns = {"marked_at": F.current_timestamp(), "period": F.lit(period)}
        warehouse.append(
            FOLDER_MARKS, listing.marks.withColumns(marker_columns).hint("rebalance")
        )


def get_pending_files(
    files: DataFrame, tenants: Tenants, warehouse: Warehouse
) -> DataFrame:
    """Log each new file's admission status and return the accepted files not yet completed.

    Rejected files are re-evaluated each time they are discovered.
    """
    oldest = F.unix_micros(F.min("submitted_at"))
    discovered, metrics = write_with_metrics(
        landing.extract_file_metadata(files), materialize, oldest=oldest
    )
    since = F.timestamp_micros(F.lit(metrics.oldest).cast("long"))

    def read_file_log() -> DataFrame:
        is_recent = (F.col("submitted_at") >= since) | F.isnull("submitted_at")
        return (
            warehouse.read(LANDED_FILES).filter(is_recent).select("job_id", "upload_id")
        )

    _log(
        warehouse,
        discovered.join(read_file_log(), "job_id", "left_anti"),
        tenants.profiles,
    )
    uploads = discovered.filter(F.isnotnull("size_bytes")).join(
        read_file_log(), "job_id"
    )
    pending = warehouse.missing_from(
        JOB_RESULTS, get_accepted_uploads(uploads, tenants.profiles)
    )
    return materialize(pending.select(*uploads.columns))


def _log(warehouse: Warehouse, new_files: DataFrame, profiles: DataFrame) -> None:
    """Record newly discovered files with their admission status and a stable upload id."""
    status = F.when(F.isnull("size_bytes"), MISSING).otherwise(F.col("verdict"))
    with_status = with_admission_status(new_files, profiles).withColumn(
        "verdict", status
    )
    numbered, count = assign_row_numbers(with_status, ["submitted_at", "name"], "place")
    if count:
        last_id = (
            compute_metrics(
                warehouse.read(LANDED_FILES), highest=F.max("upload_id")
            ).highest
            or 0
        )
        warehouse.append(
            LANDED_FILES, numbered.withColumn("upload_id", F.col("place") + last_id)
        )


def _listing_period_key(folder: str, tenants: Tenants, discovery: Discovery) -> str:
    """Return a key that scopes markers to a folder, admission config and full-listing interval."""
    folder_path = F.lit(qualified_path(tenants.profiles.sparkSession, folder))
    admission_config = F.bit_xor(F.xxhash64("tenant", "extensions")), F.lit(
        discovery.unlisted
    )
    metrics = compute_metrics(
        tenants.profiles, digest=F.xxhash64(folder_path, *admission_config)
    )
    return f"{time.time() // discovery.full_listing.total_seconds():.0f}-{metrics.digest % 2**64:x}"
