"""File ingestion pipeline: admit, convert, register, validate, load and report."""

from __future__ import annotations

import time
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.catalog.booking import (
    register_channels,
    has_loadable_readings,
    with_tag_ids,
)
from gaugeworks.catalog.lookups import Catalog
from gaugeworks.catalog.placement import is_unresolved, resolve_channels
from gaugeworks.catalog.upserts import NextIds
from gaugeworks.functions.times import utc_midnight, utc_month_start
from gaugeworks.jobs.ledger import JobAttempt
from gaugeworks.jobs.outcomes import build_jobs, write_outcomes
from gaugeworks.lineage import materialize, temporary_tables
from gaugeworks.metrics import Metrics, materialize_with_count, write_with_metrics
from gaugeworks.operators.frames import conform_to_schema, create_empty_df, union_all
from gaugeworks.operators.ranges import split_ranges_by_weight
from gaugeworks.plans.steps import CHANNEL_KEY, run_steps
from gaugeworks.quality.rules import SERIES_KEY, QualityRules, is_healthy
from gaugeworks.quality.validation import (
    flag_and_group_by_key,
    label_flagged_readings,
    with_batch_quality,
)
from gaugeworks.schemas import STORED, UNHEALTHY, UNKNOWN_ID
from gaugeworks.session import run_concurrently
from gaugeworks.sources import layouts
from gaugeworks.sources.admission import get_accepted_uploads
from gaugeworks.sources.conversion import (
    UploadContents,
    extract_channels,
    convert_to_cells,
)
from gaugeworks.sources.layouts import has_layout
from gaugeworks.store import tables
from gaugeworks.store.history import TimeCoverage
from gaugeworks.store.readings import build_outcome_metrics, route_readings
from gaugeworks.store.warehouse import Warehouse
from gaugeworks.tenants import Tenants

MAX_RUN_BYTES_SETTING = "spark.gaugeworks.maxRunBytes"
DEFAULT_MAX_RUN_BYTES = 256 * 2**30

# A file's readings are in column-major order, so ``row_seq`` packs the column number into the
# high bits and the line number into the low bits.
_LINES_PER_COLUMN = 2**32

# A reading's file position, ids, validation result, and the names its file supplied or requested.
LABELLED_READINGS_SCHEMA = """
    job_id string, upload_id long, line_no long, col_no int, ts timestamp, value double,
    asset_id long, equipment_id long, tag_id long, quality string, outcome string,
    tag_name string, stored_tag_id long, equipment_name string, asset_name string,
    has_label boolean, signal_label string, tenant string
"""


@dataclass(frozen=True)
class IngestionResult:
    """The labelled readings and job results of one run, excluding previously completed files."""

    readings: DataFrame
    results: DataFrame


def ingest(
    uploads: DataFrame | UploadContents,
    tenants: Tenants,
    warehouse: Warehouse,
    rules: QualityRules,
    *,
    arrival: str = "upload_id",
    only: Collection[str] = layouts.ALL,
    rejected: DataFrame | None = None,
    started: float | None = None,
) -> IngestionResult:
    """Ingest uploads for any tenants and layouts, as if sequentially in ``arrival`` order.

    Healthy readings are stored and the rest are quarantined. Each file gets findings, a quality
    event and a result; a failed file does not affect the others. Completed files are skipped, so
    reruns are idempotent, even after a crash.

    ``only`` restricts the run to the given layouts. ``rejected`` lists additional jobs to mark as
    failed, each with its ``problem`` and a ``failure`` message. ``started`` is the monotonic time
    at which the caller began fetching the files.
    """
    spark, started = warehouse.spark, started or time.monotonic()
    contents = (
        uploads if isinstance(uploads, UploadContents) else UploadContents(uploads)
    )
    accepted = get_accepted_uploads(
        contents.uploads.withColumn("arrival", F.col(arrival)), tenants.profiles
    )
    pending = warehouse.missing_from(tables.JOB_RESULTS, accepted)
    converted = convert_to_cells(pending, only, contents.split, tenants.date_formats)
    (cells, n_cells), next_ids = run_concurrently(
        spark, lambda: materialize_with_count(converted), lambda: NextIds.of(warehouse)
    )
    if not n_cells and (rejected is None or rejected.isEmpty()):
        empty_results = create_empty_df(spark, tables.JOB_RESULTS.schema)
        return IngestionResult(
            create_empty_df(spark, LABELLED_READINGS_SCHEMA), empty_results
        )

    catalog = warehouse.catalog
    lacks_rule = F.col("claims") & is_unresolved()
    channels = extract_channels(
        cells, accepted, "job_id", "arrival", "submitted_at", "file_name"
    )
    checked = catalog.with_id_check(resolve_channels(channels, tenants, catalog))
    numbered = checked.withColumn("channel_id", F.monotonically_increasing_id())
    resolved, resolution_metrics = write_with_metrics(
        numbered, materialize, n_unplaced=F.count_if(lacks_rule)
    )
    attempt, tagged = run_concurrently(
        spark,
        lambda: JobAttempt.start(warehouse, build_jobs(resolved, rejected), started),
        lambda: materialize(with_tag_ids(resolved, next_ids)),
    )

    def register() -> DataFrame:
        if resolution_metrics.n_unplaced:
            attempt.append(tables.UNPLACED_TAGS, resolved.filter(lacks_rule))
        return register_channels(warehouse, tagged, next_ids)

    def validate() -> tuple[DataFrame, Metrics]:
        sensors = tagged.filter(has_loadable_readings())
        transformed, spans = _apply_tenant_steps(
            cells.filter("kept"), sensors, tenants, catalog
        )
        return _validate(
            _cells_to_readings(transformed),
            TimeCoverage.of_spans(spans),
            sensors,
            attempt,
            rules,
        )

    # Validation needs only the tag ids, so the rest of the catalog is updated concurrently.
    registered, (labelled, outcome_metrics) = run_concurrently(
        spark, register, validate
    )
    readings = _with_channel_metadata(labelled, registered)
    reports, _ = run_concurrently(
        spark,
        lambda: write_outcomes(attempt, labelled, rules),
        lambda: route_readings(warehouse, readings, outcome_metrics, attempt.is_retry),
    )
    return IngestionResult(
        conform_to_schema(readings, LABELLED_READINGS_SCHEMA), attempt.finish(*reports)
    )


def ingest_in_bounded_runs(
    files: DataFrame,
    fetch: Callable[[DataFrame], DataFrame | UploadContents],
    tenants: Tenants,
    warehouse: Warehouse,
    rules: QualityRules,
    rejected: DataFrame | None = None,
) -> None:
    """Ingest a backlog in runs of bounded size, ordered by the ``arrival`` column.

    ``fetch`` loads the content of a run's accepted files. Files are never split across runs. Each
    run records its results and drops its intermediate tables before the next one starts.
    """
    spark = warehouse.spark
    files = get_accepted_uploads(files, tenants.profiles).select(*files.columns)
    jobs = files if rejected is None else union_all([files, rejected])
    max_bytes = int(spark.conf.get(MAX_RUN_BYTES_SETTING, str(DEFAULT_MAX_RUN_BYTES)))
    for arrival_range in split_ranges_by_weight(
        jobs, "arrival", "size_bytes", max_bytes
    ):
        started = time.monotonic()
        is_in_run = F.col("arrival").between(*arrival_range)
        run_rejected = None if rejected is None else rejected.filter(is_in_run)
        with temporary_tables(spark):
            uploads = fetch(files.filter(is_in_run))
            ingest(
                uploads,
                tenants,
                warehouse,
                rules,
                arrival="arrival",
                rejected=run_rejected,
                started=started,
            )


def _apply_tenant_steps(
    cells: DataFrame, sensors: DataFrame, tenants: Tenants, catalog: Catalog
) -> tuple[DataFrame, DataFrame]:
    """Apply tenant steps to the retained cells; return the resulting cells and their time spans."""
    if not tenants.steps:
        return cells, _monthly_channel_spans(sensors)
    transformed = run_steps(tenants.steps, cells, sensors, catalog)
    updated_stats = transformed.groupBy(*CHANNEL_KEY, "tag_id").agg(
        F.count("*").alias("n_kept"),
        F.collect_set(utc_month_start("ts")).alias("months"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    has_step = F.col("tenant").isin(*tenants.steps)
    unchanged = cells.join(sensors.filter(has_step), list(CHANNEL_KEY), "left_anti")
    spans = _monthly_channel_spans(
        union_all([sensors.filter(~has_step), updated_stats])
    )
    return union_all([unchanged, transformed]), spans


def _cells_to_readings(cells: DataFrame) -> DataFrame:
    """Convert retained cells to narrow readings, batched by file and month or by logger dump."""
    return cells.select(
        *CHANNEL_KEY,
        F.when(~has_layout(layouts.LOGGER), utc_month_start("ts")).alias("batch_month"),
        (F.col("col_no") * _LINES_PER_COLUMN + F.col("line_no")).alias("row_seq"),
        "ts",
        "value",
        F.col("junk_text").alias("value_text"),
        "signal_label",
    )


def _monthly_channel_spans(sensors: DataFrame) -> DataFrame:
    """Return time bounds and an upper bound on the row count for each channel and month."""
    next_month = utc_midnight(F.add_months("month", 1))
    return sensors.withColumn("month", F.explode_outer("months")).select(
        "tag_id",
        F.greatest("first_ts", utc_midnight("month")).alias("first"),
        F.least("last_ts", F.timestamp_micros(F.unix_micros(next_month) - 1)).alias(
            "last"
        ),
        F.col("n_kept").alias("n_rows"),
    )


def _validate(
    readings: DataFrame,
    coverage: TimeCoverage,
    sensors: DataFrame,
    attempt: JobAttempt,
    rules: QualityRules,
) -> tuple[DataFrame, Metrics]:
    """Label the readings and count their outcomes."""

    def with_sensor_metadata(df: DataFrame) -> DataFrame:
        ids_known = (F.col("ids_known") | ~has_layout(layouts.RESOLVED)).alias(
            "ids_known"
        )
        sensor_columns = (
            "channel_id",
            F.col("arrival").alias("batch_id"),
            "tag_id",
            ids_known,
        )
        return df.join(
            sensors.select(*CHANNEL_KEY, *sensor_columns), list(CHANNEL_KEY)
        ).drop(*CHANNEL_KEY)

    history = attempt.warehouse.read_near(tables.READINGS, coverage)
    if attempt.is_retry:
        # Exclude rows stored by the interrupted attempt so the retry does not flag them as duplicates.
        retried_jobs = attempt.jobs.selectExpr("job_id", "upload_id AS source_id")
        history = history.join(retried_jobs, retried_jobs.columns, "left_anti")
    series_key = (*SERIES_KEY, "batch_month")
    has_known_ids = F.col("ids_known")
    flagged = flag_and_group_by_key(
        readings,
        rules,
        "ts",
        series_key,
        has_known_ids,
        with_sensor_metadata,
        coverage.most_rows,
    )
    outcome = (
        F.when(~is_healthy(), UNHEALTHY)
        .when(has_known_ids, STORED)
        .otherwise(UNKNOWN_ID)
    )
    labelled = label_flagged_readings(flagged, history).withColumn("outcome", outcome)
    return write_with_metrics(
        with_batch_quality(labelled, has_known_ids),
        materialize,
        **build_outcome_metrics(),
    )


def _with_channel_metadata(labelled: DataFrame, channels: DataFrame) -> DataFrame:
    """Join each reading to its channel's source file, ids, and supplied or requested names."""
    channel_metadata = channels.selectExpr(
        "channel_id",
        "upload_id",
        "upload_id AS source_id",
        "job_id",
        "tenant",
        "segment",
        "asset_id",
        "equipment_id",
        "stored_tag_id",
        "asset_name",
        "equipment_name",
        "tag_name",
        "has_label",
    )
    return labelled.join(channel_metadata, "channel_id", "left").selectExpr(
        "*",
        "row_seq AS source_row",
        f"row_seq % {_LINES_PER_COLUMN} AS line_no",
        f"int(row_seq div {_LINES_PER_COLUMN}) AS col_no",
    )
