"""Queries that ingest and load a snapshot's files, chunks and staged readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.catalog.lookups import ID_COLUMNS
from gaugeworks.functions.times import utc_month
from gaugeworks.lineage import new_checkpoint_path
from gaugeworks.operators.bloom import bloom_prefilter
from gaugeworks.operators.frames import union_all
from gaugeworks.plans.bulk_load import load_chunks, merge_chunks
from gaugeworks.plans.consolidation import consolidate
from gaugeworks.plans.ingest import IngestionResult, ingest
from gaugeworks.plans.release import release_unknown_ids
from gaugeworks.plans.restore import load_chunk_files
from gaugeworks.plans.staged_load import load_staged
from gaugeworks.plans.withdrawal import REMOVED, RESTORED, withdraw
from gaugeworks.quality.findings import build_alerts
from gaugeworks.quality.queries import quality_events
from gaugeworks.schemas import PARSE, STORED
from gaugeworks.session import run_concurrently
from gaugeworks.snapshot import Snapshot
from gaugeworks.sources import layouts
from gaugeworks.store import tables
from gaugeworks.store.exports import write_chunks
from gaugeworks.streaming.replay import split_in_two

_READING_COLUMNS = ("ts", "value", "quality")
_SENSOR_COLUMNS = ("tag_name", "stored_tag_id", "equipment_name")


def ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all tenants' files of every format in one run and return each file's result."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.new_warehouse()
    ingest(snapshot.table("uploads"), snapshot.tenants, warehouse, snapshot.rules)
    return warehouse.read(tables.JOB_RESULTS).select(
        "upload_id",
        "job_id",
        "tenant",
        "layout",
        F.col("problem").eqNullSafe(PARSE).alias("parse_failed"),
        "records_processed",
        "records_loaded",
        "batches_loaded",
        "status",
    )


def ingest_resolved_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files whose rows include catalog ids and return their labelled readings."""
    snapshot = Snapshot(spark, data_dir)
    readings = _ingest(snapshot, layouts.RESOLVED).readings
    labels = snapshot.table("sensor_tags").selectExpr(
        "tag_id", "signal_label AS catalog_label"
    )
    label = F.when(F.col("has_label"), F.col("signal_label")).otherwise(
        F.col("catalog_label")
    )
    return readings.join(labels, "tag_id", "left").select(
        "upload_id",
        "line_no",
        "ts",
        "value",
        "asset_id",
        "equipment_id",
        "tag_id",
        label.alias("signal_label"),
        "quality",
    )


def ingest_single_tag_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest single-sensor CSV exports and return their labelled readings."""
    readings = _ingest(Snapshot(spark, data_dir), layouts.SINGLE_TAG).readings
    return readings.select("upload_id", "line_no", *_SENSOR_COLUMNS, *_READING_COLUMNS)


def ingest_wide_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV exports with one column per sensor and return their labelled readings."""
    readings = _ingest(Snapshot(spark, data_dir), layouts.WIDE).readings
    return readings.select(
        "upload_id", "line_no", "col_no", *_SENSOR_COLUMNS, *_READING_COLUMNS
    )


def ingest_prefixed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV exports that cover multiple machines and return their labelled readings."""
    snapshot = Snapshot(spark, data_dir)
    readings = _ingest(snapshot, *layouts.PREFIXED).readings
    hierarchy = snapshot.catalog.hierarchy().selectExpr(
        "tag_id AS stored_tag_id", "equipment_name AS home", "asset_name AS home_asset"
    )
    return readings.join(hierarchy, "stored_tag_id", "left").select(
        "upload_id",
        "line_no",
        "col_no",
        "tag_name",
        "stored_tag_id",
        F.coalesce("home", "equipment_name").alias("equipment_name"),
        F.coalesce("home_asset", "asset_name").alias("asset_name"),
        *_READING_COLUMNS,
    )


def ingest_xlsx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest single-sensor workbooks and return their labelled readings."""
    readings = _ingest(Snapshot(spark, data_dir), layouts.WORKBOOK).readings
    return readings.select(
        "upload_id",
        F.col("line_no").alias("row_no"),
        *_SENSOR_COLUMNS,
        *_READING_COLUMNS,
    )


def ingest_logger_txt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest data-logger dumps and return their labelled readings."""
    readings = _ingest(Snapshot(spark, data_dir), layouts.LOGGER).readings
    return readings.select("upload_id", "line_no", *_SENSOR_COLUMNS, *_READING_COLUMNS)


def store_healthy_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route staged readings to the store or quarantine and return the rows written to each."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.new_warehouse()
    load_staged(
        snapshot.table("staged_readings"),
        snapshot.table("tenant_profiles"),
        warehouse,
        snapshot.rules,
    )
    stored = warehouse.written(tables.READINGS).withColumn("outcome", F.lit(STORED))
    quarantined = warehouse.written(tables.QUARANTINE).withColumn(
        "month", utc_month("ts")
    )
    return union_all([stored, quarantined]).select(
        F.col("source_id").alias("batch_id"),
        F.col("source_row").alias("row_seq"),
        "outcome",
        "quality",
        "segment",
        "month",
        "tag_id",
        "ts",
        "value",
    )


def release_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged readings, then release those quarantined only for unknown catalog ids."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.new_warehouse()
    load_staged(
        snapshot.table("staged_readings"),
        snapshot.table("tenant_profiles"),
        warehouse,
        snapshot.rules,
    )
    return release_unknown_ids(warehouse).selectExpr(
        "tag_id",
        "ts",
        "value",
        "asset_id",
        "equipment_id",
        "source_id AS batch_id",
        "source_row AS row_seq",
    )


def withdraw_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged readings, withdraw jobs with alerts, and return the removed and restored rows."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.new_warehouse()
    profiles = snapshot.table("tenant_profiles")
    _, events = run_concurrently(
        spark,
        lambda: load_staged(
            snapshot.table("staged_readings"), profiles, warehouse, snapshot.rules
        ),
        lambda: quality_events(spark, data_dir),
    )
    audit = withdraw(warehouse, build_alerts(events, profiles))
    join_keys = list(tables.QUARANTINE.key)
    restored_keys = audit.filter(F.col("change") == RESTORED).select(
        *join_keys, "change"
    )
    candidates = warehouse.written(
        tables.READINGS, lambda df: bloom_prefilter(df, restored_keys, join_keys)
    )
    restored = candidates.join(restored_keys, join_keys)
    return union_all([audit.filter(F.col("change") == REMOVED), restored]).selectExpr(
        "source_id AS batch_id",
        "source_row AS row_seq",
        *("job_id", "change", "segment", "tag_id", "ts", "value"),
    )


def consolidate_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the catalog and store to a sorted, sharded warehouse and summarize each month."""
    snapshot = Snapshot(spark, data_dir)
    target = snapshot.empty_warehouse()
    consolidate(snapshot.new_warehouse(), target)
    by_partition = target.read(tables.READINGS).groupBy("segment", "month")
    return by_partition.agg(
        F.count("*").alias("n_readings"),
        F.count_distinct("tag_id").alias("n_tags"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.bit_xor("reading_id").alias("id_checksum"),
    )


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the CSV chunks and return each chunk's load result."""
    snapshot = Snapshot(spark, data_dir)
    requests = snapshot.table("load_requests")
    profiles = snapshot.table("tenant_profiles")
    return load_chunks(requests, profiles, snapshot.new_warehouse())


def load_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the CSV chunks and return every error that caused a chunk to be rejected."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.new_warehouse()
    load_chunks(
        snapshot.table("load_requests"), snapshot.table("tenant_profiles"), warehouse
    )
    return warehouse.read(tables.LOAD_REJECTIONS)


def load_chunk_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store as CSV chunks, restore them to an empty store, and return its readings."""
    snapshot = Snapshot(spark, data_dir)
    folder = new_checkpoint_path(spark, "chunks")
    write_chunks(
        snapshot.table("sensor_readings"), snapshot.table("sensor_tags"), folder
    )
    target = snapshot.empty_warehouse().inheriting(
        {t: snapshot.table(t.name) for t in tables.CATALOG}
    )
    load_chunk_files(folder, target)
    restored = target.read(tables.READINGS)
    return restored.select(
        "reading_id", "segment", "month", "ts", "value", *ID_COLUMNS, "quality"
    )


def resume_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the CSV chunks with a simulated restart halfway and return the inserted readings."""
    snapshot = Snapshot(spark, data_dir)
    requests = snapshot.table("load_requests")
    profiles = snapshot.table("tenant_profiles")
    warehouse = snapshot.new_warehouse()
    first_half, _ = split_in_two(requests, "request_id")
    merge_chunks(first_half, profiles, warehouse)
    merge_chunks(requests, profiles, warehouse)
    return warehouse.written(tables.READINGS).selectExpr(
        "tag_id",
        "ts",
        "value",
        "asset_id",
        "equipment_id",
        "quality",
        "source_id AS request_id",
    )


def _ingest(snapshot: Snapshot, *layout_names: str) -> IngestionResult:
    return ingest(
        snapshot.table("uploads"),
        snapshot.tenants,
        snapshot.new_warehouse(),
        snapshot.rules,
        only=layout_names,
    )
