"""Queries that browse, export and maintain a snapshot's stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.catalog.merging import EquipmentMerge
from gaugeworks.lineage import new_checkpoint_path
from gaugeworks.quality.rules import parse_staged
from gaugeworks.snapshot import Snapshot
from gaugeworks.store import browse, corrections, exports, history, maintenance, tables
from gaugeworks.store.readings import restore_readings


def readings_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored readings within each sensor's staged time range."""
    snapshot = Snapshot(spark, data_dir)
    incoming = parse_staged(snapshot.table("staged_readings"))
    matched = history.scan_stored_ranges(snapshot.table("sensor_readings"), incoming)
    return matched.select("reading_id", "tag_id", "ts", "value", "quality")


def sharded_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store into a warehouse with four shards per month, and scan the staged ranges."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.empty_warehouse()
    segments = snapshot.table("sensor_tags")["tag_id", "segment"]
    restore_readings(
        warehouse, snapshot.table("sensor_readings").join(segments, "tag_id", "left"), 4
    )
    incoming = parse_staged(snapshot.table("staged_readings"))
    matched = history.scan_stored_ranges(warehouse.read(tables.READINGS), incoming)
    return matched.select(
        "reading_id", "segment", "month", "tag_id", "ts", "value", "quality"
    )


def paged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's pages, newest first, with their start and end cursors."""
    return browse.build_page_index(Snapshot(spark, data_dir).table("sensor_readings"))


def latest_equipment_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 readings for each piece of equipment."""
    snapshot = Snapshot(spark, data_dir)
    return browse.get_latest_per_equipment(
        snapshot.table("sensor_readings"), snapshot.table("sensor_tags")
    )


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the store deduplicated by sensor and timestamp, and return the remaining readings."""
    store = Snapshot(spark, data_dir).table("sensor_readings")
    return maintenance.compact(store, new_checkpoint_path(spark, "compacted"))


def revalidate_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the store with recomputed quality labels, and return the readings that changed."""
    snapshot = Snapshot(spark, data_dir)
    folder = new_checkpoint_path(spark, "relabelled")
    return maintenance.relabel(
        snapshot.table("sensor_readings"), snapshot.rules, folder
    )


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the store with late-arriving tenant corrections, and return the changed readings."""
    snapshot = Snapshot(spark, data_dir)
    folder = new_checkpoint_path(spark, "corrected")
    staged = snapshot.table("staged_readings")
    profiles = snapshot.table("tenant_profiles")
    updates = corrections.get_latest_corrections(staged, profiles, snapshot.rules)
    audit = snapshot.empty_warehouse()
    corrected = corrections.write_corrected_store(
        snapshot.table("sensor_readings"), updates, folder, audit
    )
    return corrected.join(audit.read(tables.CORRECTIONS), "reading_id").selectExpr(
        "reading_id",
        "tag_id",
        "ts",
        "old_value",
        "value AS new_value",
        "old_quality",
        "batch_id",
        "row_seq",
    )


def merge_and_rebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate equipment, remap stored ids from the catalog, and return changed readings."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.table("sensor_readings")
    remapped = EquipmentMerge.plan(snapshot.catalog).write(
        store, new_checkpoint_path(spark, "merged")
    )
    joined = remapped.alias("new").join(store.alias("old"), "reading_id")
    is_unchanged = F.expr(
        "new.equipment_id <=> old.equipment_id AND new.asset_id <=> old.asset_id"
    )
    id_exprs = [
        f"{side}.{name} AS {side}_{name}"
        for name in ("equipment_id", "asset_id")
        for side in ("old", "new")
    ]
    return joined.filter(~is_unchanged).selectExpr(
        "reading_id", "new.tag_id", *id_exprs
    )


def export_monthly_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export staged readings by job and month, then read back and summarize each partition."""
    snapshot = Snapshot(spark, data_dir)
    folder = new_checkpoint_path(spark, "monthly-csv")
    exports.write_monthly_csv(
        snapshot.table("staged_readings"), snapshot.table("sensor_tags"), folder
    )
    by_job_month = exports.read_monthly_csv(spark, folder).groupBy("job_id", "month")
    return by_job_month.agg(
        F.count("*").alias("n_rows"),
        F.count("value").alias("n_values"),
        F.count_if(F.col("signal_label") != "").alias("n_labelled"),
        F.count_distinct("tag_id").alias("n_tags"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def export_bounded_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store as CSV chunks of at most 50,000 rows, then read back and summarize each."""
    snapshot = Snapshot(spark, data_dir)
    folder = new_checkpoint_path(spark, "chunks")
    exports.write_chunks(
        snapshot.table("sensor_readings"), snapshot.table("sensor_tags"), folder
    )
    by_chunk = exports.read_chunk_files(spark, folder).groupBy("segment", "chunk_no")
    return by_chunk.agg(
        F.count("*").alias("n_rows"),
        F.min("reading_id").alias("first_reading_id"),
        F.max("reading_id").alias("last_reading_id"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
