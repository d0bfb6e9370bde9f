"""Lookup, upsert and audit queries for a snapshot's catalog."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.catalog import audits, booking, placement, upserts
from gaugeworks.lineage import materialize
from gaugeworks.session import run_concurrently
from gaugeworks.snapshot import Snapshot
from gaugeworks.sources import layouts
from gaugeworks.sources.conversion import extract_channels, convert_to_cells
from gaugeworks.store import tables
from gaugeworks.store.warehouse import Warehouse

_NAMED_SENSOR_LAYOUTS = (*layouts.ONE_SENSOR, *layouts.MULTI_SENSOR)


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name-to-id lookup for assets, equipment and tags, with parent ids and labels."""
    return Snapshot(spark, data_dir).catalog.name_index()


def enrich_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each staged reading with its tag, equipment, asset and industry."""
    snapshot = Snapshot(spark, data_dir)
    readings = snapshot.table("staged_readings").select("batch_id", "row_seq", "tag_id")
    return snapshot.catalog.enrich(readings)


def resolve_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the asset and equipment that each file's readings are assigned to."""
    snapshot = Snapshot(spark, data_dir)
    request_columns = (
        "upload_id",
        "rule_id",
        "asset_name",
        "equipment_name",
        "equipment_code",
    )
    files = (
        _load_resolved_channels(snapshot, placement.FILE_CONTEXT_LAYOUTS)
        .select(*request_columns, "segment")
        .distinct()
    )
    return placement.with_matching_equipment(files, snapshot.table("equipment")).select(
        *request_columns,
        F.col("match.equipment_id").alias("stored_equipment_id"),
        F.col("match.asset_id").alias("stored_asset_id"),
    )


def resolve_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve uncatalogued sensors in prefixed files by name prefix and label them by suffix."""
    channels = _load_resolved_channels(Snapshot(spark, data_dir), layouts.PREFIXED)
    uncatalogued = channels.filter(F.col("claims") & F.isnull("stored_tag_id"))
    return uncatalogued.select(
        "tenant", "tag_name", "rule_id", "asset_name", "equipment_name", "signal_label"
    ).distinct()


def unknown_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag names in uploaded files that are missing from the catalog."""
    snapshot = Snapshot(spark, data_dir)
    return placement.find_uncatalogued_names(
        _load_channels(snapshot, _NAMED_SENSOR_LAYOUTS), snapshot.catalog
    )


def suspected_tag_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unknown tag names that are likely misspellings of catalog tags."""
    return audits.find_suspected_typos(
        unknown_tags(spark, data_dir), Snapshot(spark, data_dir).catalog
    )


def upsert_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get or create every asset referenced by a rule or a tenant's default."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = _create_warehouse_with_catalog(snapshot)
    tenants = snapshot.tenants
    join_keys = ["segment", "asset_name"]
    defaults = tenants.profiles.selectExpr("segment", "default_asset AS asset_name")
    requests = (
        upserts.build_rule_requests(tenants).select(*join_keys).unionByName(defaults)
    )
    created = upserts.ensure_assets(warehouse, requests).selectExpr(
        "asset_id", "true AS is_new"
    )
    assets = upserts.deduplicate_assets_by_name(warehouse.read(tables.ASSETS)).join(
        requests.distinct(), join_keys
    )
    return assets.join(created, "asset_id", "left").select(
        "segment",
        F.col("asset_name").alias("name"),
        F.when(F.isnull("is_new"), F.col("asset_id")).alias("stored_id"),
        "asset_id",
        "industry_id",
        "state",
    )


def upsert_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get or create each rule's equipment, and report whether it was stored, created or reused."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = _create_warehouse_with_catalog(snapshot)
    requests = upserts.build_rule_requests(snapshot.tenants)
    created = upserts.ensure_equipment(warehouse, requests)
    creator_rules = created.selectExpr("equipment_id", "priority AS creator_rule_id")
    catalog = warehouse.catalog
    creator_rule_id = F.col("creator_rule_id")
    action = F.when(creator_rule_id.isNull(), "stored").when(
        creator_rule_id == F.col("rule_id"), "created"
    )
    return (
        placement.with_matching_equipment(requests, catalog.equipment)
        .select("rule_id", "match.*")
        .join(creator_rules, "equipment_id", "left")
        .join(
            catalog.assets.selectExpr("asset_id", "name AS asset_name"),
            "asset_id",
            "left",
        )
        .select(
            "rule_id",
            action.otherwise("reused").alias("action"),
            F.when(creator_rule_id.isNull(), F.col("equipment_id")).alias("stored_id"),
            "creator_rule_id",
            "name",
            "code",
            "asset_name",
            "equipment_id",
        )
    )


def register_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the new tags found in uploaded files and return them from the updated catalog."""
    snapshot = Snapshot(spark, data_dir)
    channels, warehouse = run_concurrently(
        spark,
        lambda: _load_resolved_channels(snapshot, _NAMED_SENSOR_LAYOUTS),
        lambda: _create_warehouse_with_catalog(snapshot),
    )
    uncatalogued = channels.filter(F.isnull("stored_tag_id"))
    order_columns = {
        "arrival": F.col("upload_id"),
        "channel_id": F.monotonically_increasing_id(),
    }
    candidates = materialize(uncatalogued.withColumns(order_columns))
    next_ids = upserts.NextIds.of(warehouse)
    registered = booking.register_channels(
        warehouse, booking.with_tag_ids(candidates, next_ids), next_ids
    )
    tag_definitions = registered.filter(booking.is_tag_definition()).select(
        "tag_id", "upload_id", "equipment_name"
    )
    return tag_definitions.join(warehouse.read(tables.TAGS), "tag_id").select(
        "segment",
        "name",
        "upload_id",
        "description",
        "signal_label",
        "tag_type",
        "unit",
        "equipment_name",
        "tag_id",
    )


def asset_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each asset's equipment, tags, tags without readings and reading time range."""
    snapshot = Snapshot(spark, data_dir)
    return audits.build_asset_inventory(
        snapshot.catalog, snapshot.table("sensor_readings")
    )


def catalog_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tags with stored readings whose equipment or asset id differs from the catalog's."""
    snapshot = Snapshot(spark, data_dir)
    return audits.find_misassigned_tags(
        snapshot.catalog, snapshot.table("sensor_readings")
    )


def equipment_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group equipment records for the same machine, linked transitively by name or code."""
    return audits.group_equipment_by_identity(Snapshot(spark, data_dir).catalog)


def _load_channels(snapshot: Snapshot, included_layouts: Collection[str]) -> DataFrame:
    files = snapshot.admitted_files
    return extract_channels(convert_to_cells(files, included_layouts), files)


def _load_resolved_channels(
    snapshot: Snapshot, included_layouts: Collection[str]
) -> DataFrame:
    return placement.resolve_channels(
        _load_channels(snapshot, included_layouts), snapshot.tenants, snapshot.catalog
    )


def _create_warehouse_with_catalog(snapshot: Snapshot) -> Warehouse:
    """Create a warehouse with a full copy of the snapshot's catalog."""
    warehouse = snapshot.empty_warehouse()
    copy_tasks = [
        partial(warehouse.append, table, snapshot.table(table.name))
        for table in tables.CATALOG
    ]
    run_concurrently(snapshot.spark, *copy_tasks)
    return warehouse
