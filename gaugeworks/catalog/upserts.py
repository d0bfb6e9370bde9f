"""Idempotent get-or-create operations for the catalog. Existing entries are never modified."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.catalog.lookups import ID_COLUMNS
from gaugeworks.catalog.placement import with_matching_equipment
from gaugeworks.metrics import materialize_with_count, compute_metrics
from gaugeworks.operators.frames import create_local_df, union_all
from gaugeworks.operators.joins import attach
from gaugeworks.operators.matching import match_by_priority_with_count
from gaugeworks.session import run_concurrently
from gaugeworks.store.tables import ASSETS, CATALOG, EQUIPMENT, INDUSTRIES
from gaugeworks.store.warehouse import Warehouse
from gaugeworks.tenants import Tenants

# Default industry and state for automatically created assets.
DEFAULT_INDUSTRY = {"industry_id": 1, "name": "Energy"}
NEW_ASSET_STATE = "ACTIVE"

# Generated ids start far above manually assigned ones, so that an unknown id in an uploaded file
# does not collide with an entry registered later.
MIN_GENERATED_ID = 2**50


@dataclass(frozen=True)
class NextIds:
    """The next available asset, equipment and tag ids, valid for one append per catalog table."""

    asset_id: int
    equipment_id: int
    tag_id: int
    has_default_industry: bool

    @classmethod
    def of(cls, warehouse: Warehouse) -> NextIds:
        """Compute the next available ids for the whole catalog in a single Spark job."""
        ids = union_all(warehouse.read(table).select(*table.key) for table in CATALOG)
        next_id_exprs = {
            name: F.greatest(F.max(name) + 1, F.lit(MIN_GENERATED_ID))
            for name in ID_COLUMNS
        }
        has_default = (
            F.count_if(F.col("industry_id") == DEFAULT_INDUSTRY["industry_id"]) > 0
        )
        return cls(
            **vars(
                compute_metrics(ids, **next_id_exprs, has_default_industry=has_default)
            )
        )


def build_rule_requests(tenants: Tenants) -> DataFrame:
    """Build one request per context rule, in its tenant's segment, with its id as ``priority``."""
    rules = tenants.context_rules.join(
        tenants.profiles.select("tenant", "segment"), "tenant"
    )
    return rules.withColumns(
        {
            "equipment_code": F.coalesce("equipment_code", "equipment_name"),
            "priority": F.col("rule_id"),
        }
    )


def deduplicate_assets_by_name(assets: DataFrame) -> DataFrame:
    """Return the asset with the lowest id for each ``(segment, asset_name)``."""
    assets_by_name = assets.groupBy("segment", F.col("name").alias("asset_name"))
    deduplicated = assets_by_name.agg(
        F.min(F.struct("asset_id", "industry_id", "state")).alias("lowest")
    )
    return deduplicated.select("segment", "asset_name", "lowest.*")


def ensure_assets(
    warehouse: Warehouse, requests: DataFrame, next_ids: NextIds | None = None
) -> DataFrame:
    """Create each requested ``(segment, asset_name)`` that is missing, and return the new rows."""
    next_ids = next_ids or NextIds.of(warehouse)
    if not next_ids.has_default_industry:
        industry = create_local_df(
            warehouse.spark, [DEFAULT_INDUSTRY], INDUSTRIES.schema
        )
        warehouse.append(INDUSTRIES, industry)
    requested_assets = (
        requests.selectExpr("segment", "asset_name AS name").dropna().distinct()
    )
    missing_assets = requested_assets.join(
        warehouse.read(ASSETS), ["segment", "name"], "left_anti"
    )
    asset_columns = {
        "asset_id": F.monotonically_increasing_id() + next_ids.asset_id,
        "industry_id": F.lit(DEFAULT_INDUSTRY["industry_id"]),
        "state": F.lit(NEW_ASSET_STATE),
    }
    new_assets, n_new = materialize_with_count(
        missing_assets.withColumns(asset_columns)
    )
    # Most runs create no assets, so skip the append to avoid writing an empty file.
    if n_new:
        warehouse.append(ASSETS, new_assets)
    return new_assets


def ensure_equipment(
    warehouse: Warehouse, requests: DataFrame, next_ids: NextIds | None = None
) -> DataFrame:
    """Process equipment requests as if sequentially in ``priority`` order, and return the new rows.

    A request creates its asset and then its equipment, unless existing or newly created equipment
    has the same name or code. The returned rows include the creating request's priority, and new
    ids increase with it, so a request's lowest matching id is the one a sequential run would assign.
    """
    next_ids = next_ids or NextIds.of(warehouse)
    unique_requests = requests.groupBy(
        "segment", "equipment_name", "equipment_code"
    ).agg(
        F.min("priority").alias("priority"),
        F.min_by("asset_name", "priority").alias("asset_name"),
    )
    with_matches = with_matching_equipment(unique_requests, warehouse.read(EQUIPMENT))
    unmatched = with_matches.filter(F.isnull("match")).selectExpr(
        "segment",
        "equipment_name AS name",
        "equipment_code AS code",
        "priority",
        "asset_name",
    )
    _, (new_equipment, n_new) = run_concurrently(
        warehouse.spark,
        lambda: ensure_assets(warehouse, requests, next_ids),
        lambda: match_by_priority_with_count(unmatched, "segment"),
    )
    if n_new:
        with_assets = attach(
            new_equipment,
            deduplicate_assets_by_name(warehouse.read(ASSETS)),
            ["segment", "asset_name"],
        )
        new_id = F.monotonically_increasing_id() + next_ids.equipment_id
        warehouse.append(
            EQUIPMENT,
            with_assets.orderBy("priority").withColumn("equipment_id", new_id),
        )
    priorities = new_equipment.select("segment", "name", "priority")
    return warehouse.written(EQUIPMENT).join(priorities, ["segment", "name"])
