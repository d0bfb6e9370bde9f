"""Assign each channel of a file the catalog ids that its readings are stored under.

Input channels must come from ``resolve_channels`` and also have their file's ``arrival`` and a
unique, non-negative ``channel_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.catalog.placement import is_unresolved, with_matching_equipment
from gaugeworks.catalog.upserts import NextIds, ensure_equipment
from gaugeworks.lineage import materialize
from gaugeworks.metrics import write_with_metrics
from gaugeworks.operators.joins import attach
from gaugeworks.sources import layouts
from gaugeworks.sources.layouts import has_layout
from gaugeworks.store.tables import EQUIPMENT, TAGS
from gaugeworks.store.warehouse import Warehouse

_REQUEST_COLUMNS = ("equipment_name", "equipment_code")


def with_tag_ids(channels: DataFrame, next_ids: NextIds) -> DataFrame:
    """Fill in ``tag_id``, generating an id for each new name without modifying the catalog.

    Files are processed in ``arrival`` order. The first channel to claim a name defines its tag,
    whose id is derived from that ``channel_id``. Resolved files keep their ids, even if invalid.
    """
    candidate = F.struct(
        "arrival", "channel_id", F.struct(*_REQUEST_COLUMNS).alias("request")
    )
    new_tag_groups = channels.filter(_counts() & F.isnull("stored_tag_id")).groupBy(
        "segment", "tag_name"
    )
    with_drafts = attach(
        channels,
        new_tag_groups.agg(F.min(candidate).alias("draft")),
        ["segment", "tag_name"],
    )
    new_tag_id = F.col("draft.channel_id") + next_ids.tag_id
    return with_drafts.withColumn(
        "tag_id", F.coalesce("tag_id", "stored_tag_id", new_tag_id)
    )


def register_channels(
    warehouse: Warehouse, tagged_channels: DataFrame, next_ids: NextIds
) -> DataFrame:
    """Create any missing assets, equipment and tags for the channels, and fill in their ids.

    Sensors in prefixed files keep their equipment from the catalog. All other named sensors are
    assigned to their file's equipment.
    """
    requests = tagged_channels.filter(_counts() & F.isnotnull("equipment_name"))
    prioritized_requests = requests.withColumn(
        "priority", F.struct("arrival", "rule_id")
    )
    ensure_equipment(warehouse, prioritized_requests, next_ids)
    with_ids = _with_equipment_ids(tagged_channels, warehouse.read(EQUIPMENT))
    registered, metrics = write_with_metrics(
        with_ids, materialize, n_new_tags=F.count_if(is_tag_definition())
    )
    if metrics.n_new_tags:
        name = F.col("tag_name")
        tag_columns = {
            "name": name,
            "description": name,
            "unit": F.lit(""),
            "auto_registered": F.lit(True),
        }
        warehouse.append(
            TAGS, registered.filter(is_tag_definition()).withColumns(tag_columns)
        )
    return registered


def is_tag_definition() -> Column:
    """Return whether the channel defines a new tag, i.e. is the first to claim its name."""
    return F.col("channel_id") == F.col("draft.channel_id")


def has_loadable_readings() -> Column:
    """Return whether the channel is a resolved sensor in a successfully converted file."""
    return F.isnull("failure") & F.isnotnull("channel") & ~is_unresolved()


def _counts() -> Column:
    return F.col("claims") & ~is_unresolved()


def _with_equipment_ids(tagged_channels: DataFrame, equipment: DataFrame) -> DataFrame:
    is_prefixed = has_layout(*layouts.PREFIXED)
    with_original_request = tagged_channels.withColumn(
        "_own", F.struct(*_REQUEST_COLUMNS)
    )
    effective_request = F.when(is_prefixed, F.col("draft.request")).otherwise(
        F.col("_own")
    )
    requests = with_original_request.withColumns(
        {name: effective_request[name] for name in _REQUEST_COLUMNS}
    )
    equipment_lookup = equipment.select(
        F.col("equipment_id").alias("stored_home_id"),
        F.struct("equipment_id", "asset_id").alias("home"),
    )
    joined = attach(
        with_matching_equipment(requests, equipment),
        equipment_lookup,
        ["stored_home_id"],
    )
    id_columns = {
        name: F.when(has_layout(layouts.RESOLVED), F.col(name))
        .when(is_prefixed & F.isnotnull("stored_tag_id"), F.col(stored_column))
        .otherwise(F.col(f"match.{name}"))
        for name, stored_column in (
            ("equipment_id", "stored_home_id"),
            ("asset_id", "home.asset_id"),
        )
    }
    original_columns = {name: F.col(f"_own.{name}") for name in _REQUEST_COLUMNS}
    return joined.withColumns(id_columns | original_columns).select(
        *tagged_channels.columns
    )
