"""Release healthy readings from quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.catalog.lookups import ID_COLUMNS
from gaugeworks.lineage import checkpoint, materialize
from gaugeworks.schemas import UNKNOWN_ID
from gaugeworks.store.readings import merge_readings
from gaugeworks.store.tables import QUARANTINE
from gaugeworks.store.warehouse import Warehouse


def release_unknown_ids(warehouse: Warehouse) -> DataFrame:
    """Store readings quarantined only for unknown ids, if the catalog now resolves their sensor.

    Equipment and asset ids are taken from the sensor's catalog entry. Returns the inserted
    readings. Quarantine rows are retained for auditing, and reruns are idempotent.
    """
    quarantined = warehouse.read(QUARANTINE).filter(F.col("outcome") == UNKNOWN_ID)
    hierarchy = (
        warehouse.catalog.hierarchy()
        .filter(F.isnotnull("asset_name"))
        .select(*ID_COLUMNS)
    )
    resolved = quarantined.drop("asset_id", "equipment_id").join(
        materialize(hierarchy), "tag_id"
    )
    return merge_readings(warehouse, checkpoint(resolved)).drop("outcome")
